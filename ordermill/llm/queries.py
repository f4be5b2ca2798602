"""Corpus operators with their standard settings, each exposed as `query(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    isnull,
    length,
    lit,
    sha2,
)

from ordermill.llm.documents import utf8_bytes, word_count
from ordermill.llm.html_text import with_visible_text
from ordermill.llm.jaccard_join import JaccardJoin
from ordermill.llm.mixing import Mixture
from ordermill.llm.packing import pack_documents
from ordermill.llm.quality import QualityFilter
from ordermill.llm.suffix_dedup import remove_spans_from_bytes, with_repeated_spans
from ordermill.llm.token_counts import length_histogram, length_profile
from ordermill.llm.tokens import tokenizer_path
from ordermill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from ordermill.llm.vector_search import quantize, top_inner_products
from ordermill.plans.reuse import materialize_as_table
from ordermill.plans.sequences import Sequences, row_number
from ordermill.sources.tables import spread, table_path

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))
SOURCE_WEIGHT_CYCLE = (3, 1, 2)

# Brute-force DuckDB reference query for `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c ON q.dimension = c.dimension AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = classify_urls(
        _read(spark, data_dir, "pages", "page_id", "url"), URL_RULES
    )
    return classified.drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter and which checks it fails."""
    scored = QualityFilter().with_verdicts(spread(_read_documents(spark, data_dir)))
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability"),
        array_join("objections", ",").alias("objections"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for deduplicating substrings of at least 100 bytes."""
    annotated = with_repeated_spans(_read_documents(spark, data_dir))
    return annotated.select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeated_spans, 0L, (n, span) -> n + span.stop - span.start) n_removed"
        ),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        sha2(remove_spans_from_bytes(spark, "text", "repeated_spans"), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return JaccardJoin().with_groups(_read_documents(spark, data_dir)).drop("text")


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact document length histogram and the tokens retained at each context limit."""
    histogram = length_histogram(
        spread(_read_documents(spark, data_dir)), tokenizer_path(VOCABULARY_FILE)
    )
    return length_profile(histogram, CONTEXT_LIMITS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mixture samples from each document."""
    docs = _read(
        spark,
        data_dir,
        "documents",
        "doc_id",
        "source",
        word_count("text").alias("size"),
    )
    docs = materialize_as_table(docs, "document_sizes")
    size = col("size")
    mixture = standard_mixture(docs, size)
    return mixture.with_targets(mixture.with_offsets(docs, size), size).selectExpr(
        *("doc_id", "size", "source_size", "target"),
        "size * size(mix_offsets) AS taken",
        "source",
        "get(mix_offsets, 0) AS first_offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences without dropping tokens."""
    return standard_packing(_read_documents(spark, data_dir)).drop("ids", "copy")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages = spread(_read(spark, data_dir, "pages", "page_id", "url", "html"))
    return with_visible_text(pages).drop("html")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches by inner product for each vector whose id is divisible by 50."""
    vector = quantize("embedding", 256).alias("vector")
    vectors = _read(spark, data_dir, "embeddings", "vec_id", vector)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def standard_mixture(docs: DataFrame, size: Column) -> Mixture:
    """Build a mixture with a 1.5x corpus budget, a two-epoch cap and round-robin source weights."""
    sources = docs.select("source", size.alias("size")).groupBy("source").sum("size")
    sources = materialize_as_table(sources.toDF("source", "size"), "sources")
    ordered = Sequences.of(
        sources.withColumn("last", isnull("source")), [], ["last", "source"]
    )
    weight_index = ((col("place") - 1) % len(SOURCE_WEIGHT_CYCLE)).cast("int")
    weights = ordered.with_columns(place=row_number()).rows.select(
        "source", lit(list(SOURCE_WEIGHT_CYCLE))[weight_index].alias("weight")
    )
    corpus_size = sources.agg(F.sum("size")).first()[0] or 0
    return Mixture(weights, budget=1.5 * corpus_size, most_epochs=2)


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each piece with its ids and their CRC-32."""
    pieces = pack_documents(docs, tokenizer_path(VOCABULARY_FILE), END_OF_DOCUMENT_ID)
    return pieces.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "copy", "ids"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents", "doc_id", "text")


def _read(
    spark: SparkSession, data_dir: str, table: str, *columns: Column | str
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)
