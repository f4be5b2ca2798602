"""Transform raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from ordermill.llm.documents import WORD, word_count
from ordermill.llm.jaccard_join import JaccardJoin
from ordermill.llm.quality import QualityFilter
from ordermill.llm.queries import standard_mixture, standard_packing
from ordermill.llm.suffix_dedup import remove_spans_from_text, with_repeated_spans
from ordermill.llm.workspace import workspace
from ordermill.plans.reuse import materialize_as_table, with_columns_once
from ordermill.session import build_session
from ordermill.sources.tables import table_path


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty documents."""
    return QualityFilter().drop_poor(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return JaccardJoin().drop_near_duplicates(docs)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of any 100-byte substring and update `n_chars`.

    Documents that lose all their words are dropped. Documents with no repeated spans pass through
    unchanged, even if their text is null.
    """
    spans_df = with_repeated_spans(
        docs.select("doc_id", "text", _non_text_columns(docs))
    )
    deduped_df = with_columns_once(
        spans_df, rest=remove_spans_from_text(spark, "text", "repeated_spans")
    )
    is_unchanged = size("repeated_spans") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("rest"))
    row = col("row").withField("text", col("rest")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(is_unchanged | col("rest").rlike(WORD))
    return filtered_df.select(*(row[name].alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard source mixture."""
    num_words = word_count("text")
    nested_df = docs.select("doc_id", "source", "text", _non_text_columns(docs))
    mixed_df = standard_mixture(docs, num_words).mix(nested_df, num_words)
    row = col("row").withField("text", col("text"))
    return mixed_df.select(*(row[name].alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2,048-token sequences."""
    return standard_packing(docs)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_substrings),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus_stages") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_table(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _non_text_columns(docs: DataFrame) -> Column:
    """Nest all columns except `text` in a `row` struct so operators can't overwrite them."""
    return struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("row")


if __name__ == "__main__":
    main()
