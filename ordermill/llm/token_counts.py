"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has at most sqrt(2T) + 1 distinct document
lengths, and all statistics are derived from cumulative sums over them without rescanning the text.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from ordermill.llm.documents import utf8_bytes
from ordermill.llm.tasks import make_scalar_udf
from ordermill.llm.tokens import ID_BYTES, make_text_encoder
from ordermill.plans.reuse import materialize_as_table
from ordermill.plans.sequences import Sequences, running_sum, total


def length_histogram(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Count documents (`n_docs`) by their `length` in tokens.

    Texts are tokenized without truncation, and null text has length 0. Duplicate rows are counted.
    Empty input yields empty output, and only `text_column` is read. Histograms from multiple
    corpora can be unioned.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_file)
    length_udf = make_scalar_udf(
        docs.sparkSession, lambda text: len(encode(text)) // ID_BYTES, "long"
    )
    lengths = docs.select(length_udf(utf8_bytes(text_column)).alias("length"))
    histogram = lengths.groupBy("length").agg(count("*").alias("n_docs"))
    return materialize_as_table(histogram, "length_histogram")


def length_profile(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """Compute truncation statistics at each observed `length` and each context limit in `limits`.

    `docs_longer` counts the documents over the limit and `tokens_longer` their tokens.
    `truncated_tokens` is how many of `total_tokens` remain after truncating to the limit.
    `quantile` is the fraction of `total_docs` within the limit. An empty histogram yields no rows.
    """
    limit_col = explode(lit(list(limits)).cast("array<long>"))
    with_limits = histogram.select("length", "n_docs").union(
        histogram.sparkSession.range(1).select(limit_col, lit(0))
    )
    counts = with_limits.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
    counts = counts.selectExpr(
        "*", "length * n_docs AS n_tokens", "-length AS longest_first"
    )
    cumulative = Sequences.of(counts, [], ["longest_first"]).with_columns(
        docs_from=running_sum("n_docs"),
        tokens_from=running_sum("n_tokens"),
        total_docs=total("n_docs"),
        total_tokens=total("n_tokens"),
    )
    return cumulative.rows.filter("total_docs > 0").selectExpr(
        "length",
        "n_docs",
        "docs_from - n_docs AS docs_longer",
        "tokens_from - n_tokens AS tokens_longer",
        "total_tokens - tokens_from + length * docs_from AS truncated_tokens",
        "(total_docs - docs_from + n_docs) / total_docs AS quantile",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `length` covering at least each given fraction (`share`) of documents."""
    exact_ratios = {
        float(probability): Fraction(str(probability)) for probability in probabilities
    }
    cumulative_docs = col("total_docs") - col("docs_longer")
    total_docs = col("total_docs")
    reached_quantiles = (
        when(
            cumulative_docs * ratio.denominator >= total_docs * ratio.numerator,
            probability,
        )
        for probability, ratio in exact_ratios.items()
    )
    candidates = length_profile(histogram).select(
        explode(array_compact(array(*reached_quantiles))).alias("share"), "length"
    )
    return candidates.groupBy("share").agg(F.min("length").alias("length"))
