"""Exact percentiles and ranks, computed from counts per distinct value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize
from ordermill.plans.sequences import Sequences, running_sum, total


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    count_column: str,
) -> DataFrame:
    """Return each key's row count n as `count_column`, plus one column per named percentile.

    Percentile p is the value at position ceil(p * n / 100) in ascending order (nearest rank). Unlike
    Spark's `percentile`, this never holds all of a key's values in memory or in one task.
    """
    histogram = materialize(
        rows.groupBy(*keys, value_column).agg(count("*").alias("_rows"))
    )
    window_columns = {"_position": running_sum("_rows"), count_column: total("_rows")}
    ranked = (
        Sequences.of(histogram, keys, [value_column])
        .with_columns(**window_columns)
        .rows
    )
    percentile_columns = (
        F.min(
            when(
                col("_position") * 100 >= col(count_column) * percentile,
                col(value_column),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return ranked.groupBy(*keys, count_column).agg(*percentile_columns)


def with_descending_rank(
    rows: DataFrame, rank_column: str, score: Column, row_id: Sequence[str]
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows with a higher score. Scores must not be null."""
    scored = materialize(rows.withColumn("_level", -score))
    histogram = scored.groupBy("_level").agg(count("*").alias("_tied"))
    cumulative_counts = (
        Sequences.of(histogram, [], ["_level"])
        .with_columns(_through=running_sum("_tied"))
        .rows
    )
    ranks = cumulative_counts.select(
        "_level", (col("_through") - col("_tied") + 1).alias(rank_column)
    )
    return join_lookup(scored, ranks, "_level", row_id).drop("_level")
