"""Hot key detection for salting skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_element_at, when, xxhash64

# Any key outside the top 1,000 holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.1
# Salt buckets are hash-partitioned, so many small ones are needed to balance the load across tasks.
_SALTS_PER_TASK_SHARE = 16


def estimate_salt_counts(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    num_partitions: int | None = None,
) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key is hot.

    A key is hot if it has over half the average rows per partition. The counts are estimated from a
    sample and only affect partitioning, never results. `num_partitions` defaults to the session's
    number of shuffle partitions.
    """
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    # Unlike `sample`, a filter on the row ID is pushed down and applied before the row is parsed.
    is_sampled = F.hash(*row_id) < 2**32 * (_SAMPLE_FRACTION - 0.5)
    sampled = rows.filter(is_sampled).select(key_hash.alias("key_hash"))
    sorted_counts = sampled.rollup("key_hash").count().orderBy(desc("count"))
    key_counts = dict(sorted_counts.take(_MAX_HOT_KEYS + 1))

    rows_per_partition = max(
        key_counts.pop(None, 0)
        / (num_partitions or get_shuffle_partitions(rows.sparkSession)),
        2,
    )
    salt_counts = {
        key: math.ceil(count / rows_per_partition * _SALTS_PER_TASK_SHARE)
        for key, count in key_counts.items()
        if count > rows_per_partition / 2
    }
    if not salt_counts:
        return None
    salt_count_map = expr(
        "map("
        + ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
        + ")"
    )
    return when(
        key_hash.isin(*salt_counts), try_element_at(salt_count_map, key_hash)
    ).otherwise(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
