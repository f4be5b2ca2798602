"""Joins that broadcast based on measured table size and otherwise salt hot keys."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ordermill.plans.hot_keys import estimate_salt_counts
from ordermill.plans.reuse import materialize, materialize_for_joins

SALT_COLUMN = "_salt"

_FIELD_BYTES = 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a large DataFrame to a lookup table with few rows per key.

    The lookup is materialized and broadcast if its measured size is within
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise, rows with a hot key are salted by the hash
    of their `row_id` columns, and that key's lookup rows are replicated for each salt value.
    """
    keys = [on] if isinstance(on, str) else on
    lookup = materialize(lookup)
    return LookupJoin.sized_for(lookup).join(rows, lookup, keys, row_id, how)


@dataclass(frozen=True)
class LookupJoin:
    """The join strategy of `join_lookup`, reusable for any table no larger than the measured one."""

    broadcasts: bool

    @classmethod
    def sized_for(cls, lookup: DataFrame) -> "LookupJoin":
        """Choose the join strategy from the size of a materialized lookup table."""
        return cls(fits_broadcast(lookup))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: list[str],
        row_id: Sequence[str],
        how: str,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Broadcast the lookup, or fall back to a sort-merge join with hot keys salted.

        Spark sizes partitions by input size, so set `num_partitions` for joins with high fan-out.
        """
        if self.broadcasts:
            if num_partitions:
                rows = rows.repartition(num_partitions, *row_id)
            return rows.join(broadcast(lookup), keys, how)

        salt_count = estimate_salt_counts(rows, keys, row_id, num_partitions)
        if salt_count is not None:
            rows = with_salt(rows, salt_count, row_id)
            lookup = replicate_per_salt(lookup, salt_count)
            keys = [*keys, SALT_COLUMN]
        if num_partitions:
            rows = rows.repartition(num_partitions, *keys)
            lookup = lookup.repartition(num_partitions, *keys)
        return rows.join(lookup.hint("merge"), keys, how).drop(SALT_COLUMN)


def join_stream(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: Sequence[str],
    recent: Callable[[], DataFrame] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Stream-static version of `join_lookup` that partitions a large lookup once for all batches.

    A stream can't be sampled up front, so hot keys are estimated from its source's `recent` rows,
    read only if the lookup is large. Each is salted by its share; other keys aren't replicated.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return stream.join(broadcast(lookup), key, how)

    salt_count = estimate_salt_counts(recent(), [key], row_id) if recent else None
    keys = [key]
    if salt_count is not None:
        stream = with_salt(stream, salt_count, row_id)
        lookup = replicate_per_salt(lookup, salt_count)
        keys.append(SALT_COLUMN)
    return stream.join(
        materialize_for_joins(lookup, *keys).hint("merge"), keys, how
    ).drop(SALT_COLUMN)


def with_salt(rows: DataFrame, salt_count: Column, row_id: Sequence[str]) -> DataFrame:
    """Assign each row a salt in [0, `salt_count`) by hashing its `row_id` columns."""
    return rows.withColumn(SALT_COLUMN, pmod(F.hash(*row_id), salt_count))


def replicate_per_salt(lookup: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row once per salt value in [0, `salt_count`)."""
    return lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), salt_count - 1)))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `rows` to `keys`, which must be cheap to read because its size is measured first.

    If `keys` can be broadcast, the rows are filtered without a shuffle.
    """
    strategy = "broadcast" if fits_broadcast(keys) else "merge"
    return rows.join(keys.hint(strategy), keys.columns, "semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner, left, semi or anti join on shared key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    return (
        threshold > 0
        and (table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0) <= threshold
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate row size as a fixed size per field plus the string length of variable-width fields."""
    lengths = (
        zeroifnull(octet_length(col(field.name).cast("string")))
        for field in table.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    )
    return sum(lengths, lit(_FIELD_BYTES * (len(table.columns) + 1)).cast("bigint"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
