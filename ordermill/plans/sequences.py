"""Window functions for skewed keys whose rows don't fit in one task.

A standard window shuffles all rows of a key to one task. Here, hot keys are first range-partitioned
into evenly sized slices. Each function is evaluated within a slice, then combined with a carry
value computed from a summary with one row per slice and hot key. Other keys use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ordermill.plans.hot_keys import estimate_salt_counts, get_shuffle_partitions
from ordermill.plans.joins import join_null_safe
from ordermill.plans.reuse import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed by combining per-slice results."""

    # Evaluates the function over a single window.
    within: Callable[[WindowSpec], Column]
    # Partial aggregate that summarizes one slice.
    summary: Column
    # Computes a slice's carry value from the summaries and a window over its key's slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the slice-local value and the carry value into the final result.
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct, or null for a key's first row."""
    return SlicedWindowFunction(
        within=lambda window: lag(struct(*columns)).over(window),
        summary=max_by(struct(*columns), "_order"),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row. The value must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def running_min(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative minimum through the current row, ignoring nulls."""
    return SlicedWindowFunction(
        within=lambda window: F.min(value).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=F.min(value),
        carry=lambda summary, window: F.min(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=least,
    )


def total(value: Column | str) -> SlicedWindowFunction:
    """Return the sum of a value over all rows of the key."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_window(window)),
        summary=F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_cumulative_window(window)),
        combine=lambda local, carry: carry,
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and sorted by ascending `order`, which must be unique per key.

    Create with `Sequences.of`, add columns with `with_columns` and read the result from `rows`.
    Without keys, the whole table is treated as a single hot key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Detect and slice hot keys. When passing keys, materialize expensive inputs first."""
        non_hot_df = None
        if keys:
            salt_count = estimate_salt_counts(df, keys, [*keys, *order])
            if salt_count is None:
                return cls(keys, order, df, None)
            non_hot_df = df.filter(salt_count == 1)
            df = df.filter(salt_count > 1)
        # Spark samples range boundaries randomly, so materialize to keep them stable across reuse.
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(keys, order, non_hot_df, materialize(sliced_df))

    @property
    def rows(self) -> DataFrame:
        """The input rows with the added columns."""
        if self.sliced is None:
            return self.ordinary
        hot_df = self.sliced.drop(_SLICE_COLUMN)
        return hot_df if self.ordinary is None else self.ordinary.unionByName(hot_df)

    def with_columns(self, **functions: SlicedWindowFunction) -> "Sequences":
        """Add a column for each window function."""
        non_hot_df, sliced_df = self.ordinary, self.sliced
        if non_hot_df is not None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            result_columns = {name: f.within(window) for name, f in functions.items()}
            non_hot_df = non_hot_df.withColumns(result_columns)
        if sliced_df is not None:
            sliced_df = self._across_slices(functions)
        return replace(self, ordinary=non_hot_df, sliced=sliced_df)

    def _across_slices(self, functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_columns = (
            f.carry(col(name), summary_window).alias(name)
            for name, f in functions.items()
        )
        carry_df = (
            self.sliced.withColumn("_order", struct(*self.order))
            .groupBy(*slice_keys)
            .agg(*(f.summary.alias(name) for name, f in functions.items()))
            .select(*slice_keys, struct(*carry_columns).alias("_carried"))
        )
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        result_columns = {
            name: f.combine(f.within(window), col("_carried")[name])
            for name, f in functions.items()
        }
        num_partitions = get_shuffle_partitions(self.sliced.sparkSession)
        repartitioned_df = self.sliced.repartitionById(num_partitions, _SLICE_COLUMN)
        # Safe to broadcast: the row count is at most the number of slices plus hot keys.
        joined_df = join_null_safe(
            repartitioned_df, broadcast(carry_df), slice_keys, "inner"
        )
        return joined_df.withColumns(result_columns).drop("_carried")


def _cumulative_window(
    window: WindowSpec, frame_end: int = Window.unboundedFollowing
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
