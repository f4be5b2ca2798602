"""Merge-on-read upserts on Parquet: batches append versions and reads take the latest per key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)

from ordermill.plans.joins import fits_broadcast, join_null_safe
from ordermill.sinks.tables import BatchTable, StreamTable

# Streams and jobs number their batches from 0, so the initial load uses this id.
SEED_BATCH_ID = -1
# Number of batches between checks for whether compaction is worthwhile.
COMPACTION_CHECK_INTERVAL = 32


class _Batches(NamedTuple):
    """Batch ids of the latest usable snapshot (at most one) and the change batches after it."""

    snapshot: list[int]
    changes: list[int]

    @classmethod
    def of(cls, snapshots: list[int], changes: list[int]) -> "_Batches":
        uncompacted = [
            batch for batch in changes if not snapshots or batch > snapshots[-1]
        ]
        return cls(snapshots[-1:], uncompacted)

    @property
    def newest(self) -> int:
        return max(self.snapshot + self.changes, default=SEED_BATCH_ID)


class KeyedTable:
    """A table with one row per `key`: the latest version, ordered by the `newest_by` columns.

    Upsert cost scales with batch size, not table size. Compaction writes the current rows as a
    snapshot that serves as the base for later reads. It deletes no files; a retention policy can
    remove directories older than the second most recent snapshot.
    """

    _change_log: type[BatchTable] = StreamTable

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        version_schema = f"{schema}, is_deleted boolean, written_in bigint"
        self._changes = self._change_log(
            spark, f"{path}/changes", version_schema, sort_by=sort_by
        )
        self._snapshots = BatchTable(
            spark, f"{path}/snapshots", version_schema, sort_by=sort_by
        )
        self.columns = self._changes.columns[:-2]
        self.key = key
        self.newest_by = (*newest_by, "written_in")
        # The writer lists the directories once, then tracks the batches it adds in memory.
        self._tracked: _Batches | None = None

    def upsert(
        self, df: DataFrame, batch_id: int, delete: Column | None = None
    ) -> None:
        """Insert or replace whole rows. Rows matching `delete` are written as tombstones."""
        prior_batches = self._live_batches(before=batch_id)
        self._changes.append(_with_version_metadata(df, batch_id, delete), batch_id)
        if batch_id % COMPACTION_CHECK_INTERVAL == 0:
            prior_batches = self._compact_if_outgrown(prior_batches)
        self._tracked = _Batches(
            prior_batches.snapshot, [*prior_batches.changes, batch_id]
        )

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot of a new table. Rows must be unique by key."""
        if not self.is_new():
            raise ValueError("only a table without any batch can be loaded")
        self._snapshots.append(_with_version_metadata(df, SEED_BATCH_ID), SEED_BATCH_ID)

    def is_new(self) -> bool:
        """Return True if no batch has been written yet."""
        return self._live_batches(before=None) == ([], [])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state prior to batch `before`."""
        return self._current(self._live_batches(before)).select(*self.columns)

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the stored row versions so that callers can filter them before calling `resolve`.

        A batch that depends on earlier batches should pass its own id as `before`, so that a retry
        reads the same state as the first attempt.
        """
        return self._all_versions(self._live_batches(before))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the row versions written by the given batch."""
        return self._changes.read([batch_id])

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Deduplicate `versions` to the latest row per key, excluding deleted keys."""
        return self._newest(versions).select(*self.columns)

    def combine(
        self, increments: DataFrame, stored: DataFrame, **aggregates: Column
    ) -> DataFrame:
        """Return the rows to upsert: `aggregates` over both inputs for each key in `increments`."""
        flagged_increments = increments.withColumn("is_touched", lit(True))
        agg_exprs = (column.alias(name) for name, column in aggregates.items())
        return (
            flagged_increments.unionByName(stored, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(bool_or("is_touched").alias("is_touched"), *agg_exprs)
            .filter("is_touched")
        )

    def read_outcomes(self, batch_id: int) -> DataFrame:
        """Return the rows as of a batch, each with its `outcome`: inserted, updated or kept."""
        snapshot, changes = self._live_batches(before=batch_id)
        outcome = (
            when(F.min("written_in") == batch_id, "inserted")
            .when(F.max("written_in") == batch_id, "updated")
            .otherwise("kept")
        )
        current = self._current(
            _Batches(snapshot, [*changes, batch_id]), outcome=outcome
        )
        return current.select(
            *self.columns, coalesce("outcome", lit("kept")).alias("outcome")
        )

    def compact(self) -> None:
        """Write a snapshot of the current table state."""
        self._write_snapshot(self._live_batches(before=None))
        self._tracked = None

    def _compact_if_outgrown(self, tracked: _Batches) -> _Batches:
        """Compact once changes reach the snapshot's size, keeping cost proportional to the input.

        Snapshots are few, and are listed again in case another process has compacted the table.
        """
        snapshots = [
            batch for batch in self._snapshots.batch_ids() if batch <= tracked.newest
        ]
        batches = _Batches.of(snapshots, tracked.changes)
        change_bytes = self._changes.size_in_bytes(batches.changes)
        should_compact = change_bytes >= self._snapshots.size_in_bytes(batches.snapshot)
        return self._write_snapshot(batches) if should_compact else batches

    def _write_snapshot(self, batches: _Batches) -> _Batches:
        if not batches.changes:
            return batches
        self._snapshots.append(self._current(batches), batches.newest)
        return _Batches([batches.newest], [])

    def _live_batches(self, before: int | None) -> _Batches:
        if self._tracked and before is not None and before > self._tracked.newest:
            return self._tracked
        snapshots, changes = (
            [batch for batch in table.batch_ids() if before is None or batch < before]
            for table in (self._snapshots, self._changes)
        )
        return _Batches.of(snapshots, changes)

    def _all_versions(self, batches: _Batches) -> DataFrame:
        changes = self._changes.read(batches.changes)
        if not batches.snapshot:
            return changes
        return changes.unionByName(self._snapshots.read(batches.snapshot))

    def _current(self, batches: _Batches, **aggregates: Column) -> DataFrame:
        """Return the latest version of each key.

        If the changed keys are small enough to broadcast, unchanged snapshot rows avoid a shuffle.
        """
        if not batches.snapshot:
            return self._newest(self._all_versions(batches), **aggregates)
        snapshot = self._snapshots.read(batches.snapshot)
        if not batches.changes:
            return snapshot
        changes = self._changes.read(batches.changes)
        keys = changes.select(*self.key).distinct()
        if not fits_broadcast(keys):
            return self._newest(changes.unionByName(snapshot), **aggregates)
        matched, unmatched = (
            join_null_safe(snapshot, broadcast(keys), self.key, how)
            for how in ("semi", "anti")
        )
        resolved = self._newest(changes.unionByName(matched), **aggregates)
        return resolved.unionByName(unmatched, allowMissingColumns=True)

    def _newest(self, versions: DataFrame, **aggregates: Column) -> DataFrame:
        value_columns = [name for name in self._changes.columns if name not in self.key]
        latest_row = max_by(struct(*value_columns), struct(*self.newest_by)).alias(
            "newest"
        )
        agg_exprs = (column.alias(name) for name, column in aggregates.items())
        merged = versions.groupBy(*self.key).agg(latest_row, *agg_exprs)
        return merged.select(*self.key, "newest.*", *aggregates).filter(
            ~col("is_deleted")
        )


def _with_version_metadata(
    df: DataFrame, batch_id: int, delete: Column | None = None
) -> DataFrame:
    return df.withColumns(
        {
            "is_deleted": lit(delete).eqNullSafe(True),
            "written_in": lit(batch_id).cast("bigint"),
        }
    )
