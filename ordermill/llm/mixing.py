"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source queues its documents in random order, once per epoch. A document's virtual finish time
is its source's cumulative token count, including that document, divided by the source's weight. The
queues are merged by finish time and truncated at the budget (Demers, Keshav and Shenker, 1989).
Every prefix of the mix follows the weights, and an exhausted source's share is redistributed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from ordermill.llm.documents import left_join_results
from ordermill.llm.workspace import workspace
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize_as_table
from ordermill.plans.sequences import Sequences, running_sum, total


@dataclass(frozen=True)
class Mixture:
    """A mix of at most `budget` tokens that samples each document at most `most_epochs` times.

    `weights` has a `weight` for each `source`, and null is a valid source. Sources without a
    positive weight are excluded. Documents are never split, so a source can miss its target by
    about the size of the longest documents. Documents with a null or zero size are never sampled.
    Rows with the same id and source, including nulls, are sampled together. Ties are broken by
    `seed`, so results are deterministic. Empty input produces empty output, and other columns are
    preserved.
    """

    weights: DataFrame
    budget: float
    most_epochs: int = 1
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"

    def with_offsets(self, docs: DataFrame, size: Column) -> DataFrame:
        """Add `mix_offsets`, the token offset of each occurrence of the document in the mix."""
        with workspace(docs.sparkSession, "mixture") as store:
            queued = store(self._queued(store(self._units(docs, size))))
            queues = Sequences.of(queued, ["queue"], ["epoch", "lot", "unit"])
            finish_times = queues.with_columns(
                served=running_sum("size")
            ).rows.selectExpr(
                "served / weight AS finish_time", "epoch", "lot", "unit", "size"
            )
            merged = Sequences.of(
                store(finish_times), [], ["finish_time", "epoch", "lot", "unit"]
            )
            end_offsets = merged.with_columns(stop=running_sum("size")).rows
            offsets = sort_array(collect_list(col("stop") - col("size")))
            sampled = end_offsets.filter(col("stop") <= self.budget).groupBy("unit")
            sampled = materialize_as_table(
                sampled.agg(offsets.alias("mix_offsets")), "mix_offsets"
            )

        empty_offsets = array().cast("array<long>")
        docs_with_offsets = left_join_results(docs, self._unit(), sampled)
        return docs_with_offsets.withColumn(
            "mix_offsets", coalesce("mix_offsets", empty_offsets)
        )

    def mix(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return one row per sampled occurrence, with `mix_offset` as the mix's sort key."""
        docs_with_offsets = self.with_offsets(docs, size)
        return docs_with_offsets.withColumn("mix_offset", explode("mix_offsets")).drop(
            "mix_offsets"
        )

    def with_targets(self, docs: DataFrame, size: Column) -> DataFrame:
        """Add `source_size` and `target`, the source's allocation if documents were divisible."""
        sizes = (
            self._units(docs, size)
            .groupBy("queue")
            .agg(F.sum("size").alias("source_size"))
        )
        sources = sizes.join(self._queue_weights(), "queue", "left").fillna(
            {"weight": 0}
        )
        sources = sources.withColumn("supply", self.most_epochs * col("source_size"))
        sources = materialize_as_table(sources, "source_sizes")

        target = least("supply", col("weight") * self._end_time(sources)).alias(
            "target"
        )
        targets = sources.select("queue", "source_size", target)
        return left_join_results(
            docs, self._unit()["queue"], targets, spread_by=[self.id_column]
        )

    def _unit(self) -> Column:
        """Return the sampling unit's key. Wrapping the values in structs makes joins null-safe."""
        queue = struct(col(self.source_column).alias("source"))
        return struct(queue.alias("queue"), col(self.id_column).alias("id"))

    def _units(self, docs: DataFrame, size: Column) -> DataFrame:
        doc_sizes = docs.select(
            self._unit().alias("unit"), zeroifnull(size).alias("size")
        )
        units = doc_sizes.groupBy("unit").agg(F.sum("size").alias("size"))
        return units.withColumn("queue", col("unit.queue"))

    def _queue_weights(self) -> DataFrame:
        by_queue = self.weights.groupBy(struct("source").alias("queue"))
        return by_queue.agg(F.sum("weight").cast("double").alias("weight")).filter(
            "weight > 0"
        )

    def _queued(self, units: DataFrame) -> DataFrame:
        """Repeat each unit once per `epoch`, with a seeded hash `lot` as its random sort key."""
        weighted = join_lookup(
            units.filter("size > 0"), self._queue_weights(), "queue", ["unit"]
        )
        epochs = explode(lit(list(range(self.most_epochs))).cast("array<int>"))
        return weighted.withColumn("epoch", epochs).withColumn(
            "lot", xxhash64(lit(self.seed), "epoch", "unit")
        )

    def _end_time(self, sources: DataFrame) -> float:
        """Return the virtual time at which the budget is exhausted.

        With sources ordered by exhaustion time, each candidate assumes that the first k are
        exhausted and the rest are unlimited. Every wrong k underestimates the end time, so the
        maximum is the correct value.
        """
        exhaustion_times = sources.filter("weight > 0").selectExpr(
            "*", "supply / weight AS runs_out"
        )
        cumulative = Sequences.of(
            exhaustion_times, [], ["runs_out", "queue"]
        ).with_columns(
            supply_through=running_sum("supply"),
            weight_through=running_sum("weight"),
            all_weight=total("weight"),
        )
        remaining_budget = self.budget - expr("supply_through - supply")
        remaining_weight = expr("all_weight - weight_through + weight")
        return (
            cumulative.rows.agg(F.max(remaining_budget / remaining_weight)).first()[0]
            or 0.0
        )
