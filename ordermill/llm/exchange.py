"""Aggregate by key and join back to the input, for corpora with a key per word or even per byte.

One Spark row per key would cost many times more than the text itself, so the corpus is partitioned
into blocks and keys are shuffled as arrays. Each block sorts and deduplicates its keys, then
hash-partitions them into buckets. Each bucket aggregates its requests and responds in the same
order. Spark shuffles one row per (block, bucket) pair, and even a hot key is sent once per block.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.arrays import Groups, changes
from ordermill.llm.tasks import apply_to_groups, repartition_and_group
from ordermill.plans.hot_keys import get_shuffle_partitions

# Each increment of this session config adds about 60 MB of Python memory per task.
BLOCK_GROWTH_SETTING = "spark.ordermill.llm.blockGrowth"

_BLOCKS_BEFORE_GROWTH = 1024
_TEXT_BYTES_PER_BLOCK = 4 << 20


@dataclass(frozen=True)
class Exchange:
    """Callbacks and schemas that define a request/response shuffle between blocks and buckets."""

    # Parses a block's rows into the representation used by the other callbacks.
    load: Callable[[pa.Table], Any]
    group: Callable[[Any], Groups]
    # Builds the request columns, with one value per key group in the block.
    ask: Callable[[Any, Groups], Mapping[str, np.ndarray]]
    question_types: Mapping[str, type]
    # Returns one response per request in a bucket. Request columns are passed as keyword arguments.
    answer: Callable[..., np.ndarray]
    reply_type: type
    # Builds the block's result columns from the response for each of its keys.
    finish: Callable[[Any, np.ndarray], dict]
    result: pa.Schema

    def run(self, blocks: DataFrame, num_buckets: int) -> DataFrame:
        """Run the exchange on rows grouped by their `block` column and return all results."""

        def build_requests(rows):
            block = self.load(rows)
            groups = self.group(block)
            request_columns = self.ask(block, groups)
            bucket_ids = (
                (groups.hashes >> np.uint64(32)) * np.uint64(num_buckets)
            ) >> np.uint64(32)
            starts = np.flatnonzero(changes(bucket_ids))
            payloads = {
                name: _split_to_binary(
                    request_columns[name].astype(dtype, copy=False), starts
                )
                for name, dtype in self.question_types.items()
            }
            return {
                "block": pa.repeat(rows["block"][0], len(starts)),
                "bucket": bucket_ids[starts],
                "keys": np.diff(starts, append=len(bucket_ids)),
                **payloads,
            }

        def build_responses(rows):
            request_columns = {
                name: _concat_buffers(rows[name], dtype)
                for name, dtype in self.question_types.items()
            }
            key_counts = rows["keys"].to_numpy()
            payloads = _split_to_binary(
                self.answer(**request_columns).astype(self.reply_type),
                np.cumsum(key_counts) - key_counts,
            )
            return {
                "block": rows["block"],
                "bucket": rows["bucket"],
                "replies": payloads,
            }

        def finalize_block(rows, response_rows):
            block = self.load(rows)
            groups = self.group(block)
            group_responses = _concat_buffers(
                response_rows.sort_by("bucket")["replies"], self.reply_type
            )
            return pa.table(
                self.finish(block, groups.spread(group_responses)), self.result
            )

        routing_fields = [("block", pa.int64()), ("bucket", pa.int64())]
        payload_fields = [
            ("keys", pa.int64()),
            *((name, pa.binary()) for name in self.question_types),
        ]
        requests = apply_to_groups(
            blocks,
            ["block"],
            build_requests,
            pa.schema(routing_fields + payload_fields),
        )
        responses = apply_to_groups(
            requests,
            ["bucket"],
            build_responses,
            pa.schema([*routing_fields, ("replies", pa.binary())]),
        )
        cogrouped = repartition_and_group(blocks, "block").cogroup(
            repartition_and_group(responses, "block")
        )
        return cogrouped.applyInArrow(finalize_block, from_arrow_schema(self.result))


def key_count_exchange(
    load: Callable, finish: Callable, result_schema: pa.Schema
) -> Exchange:
    """Build an exchange that counts corpus-wide occurrences of a loaded block's 64-bit `keys`.

    Keys are compared only by bucket and low 32 bits, so about one count in 5,000 is inflated by a
    collision. Counts are never underestimated, and all occurrences of a key get the same count.
    """

    def group_keys(block):
        return Groups.of(block.keys)

    def get_partial_counts(block, groups):
        return {"low_half": block.keys[groups.first_rows], "times": groups.sizes}

    def merge_counts(low_half, times):
        groups = Groups.of(low_half)
        totals = groups.reduce(np.add, times.astype(np.int64))
        return groups.spread(np.minimum(totals, np.iinfo(np.uint32).max))

    request_types = {"low_half": np.uint32, "times": np.uint32}
    return Exchange(
        load,
        group_keys,
        get_partial_counts,
        request_types,
        merge_counts,
        np.uint32,
        finish,
        result_schema,
    )


def block_count(spark: SparkSession, total_size: int, min_block_size: int) -> int:
    """Return the number of blocks needed for each to fit in a task without leaving tasks idle.

    Small blocks sort fastest, but more blocks mean fewer keys per shuffled row. Blocks therefore
    grow for large corpora, up to `min_block_size` times the value of `BLOCK_GROWTH_SETTING`.
    """
    max_block_size = min_block_size * int(spark.conf.get(BLOCK_GROWTH_SETTING, "4"))
    block_size = min(
        max(total_size / _BLOCKS_BEFORE_GROWTH, min_block_size), max_block_size
    )
    return max(math.ceil(total_size / block_size), get_shuffle_partitions(spark))


def text_block_count(docs: DataFrame, num_bytes: Column) -> int:
    """Return the `block_count` for the documents' total size in bytes."""
    total_bytes = docs.agg(F.sum(num_bytes)).first()[0] or 0
    return block_count(docs.sparkSession, total_bytes, _TEXT_BYTES_PER_BLOCK)


def with_text_block(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each document to a block by hashing its `doc` key."""
    return docs.withColumn("block", pmod(xxhash64("doc"), lit(num_blocks)))


def _split_to_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` into an Arrow binary array with one element per slice."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _concat_buffers(payloads: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(payloads.to_numpy()), dtype)
