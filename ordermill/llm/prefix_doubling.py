"""Suffix ranking over many passages using distributed prefix doubling.

All passages share one global position space. If suffixes are ranked by their first n bytes, the
pair of ranks at positions i and i + n identifies a 2n-byte prefix. Each pass shuffles, sorts and
re-ranks these pairs. A suffix with a unique rank is discarded from later passes (Dementiev et al.,
"Better external memory suffix array construction", 2008). Iteration stops when all suffixes are
unique or the target prefix length is reached.

Finding repeats only requires grouping equal prefixes, not ordering them lexicographically. Pairs
are therefore sorted within hash buckets, and a group's rank is the position of its first suffix.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.llm.arrays import Groups, find_true_runs
from ordermill.llm.exchange import Exchange, block_count
from ordermill.llm.tasks import apply_to_groups
from ordermill.llm.workspace import Store
from ordermill.plans.sequences import Sequences, running_sum

# Prefixes of up to this many bytes fit in one integer, which serves as their rank.
PACKED_BYTES = 8

_POSITIONS_PER_BLOCK = 1 << 19
_UNIQUE_RANK = 0

_RANKED_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "first_positions": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "rank_steps": pa.binary(),
    }
)
_REPEAT_SCHEMA = pa.schema(
    {"position": pa.int64(), "skipped": pa.int64(), "suffixes": pa.int64()}
)


def packed_prefixes(text: bytes) -> np.ndarray:
    """Pack the eight bytes at each offset into a uint64, zero-padding past the end of the text."""
    return np.ndarray(len(text), "<u8", text + bytes(PACKED_BYTES), strides=1).copy()


def repeated_spans(passages: DataFrame, length: int, store: Store) -> DataFrame:
    """Return spans (`doc`, `start`, `stop`) covered by `length`-byte substrings seen earlier.

    `passages` must have the columns `doc`, `start` (offset in the document), `text`, `length` and
    `likeness` (a sort key that clusters similar passages). Each passage must be at least `length`
    bytes long. Occurrences are ordered by `doc` and `start`. Returned spans may overlap.
    """
    total_bytes = passages.agg(F.sum("length")).first()[0] or 0
    num_buckets = block_count(passages.sparkSession, total_bytes, _POSITIONS_PER_BLOCK)
    rank_type = np.uint32 if total_bytes < np.iinfo(np.uint32).max else np.uint64

    positions = store(
        _assign_positions(
            passages.drop("text"), math.ceil(total_bytes / num_buckets) or 1, store
        )
    )
    blocks = store(
        passages.join(positions, ["doc", "start"]).select("block", "position", "text")
    )
    prefix_length = PACKED_BYTES
    while True:
        next_length = min(2 * prefix_length, length)
        blocks = store(
            _doubling_exchange(prefix_length, next_length, rank_type).run(
                blocks, num_buckets
            )
        )
        prefix_length = next_length
        if prefix_length == length or blocks.isEmpty():
            break

    repeats = apply_to_groups(
        blocks,
        ["block"],
        lambda rows: _Block.of_ranks(rows, rank_type).repeats(),
        _REPEAT_SCHEMA,
    )
    start = col("start") + col("skipped")
    stop = start + col("suffixes") + (length - 1)
    return repeats.join(positions, "position").select(
        "doc", start.alias("start"), stop.alias("stop")
    )


def _assign_positions(passages: DataFrame, block_size: int, store: Store) -> DataFrame:
    """Assign each passage a 1-based global start `position` and a `block`.

    Similar passages are co-located in a block so their rank pairs can be deduplicated pre-shuffle.
    """

    def with_offset(df, order_by):
        cumulative = (
            Sequences.of(df, [], order_by)
            .with_columns(offset=running_sum("length"))
            .rows
        )
        return cumulative.withColumn("offset", col("offset") - col("length"))

    positioned = with_offset(passages, ["doc", "start"]).withColumn(
        "position", col("offset") + 1
    )
    clustered = with_offset(store(positioned.drop("offset")), ["likeness", "position"])
    return clustered.selectExpr(
        "doc", "start", "position", f"offset DIV {block_size} AS block"
    )


@dataclass(frozen=True)
class _Block:
    """A batch of passages sorted by position, with one rank per suffix."""

    number: int
    first_positions: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    # Mask of active suffixes, i.e. those not yet discarded.
    is_open: np.ndarray

    @classmethod
    def of_passages(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by("position")
        texts = rows["text"].to_pylist()
        lengths = np.array([len(text) for text in texts])
        block_id = rows["block"][0].as_py()
        ranks = packed_prefixes(b"".join(texts))
        return cls(
            block_id,
            rows["position"].to_numpy(),
            lengths,
            ranks,
            np.ones(len(ranks), bool),
        )

    @classmethod
    def of_ranks(cls, rows: pa.Table, rank_type: type) -> "_Block":
        (row,) = rows.to_pylist()
        deltas = np.frombuffer(zstandard.decompress(row["rank_steps"]), rank_type)
        ranks = np.cumsum(deltas, dtype=rank_type)
        first_positions = np.array(row["first_positions"])
        lengths = np.array(row["lengths"])
        return cls(row["block"], first_positions, lengths, ranks, ranks != _UNIQUE_RANK)

    def positions(self, dtype: type) -> np.ndarray:
        shifts = self.first_positions - (np.cumsum(self.lengths) - self.lengths)
        return np.repeat(shifts.astype(dtype), self.lengths) + np.arange(
            len(self.ranks), dtype=dtype
        )

    def pairable(self, offset: int, length: int) -> "_Block":
        """Deactivate suffixes shorter than `length` or without an active suffix `offset` ahead."""
        run_lengths = np.column_stack(
            np.broadcast_arrays(self.lengths - length + 1, length - 1)
        )
        is_active = np.repeat(
            np.tile([True, False], len(self.lengths)), run_lengths.ravel()
        )
        is_active[:-offset] &= self.is_open[:-offset] & self.is_open[offset:]
        return replace(self, is_open=is_active)

    def reranked(self, active_ranks: np.ndarray) -> dict:
        """Serialize the block with new ranks as one row, or no rows if all suffixes are unique."""
        if not active_ranks.any():
            return dict.fromkeys(_RANKED_BLOCK_SCHEMA.names, [])
        ranks = np.full(len(self.ranks), _UNIQUE_RANK, active_ranks.dtype)
        ranks[self.is_open] = active_ranks
        # Ranks increase by one within a repeat, so they compress very well when delta-encoded.
        deltas = np.diff(ranks, prepend=ranks.dtype.type(0))
        return {
            "block": [self.number],
            "first_positions": [self.first_positions],
            "lengths": [self.lengths],
            "rank_steps": [zstandard.compress(deltas.tobytes(), 1)],
        }

    def repeats(self) -> dict:
        """Return runs of suffixes whose rank also occurs earlier, keyed by passage position."""
        starts, stops = find_true_runs(
            self.is_open & (self.ranks < self.positions(self.ranks.dtype))
        )
        passage_starts = np.cumsum(self.lengths) - self.lengths
        passage_indices = np.searchsorted(passage_starts, starts, side="right") - 1
        return {
            "position": self.first_positions[passage_indices],
            "skipped": starts - passage_starts[passage_indices],
            "suffixes": stops - starts,
        }


def _doubling_exchange(
    prefix_length: int, next_length: int, rank_type: type
) -> Exchange:
    """Build one pass that extends ranked prefixes to `next_length` bytes, at most doubling them."""
    offset = next_length - prefix_length
    is_first_pass = prefix_length == PACKED_BYTES

    def load_block(rows):
        block = (
            _Block.of_passages(rows)
            if is_first_pass
            else _Block.of_ranks(rows, rank_type)
        )
        return block.pairable(offset, next_length)

    def group_pairs(block):
        is_active = block.is_open[:-offset]
        return Groups.of(
            block.ranks[:-offset][is_active], block.ranks[offset:][is_active]
        )

    def build_requests(block, pairs):
        first_indices = np.flatnonzero(block.is_open).take(pairs.first_rows)
        return {
            "left": block.ranks.take(first_indices),
            "right": block.ranks[offset:].take(first_indices),
            "position": block.positions(rank_type).take(first_indices),
            "is_repeated": pairs.sizes > 1,
        }

    def assign_ranks(left, right, position, is_repeated):
        pairs = Groups.of(left, right, seed=1)
        is_shared = (pairs.sizes > 1) | is_repeated.take(pairs.first_rows)
        return pairs.spread(
            np.where(is_shared, pairs.reduce(np.minimum, position), _UNIQUE_RANK)
        )

    key_type = np.uint64 if is_first_pass else rank_type
    dtypes = {
        "left": key_type,
        "right": key_type,
        "position": rank_type,
        "is_repeated": np.bool_,
    }
    return Exchange(
        load_block,
        group_pairs,
        build_requests,
        dtypes,
        assign_ranks,
        rank_type,
        _Block.reranked,
        _RANKED_BLOCK_SCHEMA,
    )
