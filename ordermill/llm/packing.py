"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

Documents are hash-partitioned into groups, and each group is tokenized and packed independently. A
document is split only into full-length chunks and one remainder. With thousands of remainders per
group, almost no padding is needed.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from ordermill.llm.documents import keyed_texts
from ordermill.llm.tasks import apply_to_groups
from ordermill.llm.tokens import ID_BYTES, serialize_ids, make_text_encoder

# Per-document memory overhead in a task, expressed in equivalent bytes of text.
_BYTES_PER_ROW = 100
# Convert rows to Python objects in batches to avoid holding a group's text in memory twice.
_ROWS_PER_BATCH = 64

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "copy": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    group_bytes: int = 8 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document chunk, assigned to a sequence of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `eos_id`, `doc_tokens` in total. A chunk's
    `ids` hold `length` tokens beginning at `start`, and are placed at `offset` in sequence
    `sequence_id`. Chunks are contiguous within a sequence, but sequence ids are not consecutive.
    Each group holds about `group_bytes` of text.

    Null or empty text is encoded as just `eos_id`, and long text spans as many sequences as needed.
    Document ids may be null. Rows with the same id and text are each packed separately and numbered
    from 0 in `copy`. Ties between chunks of equal length are broken by `seed`, so results are
    deterministic. Empty input produces empty output, and no other columns are read.
    """
    texts = keyed_texts(docs, id_column, text_column)
    doc_stats = texts.groupBy("doc").agg(
        count("*").alias("copies"),
        F.sum(length("text") + _BYTES_PER_ROW).alias("weight"),
    )
    total_bytes, max_copies = doc_stats.agg(F.sum("weight"), F.max("copies")).first()
    n_groups = max(1, math.ceil((total_bytes or 0) / group_bytes))

    if max_copies == 1:
        numbered = texts.withColumn("copy", lit(0).cast("long"))
    else:
        doc_counts = texts.groupBy("doc").agg(
            expr("any_value(text) text"), expr("count(*) n")
        )
        numbered = doc_counts.selectExpr(
            "doc", "text", "explode(sequence(0, n - 1)) AS copy"
        )
    shuffle_key = xxhash64(lit(seed), "doc", "copy")
    partitioned = numbered.select(
        "doc.id",
        "copy",
        "text",
        shuffle_key.alias("lot"),
        pmod(shuffle_key, lit(n_groups)).alias("group"),
    )

    encode = make_text_encoder(docs.sparkSession, tokenizer_file)
    eos_bytes = serialize_ids(eos_id)

    def pack(rows: pa.Table) -> dict:
        return _pack_group(
            rows, lambda text: encode(text) + eos_bytes, capacity, n_groups
        )

    return apply_to_groups(partitioned, ["group"], pack, _PIECE_SCHEMA)


def assemble_sequences(chunks: DataFrame, capacity: int, padding_id: int) -> DataFrame:
    """Return `ids` padded to `capacity`, `n_tokens` and chunk `offsets` for each `sequence_id`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, capacity * ID_BYTES, lit(serialize_ids(padding_id)))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded.alias("ids"), "n_tokens", offsets)


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Return each item's (bin, offset), placing items longest first in the first bin that fits.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding a bin takes O(log n) time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    placements = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= lengths[item] else 2 * node + 1
        placements[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= lengths[item]
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def _pack_group(rows: pa.Table, encode: Callable, capacity: int, n_groups: int) -> dict:
    chunks, shuffle_keys = [], []
    for row in (
        row for batch in rows.to_batches(_ROWS_PER_BATCH) for row in batch.to_pylist()
    ):
        ids = encode(row["text"])
        n_tokens = len(ids) // ID_BYTES
        for start in range(0, n_tokens, capacity):
            chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
            chunks.append(
                (row["id"], row["copy"], start, len(chunk) // ID_BYTES, n_tokens, chunk)
            )
            shuffle_keys.append(row["lot"])
    chunks = [
        chunks[i]
        for i in sorted(range(len(shuffle_keys)), key=shuffle_keys.__getitem__)
    ]

    columns = dict(zip(_PIECE_SCHEMA.names, map(list, zip(*chunks))))
    placements = first_fit_decreasing(columns["length"], capacity)
    group_id = rows["group"][0].as_py()
    return {
        **columns,
        "sequence_id": [bin_index * n_groups + group_id for bin_index, _ in placements],
        "offset": [offset for _, offset in placements],
    }
