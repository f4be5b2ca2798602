"""Exact substring deduplication that keeps the first occurrence of each long substring.

Repeats are found by ranking suffixes with prefix doubling. Two prefilters avoid unnecessary work:
exact duplicates of earlier documents are not ranked again, and a suffix is skipped if its anchor
occurs only once in the corpus. A string's anchor is its half-length substring whose leading bytes
have the minimum hash, so equal strings have equal anchors (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    sha2,
    sort_array,
    struct,
)

from ordermill.llm.arrays import changes, scramble, combine_sliding_windows
from ordermill.llm.documents import (
    DOCUMENT_KEY,
    left_join_results,
    document_key,
    keyed_texts,
    utf8_bytes,
)
from ordermill.llm.exchange import key_count_exchange, text_block_count, with_text_block
from ordermill.llm.prefix_doubling import PACKED_BYTES, packed_prefixes, repeated_spans
from ordermill.llm.tasks import make_scalar_udf
from ordermill.llm.workspace import workspace
from ordermill.plans.reuse import materialize_as_table

# Scan texts in overlapping segments so a long text needs no more memory than many short ones.
_STARTS_PER_SEGMENT = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PASSAGE_SCHEMA = pa.schema(
    {
        "doc": DOCUMENT_KEY,
        "start": pa.int64(),
        "text": pa.binary(),
        "length": pa.int64(),
        "likeness": pa.int64(),
    }
)
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `repeated_spans`: the `start` and exclusive `stop` of each maximal run of repeated bytes.

    A byte of the UTF-8 text is repeated if it is part of a `min_length`-byte substring that also
    occurs earlier, either in a document with a smaller id or at a lower offset in the same one.
    Substrings may overlap but never cross documents. Matching is exact, regardless of hash
    collisions.

    Null, empty and short texts have no spans, and text length is unbounded. Null ids sort first.
    Rows with the same id and text count as one document and get the same spans; different texts
    with the same id are ordered by hash. Empty input yields empty output, and other columns pass
    through.
    """
    if min_length < 2 * PACKED_BYTES:
        raise ValueError(f"min_length must be at least {2 * PACKED_BYTES}")
    texts = keyed_texts(docs, id_column, text_column).filter(
        F.length("text") >= min_length
    )

    with workspace(docs.sparkSession, "suffixes") as store:
        digests = texts.select(
            "doc", sha2("text", 256).alias("digest"), F.length("text")
        )
        digests = store(digests.toDF("doc", "digest", "stop"))
        duplicates = store(_exact_duplicate_spans(digests))
        num_blocks = text_block_count(digests, col("stop"))
        passages = store(_anchored_passages(texts, duplicates, num_blocks, min_length))
        spans = repeated_spans(passages, min_length, store).unionByName(duplicates)
        merged_spans = materialize_as_table(
            _merge_spans_per_document(spans), "repeated_spans"
        )

    annotated = left_join_results(
        docs, document_key(id_column, text_column), merged_spans
    )
    return annotated.withColumn(
        "repeated_spans", coalesce("repeated_spans", array().cast(_SPANS_TYPE))
    )


def remove_spans_from_bytes(
    spark: SparkSession, text: Column | str, spans: Column | str
) -> Column:
    """Remove spans from the text's UTF-8 bytes. Span boundaries may split a character."""

    def remove_spans(data, byte_spans):
        return b"".join(_slices_outside_spans(data, byte_spans))

    return make_scalar_udf(spark, remove_spans, "binary")(utf8_bytes(text), spans)


def remove_spans_from_text(
    spark: SparkSession, text: Column | str, spans: Column | str
) -> Column:
    """Remove spans from the text, dropping partially covered characters. Nulls are preserved."""

    def remove_spans(value, byte_spans):
        if not byte_spans:
            return value
        return "".join(
            chunk.decode(errors="ignore")
            for chunk in _slices_outside_spans(value.encode(), byte_spans)
        )

    return make_scalar_udf(spark, remove_spans, "string")(text, spans)


def _slices_outside_spans(data: bytes, spans: list) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield data[position : span["start"]]
        position = span["stop"]
    yield data[position:]


def _exact_duplicate_spans(digests: DataFrame) -> DataFrame:
    """Return a full-length span for each exact duplicate of an earlier document."""
    first_occurrences = digests.groupBy("digest").agg(F.min("doc").alias("doc"))
    duplicates = digests.join(first_occurrences, "doc", "anti")
    return duplicates.selectExpr("doc", "0L AS start", "CAST(stop AS long)").distinct()


def _anchored_passages(
    texts: DataFrame, duplicates: DataFrame, num_blocks: int, length: int
) -> DataFrame:
    """Return candidate passages covering every `length`-byte substring with a non-unique anchor."""
    exchange = key_count_exchange(
        lambda rows: _AnchoredBlock(rows, length),
        _AnchoredBlock.passages,
        _PASSAGE_SCHEMA,
    )
    # A null-text tombstone row makes its block skip that document, avoiding a join on all texts.
    with_tombstones = texts.unionByName(
        duplicates.select("doc"), allowMissingColumns=True
    )
    return exchange.run(with_text_block(with_tombstones, num_blocks), num_blocks)


@dataclass(frozen=True)
class _Segment:
    """A text segment in which substrings starting between consecutive `edges` share an anchor."""

    doc: tuple
    start: int
    text: bytes
    anchors: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, doc: tuple, start: int, text: bytes, length: int) -> "_Segment":
        offsets = np.arange(0, length // 2, PACKED_BYTES)
        anchor_length = PACKED_BYTES * len(offsets)
        prefixes = packed_prefixes(text)
        # Store the position in the low bits so each occurrence of an anchor is counted separately.
        hashes = prefixes[: len(text) - anchor_length + 1] * _HASH_MULTIPLIER
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        min_hashes = combine_sliding_windows(
            hashes, length - anchor_length + 1, np.minimum
        )
        edges = np.flatnonzero(changes(min_hashes))
        positions = (min_hashes.take(edges) & _POSITION_MASK).view(np.int64)
        partial_hashes = scramble(
            prefixes.take(offsets[:, None] + positions)
            + offsets.view(np.uint64)[:, None]
        )
        return cls(
            doc,
            start,
            text,
            partial_hashes.sum(axis=0),
            np.append(edges, len(min_hashes)),
        )

    def shared_stretches(self, is_shared: np.ndarray, length: int) -> Iterator[tuple]:
        """Merge overlapping substrings with shared anchors into (start, stop, min anchor) tuples."""
        shared_indices = np.flatnonzero(is_shared)
        starts = self.edges[shared_indices]
        stops = self.edges[shared_indices + 1] + length - 1
        run_starts = np.flatnonzero(np.append(True, starts[1:] >= stops[:-1]))
        min_anchors = np.minimum.reduceat(
            self.anchors[shared_indices], run_starts
        ).view(np.int64)
        return zip(
            starts[run_starts], np.maximum.reduceat(stops, run_starts), min_anchors
        )


class _AnchoredBlock:
    """The segments and anchors of the documents in one block."""

    def __init__(self, rows: pa.Table, length: int):
        docs = [tuple(doc.values()) for doc in rows["doc"].to_pylist()]
        texts = rows["text"].to_pylist()
        skipped_docs = {doc for doc, text in zip(docs, texts) if text is None}
        self.length = length
        self.segments = [
            _Segment.of(
                doc,
                start,
                text[start : start + _STARTS_PER_SEGMENT + length - 1],
                length,
            )
            for doc, text in dict(zip(docs, texts)).items()
            if doc not in skipped_docs
            for start in range(0, len(text) - length + 1, _STARTS_PER_SEGMENT)
        ]
        self.keys = np.concatenate(
            [np.empty(0, np.uint64), *(s.anchors for s in self.segments)]
        )

    def passages(self, counts: np.ndarray) -> dict:
        """Return the passages around anchors that occur more than once in the corpus."""
        rows, offset = [], 0
        for segment in self.segments:
            is_shared = counts[offset : offset + len(segment.anchors)] > 1
            offset += len(is_shared)
            if is_shared.any():
                rows += [
                    (
                        segment.doc,
                        segment.start + start,
                        segment.text[start:stop],
                        stop - start,
                        min_anchor,
                    )
                    for start, stop, min_anchor in segment.shared_stretches(
                        is_shared, self.length
                    )
                ]
        return {
            name: [row[i] for row in rows]
            for i, name in enumerate(_PASSAGE_SCHEMA.names)
        }


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    window = Window.partitionBy("doc").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn(
        "is_apart", col("start") > prev_max_stop
    ).withColumn("run", count_if("is_apart").over(window))
    span = struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    merged = with_run_ids.groupBy("doc", "run").agg(span.alias("span"))
    return merged.groupBy("doc").agg(
        sort_array(collect_list("span")).alias("repeated_spans")
    )
