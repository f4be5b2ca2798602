"""Test substring deduplication against a reference that tracks previously seen substrings in a set."""

import hashlib
import random
import re

import pytest

from ordermill.llm import queries
from ordermill.llm.suffix_dedup import (
    remove_spans_from_bytes,
    remove_spans_from_text,
    with_repeated_spans,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    replace_random_words,
    make_df,
    generate_text,
    reference_duplicate_byte_masks,
    read_sample_rows,
)


def collect_spans(spans_df):
    rows = collect_rows(spans_df.select("doc_id", "repeated_spans"))
    return [
        (doc_id, [(span["start"], span["stop"]) for span in spans])
        for doc_id, spans in rows
    ]


def reference_spans(docs, min_length):
    masks = reference_duplicate_byte_masks(docs, min_length).items()
    return {
        doc_id: [match.span() for match in re.finditer(b"\1+", mask)]
        for doc_id, mask in masks
    }


def test_sample_documents_match_reference(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    masks = reference_duplicate_byte_masks(docs, 100)
    expected = []
    for doc_id, text in docs:
        mask = masks[doc_id]
        deduplicated_bytes = bytes(
            byte for byte, is_duplicate in zip(text.encode(), mask) if not is_duplicate
        )
        span_count = len(re.findall(b"\1+", mask))
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                span_count,
                hashlib.sha256(deduplicated_bytes).hexdigest(),
            )
        )
    assert_rows(queries.repeated_strings(spark, sample_dir), expected)


def test_edge_case_texts(spark, large_data_plans):
    base_text = generate_text(1, 300)
    long_text = generate_text(2, 40_000)
    digits = "".join(map(str, range(1000, 1100)))
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            base_text,
            base_text,
            replace_random_words(base_text, 1, 4),
        ),
        *("a" * 100, "b" * 101, "\0" * 300, "xy" * 70_000),
        *(
            digits,
            f"<{digits[:99]}>",
            f"({digits[200:300]})",
            digits[:60],
            digits[60:120],
        ),
        *(long_text, long_text[60_000:140_000], generate_text(3, 100) * 3),
    ]
    docs = [(7 * index - 20, text) for index, text in enumerate(texts)]
    actual = dict(
        collect_spans(with_repeated_spans(make_df(spark, docs[::-1], TEXT_SCHEMA)))
    )
    assert actual == reference_spans(docs, 100)
    assert [actual[doc_id] for doc_id, _ in docs[12:16]] == [[], [(1, 101)], [], []]


@pytest.mark.parametrize("length", [16, 21])
def test_binary_alphabet_with_many_near_duplicate_substrings(spark, length):
    rng = random.Random(length)
    docs = [(n, "".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(80)]
    actual = collect_spans(
        with_repeated_spans(make_df(spark, docs, TEXT_SCHEMA), length)
    )
    assert dict(actual) == reference_spans(docs, length)


def test_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [(None, text), (1, text), (1, text), (2, other_text), (2, other_text)]
    schema = f"{TEXT_SCHEMA}, doc string, start string, repeated_spans string"
    spans_df = with_repeated_spans(
        make_df(spark, [(*row, "d", "s", "old") for row in rows], schema)
    )
    full_text_spans = [(0, len(text.encode()))]
    expected = [
        (None, []),
        (1, full_text_spans),
        (1, full_text_spans),
        (2, []),
        (2, []),
    ]
    assert collect_spans(spans_df.orderBy("doc_id")) == expected
    assert_rows(spans_df.select("doc", "start"), [("d", "s")] * 5)


def test_empty_input(spark):
    assert with_repeated_spans(make_df(spark, [], TEXT_SCHEMA)).count() == 0


def test_span_boundaries_inside_multibyte_characters(spark):
    rows = [("aéxéb", [{"start": 2, "stop": 5}]), ("whole", []), (None, [])]
    spans_df = make_df(
        spark, rows, "text string, spans array<struct<start: long, stop: long>>"
    )
    result_df = spans_df.select(
        remove_spans_from_bytes(spark, "text", "spans").alias("bytes"),
        remove_spans_from_text(spark, "text", "spans"),
    )
    assert_rows(result_df, [(b"a\xc3\xa9b", "ab"), (b"whole", "whole"), (b"", None)])
