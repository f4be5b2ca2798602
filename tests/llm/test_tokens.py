"""Test token counts and sequence packing against direct tokenizer output for each full text."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from ordermill.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
)
from ordermill.llm.tokens import serialize_ids, make_text_encoder, tokenizer_path
from tests.comparison import assert_rows, collect_dicts
from tests.llm.corpus import TEXT_SCHEMA, make_df, generate_text, read_sample_rows

FRAGMENTS = [*" \n\v\xa0\x1c", "\u0301", "'s", "it", "ΟΣ", "İ", "12", "<|endoftext|>"]
LATIN_WORDS = st.from_regex(" [A-Za-zª-ſ]{1,6}[.,!]{0,2} ", fullmatch=True)
EDGE_CASE_DOCS = [
    *(
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 20_000)),
    ),
    *((seed, generate_text(seed, seed % 90 + 1)) for seed in range(10, 300)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(queries.VOCABULARY_FILE)


def encode_docs(vocabulary, docs):
    texts = [text or "" for _, text in docs]
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_length_profile(lengths, limits):
    lengths = np.array(lengths)
    return [
        (
            limit,
            *(
                int(n.sum())
                for n in (lengths == limit, lengths > limit, lengths[lengths > limit])
            ),
            int(np.minimum(lengths, limit).sum()),
            float((lengths <= limit).mean()),
            *(len(lengths), int(lengths.sum())),
        )
        for limit in {*lengths.tolist(), *limits}
    ]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return list(sequence_lengths.values())


@pytest.mark.parametrize("file_name", [queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(spark, file_name):
    encode = make_text_encoder(spark, tokenizer_path(file_name))
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4) | LATIN_WORDS).map(
            "".join
        )
    )
    def assert_matches_tokenizer(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == serialize_ids(*ids)

    assert_matches_tokenizer()


def test_sample_length_profile_matches_reference(spark, sample_dir, vocabulary):
    ids = encode_docs(
        vocabulary, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = reference_length_profile(
        [len(row) for row in ids], queries.CONTEXT_LIMITS
    )
    assert_rows(queries.token_length_profile(spark, sample_dir), expected)


def test_profile_and_quantiles_of_edge_case_rows(spark, vocabulary, large_data_plans):
    schema = f"{TEXT_SCHEMA}, length string, n_docs string"
    docs_df = make_df(spark, [(*doc, "x", "y") for doc in EDGE_CASE_DOCS], schema)
    histogram_df = length_histogram(docs_df, vocabulary)
    lengths = sorted(map(len, encode_docs(vocabulary, EDGE_CASE_DOCS)))
    assert_rows(
        length_profile(histogram_df, [0, 7, 10**6]),
        reference_length_profile(lengths, [0, 7, 10**6]),
    )
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    expected = [
        (quantile, lengths[max(math.ceil(quantile * len(lengths)) - 1, 0)])
        for quantile in quantiles
    ]
    assert_rows(length_quantiles(histogram_df, quantiles), expected)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(first_fit_decreasing(lengths, 20))) == expected


def test_packs_sample_documents_losslessly_with_high_utilization(
    spark, sample_dir, vocabulary
):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    token_ids_by_doc = {
        doc_id: [*row, 1]
        for (doc_id, _), row in zip(docs, encode_docs(vocabulary, docs))
    }
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = (
            token_ids_by_doc[piece["doc_id"]],
            doc_offsets[piece["doc_id"]],
        )
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            serialize_ids(*token_ids[start : start + piece["length"]])
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_packing(spark, vocabulary, large_data_plans):
    rows = [(*doc, "x", "y") for doc in EDGE_CASE_DOCS]
    schema = f"{TEXT_SCHEMA}, lot string, copy string"
    packed_df, packed_reversed_df = (
        pack_documents(
            make_df(spark, input_rows, schema), vocabulary, 1, 256, group_bytes=50_000
        )
        for input_rows in (rows, rows[::-1])
    )
    pieces = sorted(collect_dicts(packed_df), key=lambda piece: piece["start"])
    assert_rows(packed_reversed_df, [tuple(piece.values()) for piece in pieces])
    assert max(get_sequence_lengths(pieces)) <= 256

    sequences, unpacked_ids = {}, defaultdict(list)
    for row in collect_dicts(assemble_sequences(packed_df, 256, padding_id=7)):
        ids = sequences[row["sequence_id"]] = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids[row["n_tokens"] :] == [7] * (256 - row["n_tokens"])
    for piece in pieces:
        ids = sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        unpacked_ids[piece["doc_id"], piece["copy"]] += ids
    assert sorted(unpacked_ids.values()) == sorted(
        [*row, 1] for row in encode_docs(vocabulary, EDGE_CASE_DOCS)
    )


def test_empty_input(spark, vocabulary):
    empty_df = make_df(spark, [], TEXT_SCHEMA)
    assert length_profile(length_histogram(empty_df, vocabulary), [512]).count() == 0
    assert pack_documents(empty_df, vocabulary, 1).count() == 0
