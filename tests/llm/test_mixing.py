"""Test source mixing against reference targets computed by iteratively redistributing the budget."""

import math
from collections import Counter
from itertools import accumulate, cycle

from pyspark.sql.functions import col, size

from ordermill.llm import queries
from ordermill.llm.mixing import Mixture
from tests.comparison import assert_rows, collect_dicts, collect_rows
from tests.llm.corpus import make_df, read_sample_rows, split_words

DOC_SIZE_SCHEMA = "doc_id long, source string, tokens long"
WEIGHT_SCHEMA = "source string, weight double"


def reference_token_targets(available_tokens, weights, budget):
    capped_sources = set()
    while True:
        remaining_budget = budget - sum(
            available_tokens[source] for source in capped_sources
        )
        remaining_weight = sum(
            weights[source] for source in weights.keys() - capped_sources
        )
        targets = {
            s: (
                available_tokens[s]
                if s in capped_sources
                else remaining_budget * weights[s] / remaining_weight
            )
            for s in weights
        }
        overallocated_sources = {
            source for source in weights if targets[source] > available_tokens[source]
        }
        if not overallocated_sources:
            return targets
        capped_sources |= overallocated_sources


def test_sample_documents_match_reference(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "source", "text")
    sizes = {doc_id: len(split_words(text)) for doc_id, _, text in docs}
    source_sizes = Counter()
    for doc_id, source, _ in docs:
        source_sizes[source] += sizes[doc_id]
    weights = dict(zip(sorted(source_sizes), cycle([3, 1, 2])))
    targets = reference_token_targets(
        source_sizes + source_sizes, weights, 1.5 * source_sizes.total()
    )

    mixed_rows = collect_dicts(queries.source_mix(spark, sample_dir))
    sampled_tokens = Counter()
    assert {row["doc_id"]: row["size"] for row in mixed_rows} == sizes and len(
        mixed_rows
    ) == len(docs)
    for row in mixed_rows:
        assert row["source_size"] == source_sizes[row["source"]]
        assert math.isclose(row["target"], targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_tokens[row["source"]] += row["taken"]
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= max(sizes.values())
        for source in targets
    )


def test_mix_is_deterministic_and_every_prefix_follows_weights(spark, large_data_plans):
    rows = [(n, ["hot", "hot", "cold", None][n % 4], n % 9 + 1) for n in range(2000)]
    weights = {"hot": 0.2, "cold": 0.5, None: 0.3}
    mixture = Mixture(
        make_df(spark, weights.items(), WEIGHT_SCHEMA), budget=9000, most_epochs=2
    )
    mixed_rows = collect_rows(
        mixture.mix(make_df(spark, rows, DOC_SIZE_SCHEMA), col("tokens")).orderBy(
            "mix_offset"
        )
    )
    assert_rows(
        mixture.mix(make_df(spark, rows[::-1], DOC_SIZE_SCHEMA), col("tokens")),
        mixed_rows,
    )

    offsets = [0, *accumulate(tokens for _, _, tokens, _ in mixed_rows)]
    assert [row[3] for row in mixed_rows] == offsets[:-1] and 9000 - 9 < offsets[
        -1
    ] <= 9000
    cumulative_tokens, finish_times = Counter(), []
    for _, source, tokens, _ in mixed_rows:
        cumulative_tokens[source] += tokens
        finish_times.append(cumulative_tokens[source] / weights[source])
    assert finish_times == sorted(finish_times)

    first_epoch = [doc_id for doc_id, source, _, _ in mixed_rows if source == "cold"][
        :500
    ]
    assert len(set(first_epoch)) == 500 and first_epoch != sorted(first_epoch)


def test_edge_case_rows_column_collisions_and_oversized_budget(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 10**12), (2, "a", None), (3, "a", 0)]
    rows += [(4, "unweighted", 5), (5, "zero", 5), (6, "unset", 5)]
    docs_df = make_df(
        spark,
        [(*row, "u", "s") for row in rows],
        f"{DOC_SIZE_SCHEMA}, unit string, size string",
    )
    weights_df = make_df(
        spark,
        [("a", 1.0), ("zero", 0.0), ("unset", None), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    mixture = Mixture(weights_df, budget=1e15, most_epochs=3)
    size_col = col("tokens")
    mixed_df = mixture.with_targets(mixture.with_offsets(docs_df, size_col), size_col)
    expected = [
        (
            doc_id,
            3 * bool(source == "a" and tokens),
            (3e12 + 30) * (source == "a"),
            "u",
            "s",
        )
        for doc_id, source, tokens in rows
    ]
    assert_rows(
        mixed_df.select("doc_id", size("mix_offsets"), "target", "unit", "size"),
        expected,
    )


def test_empty_input(spark):
    docs_df = make_df(spark, [], DOC_SIZE_SCHEMA)
    size_col = col("tokens")
    mixture = queries.standard_mixture(docs_df, size_col)
    assert (
        mixture.with_targets(mixture.with_offsets(docs_df, size_col), size_col).count()
        == 0
    )
