"""Test near-duplicate grouping against pairwise shingle comparison of all overlapping documents."""

import pytest

from ordermill.llm import queries
from ordermill.llm.jaccard_join import JaccardJoin
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    replace_random_words,
    make_df,
    reference_connected_components,
    generate_text,
    read_sample_rows,
)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.fixture
def product_tasks(monkeypatch):
    """Record the number of block multiplication tasks planned by each join."""
    task_counts = []
    original_plan = JaccardJoin._blocks_per_task

    def plan_and_count_tasks(join, home_pairs):
        task_blocks_df = original_plan(join, home_pairs)
        task_counts.append(task_blocks_df.select("task").distinct().count())
        return task_blocks_df

    monkeypatch.setattr(JaccardJoin, "_blocks_per_task", plan_and_count_tasks)
    return task_counts


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_connected_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_edge_case_texts_and_groups_spanning_many_blocks(spark, large_data_plans):
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    passage = generate_text(3, 60)
    texts = [
        *(
            None,
            None,
            "",
            " \n",
            "One two",
            "one\tTWO",
            "one two three",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ),
        # Sharing 12 of 16 shingles just meets the threshold; 11 of 15 does not.
        *(
            make_numbered_words("a", 0, 20),
            make_numbered_words("a", 0, 16),
            make_numbered_words("b", 0, 19),
            make_numbered_words("b", 0, 15),
        ),
        # These two don't match directly, but are connected through the third.
        *(
            make_numbered_words("c", 0, 24) + " " + make_numbered_words(tail, 0, 5)
            for tail in "de"
        ),
        make_numbered_words("c", 0, 24),
        *(
            make_numbered_words("f", 0, 24) + " " + make_numbered_words(tail, 0, 5)
            for tail in "gh"
        ),
        *(
            make_numbered_words("chain", start, start + 60)
            for start in range(0, 200, 5)
        ),
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(120)),
        *(
            f"{passage} {generate_text(seed, seed % 25 + 1)}"
            for seed in range(100, 160)
        ),
        *(long_text, replace_random_words(long_text, 1, 300)),
    ]
    docs = [((index * 37) % 1009 - 500, text) for index, text in enumerate(texts)]
    result_df = JaccardJoin(block_entries=4096).with_groups(
        make_df(spark, docs, TEXT_SCHEMA)
    )
    assert_rows(result_df.drop("text"), reference_connected_components(docs))


def test_counts_close_duplicates_without_block_multiplication(spark, product_tasks):
    # Each text appears twice so that its edited shingles are shared and it stays a distinct pattern.
    docs = [
        (doc_id, replace_random_words(generate_text(1, 300), doc_id // 2, 2))
        for doc_id in range(400)
    ]
    result_df = JaccardJoin(block_entries=8192).with_groups(
        make_df(spark, docs, TEXT_SCHEMA)
    )
    assert_rows(result_df.drop("text"), reference_connected_components(docs))
    assert product_tasks == [0]


@pytest.mark.parametrize("outsiders", [0, 1])
def test_deduplication_multiplies_group_blocks_only_with_non_members(
    spark, product_tasks, outsiders
):
    # Texts with four edits rarely match each other, but all match the texts with one edit.
    texts = [
        replace_random_words(generate_text(1, 200), seed, 4 if seed % 3 else 1)
        for seed in range(150)
    ]
    docs = list(
        enumerate(
            [
                *texts * 2,
                generate_text(2, 200),
                *[replace_random_words(generate_text(1, 200), 1, 12)] * outsiders,
            ]
        )
    )
    representative_ids = {
        group_id for _, _, group_id, _ in reference_connected_components(docs)
    }
    deduplicated_df = JaccardJoin(block_entries=8192).drop_near_duplicates(
        make_df(spark, docs, TEXT_SCHEMA)
    )
    assert_rows(deduplicated_df, [doc for doc in docs if doc[0] in representative_ids])
    # The group spans ten blocks, and a non-member is compared with each block once.
    assert len(representative_ids) == 2 + outsiders and product_tasks == [
        10 * outsiders
    ]


def test_groups_with_close_and_distant_members_around_several_cores(spark):
    base_texts = [
        generate_text(1, 200),
        replace_random_words(generate_text(1, 200), 0, 4),
        generate_text(1, 200) + " " + generate_text(2, 50),
    ]
    texts = [
        replace_random_words(base_text, seed, seed % 8)
        for base_text in base_texts
        for seed in range(1, 60)
    ]
    docs = list(enumerate(texts + texts[::2]))
    join = JaccardJoin(block_entries=4096)
    expected = reference_connected_components(docs)
    assert_rows(
        join.with_groups(make_df(spark, docs, TEXT_SCHEMA)).drop("text"), expected
    )
    deduplicated_df = join.drop_near_duplicates(make_df(spark, docs, TEXT_SCHEMA))
    assert_rows(
        deduplicated_df,
        [docs[doc_id] for doc_id, _, group_id, _ in expected if doc_id == group_id],
    )


def test_custom_threshold_and_shingle_width(spark):
    docs = [
        (seed, replace_random_words(generate_text(seed % 5, 40), seed, seed % 16))
        for seed in range(80)
    ]
    result_df = JaccardJoin(0.4, shingle_words=2).with_groups(
        make_df(spark, docs, TEXT_SCHEMA)
    )
    assert_rows(
        result_df.drop("text"),
        reference_connected_components(docs, percent=40, width=2),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    third_text = generate_text(3, 100)
    rows = [
        (5, text),
        (5, text),
        (6, replace_random_words(text, 1, 1)),
        (None, other_text),
        (1, other_text),
        (5, third_text),
    ]
    rows += [(8, None), (9, None)]
    schema = f"{TEXT_SCHEMA}, doc string, row string, copy string"
    docs_df = make_df(spark, [(*row, "d", "r", "c") for row in rows], schema)
    expected = [(5, text), (None, other_text), (5, third_text), (8, None), (9, None)]
    assert_rows(
        JaccardJoin().drop_near_duplicates(docs_df),
        [(*row, "d", "r", "c") for row in expected],
    )


def test_empty_input(spark):
    assert JaccardJoin().with_groups(make_df(spark, [], TEXT_SCHEMA)).count() == 0
