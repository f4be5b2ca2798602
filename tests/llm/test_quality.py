"""Test text metrics against a reference implementation and the label model against known labels."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.quality import LabelModel, QualityFilter, QualityRule
from ordermill.llm.text_measures import measure_text
from tests.comparison import assert_rows, collect_dicts, collect_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_df,
    generate_text,
    read_sample_rows,
    split_words,
)

FRAGMENTS = ["a b c d e ", "a ", "é#", "😀", "x y\n", "<|>", *"\n\r\v\xa0\x1c\x85"]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
    repeated_starts = [
        start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len({start + offset for start in repeated_starts for offset in range(5)}),
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_base_metrics_match_reference(text):
    assert measure_text(text.encode())[:5] == reference_base_metrics(text)


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    predictions = dict(
        collect_rows(verdicts_df.filter("n_words >= 10").select("doc_id", "kept"))
    )
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    predictions_on_good, predictions_on_poor = (
        [
            predictions[doc_id]
            for doc_id, quality in labels
            if quality == label and doc_id in predictions
        ]
        for label in (1, 0)
    )
    assert np.mean(predictions_on_good) > 0.95 and np.mean(predictions_on_poor) < 0.1


def test_label_model_recovers_rule_accuracies(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.99, 0.8])
    accuracy_on_poor = np.array([0.9, 0.5, 0.6, 0.7, 0.85])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_poor
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)

    rules = [QualityRule(name, f"{name} > 0", f"{name} < 0") for name in "abcde"]
    model = LabelModel.fit(
        make_df(spark, votes.tolist(), "a int, b int, c int, d int, e int"), rules
    )
    assert abs(model.good_share - 0.7) < 0.02
    assert np.allclose(model.accuracy_on_good, accuracy_on_good, atol=0.03)
    assert np.allclose(model.accuracy_on_poor, accuracy_on_poor, atol=0.03)


def test_rejects_junk_but_tolerates_single_rule_failure(spark, large_data_plans):
    # The junk texts are synthetic.
    junk_texts = [
        generate_text(seed, 200).upper().replace(" ", "!! ") for seed in range(10)
    ]
    junk_texts += [generate_text(seed, 200).replace(" ", "### ") for seed in range(10)]
    clean_texts = [generate_text(seed, 30 + 5 * seed) for seed in range(100)] + [
        generate_text(0, 50_000)
    ]
    repeated_line_texts = [
        generate_text(seed, 200) + "\nAmen." * 6 for seed in range(10)
    ]
    docs_df = make_df(
        spark,
        list(enumerate(junk_texts + clean_texts + repeated_line_texts)),
        TEXT_SCHEMA,
    )
    for row in collect_dicts(QualityFilter().with_verdicts(docs_df)):
        assert row["kept"] == (row["text"] not in junk_texts)
        assert row["text"] not in repeated_line_texts or row["objections"] == [
            "repeated_lines"
        ]


def test_edge_case_rows_and_column_collisions(spark):
    valid_text = generate_text(1, 80)
    rows = [(1, None), (2, ""), (3, "too short"), (4, "a b c d e " * 9)]
    rows += [(None, valid_text), (5, valid_text), (5, valid_text)]
    docs_df = make_df(
        spark,
        [(*row, "old", "d") for row in rows],
        f"{TEXT_SCHEMA}, kept string, doc string",
    )
    expected = [
        (doc_id, text != valid_text, text == valid_text, "d") for doc_id, text in rows
    ]
    verdicts_df = QualityFilter().with_verdicts(docs_df)
    assert_rows(verdicts_df.select("doc_id", "base_failed", "kept", "doc"), expected)
    assert_rows(
        QualityFilter().drop_poor(docs_df), [(*row, "old", "d") for row in rows[4:]]
    )


def test_empty_input(spark):
    assert QualityFilter().with_verdicts(make_df(spark, [], TEXT_SCHEMA)).count() == 0
