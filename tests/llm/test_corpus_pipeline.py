"""Tests for the five corpus pipeline stages, individually and end to end, on synthetic data."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from ordermill.llm.workspace import workspace
from tests.comparison import collect_dicts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    make_df,
    generate_text,
)

PASSAGE = generate_text(999, 60)
TEXTS = {
    **{doc_id: generate_text(doc_id, 150) for doc_id in range(40)},
    40: generate_text(0, 150),
    41: replace_random_words(generate_text(1, 150), 1, 2),
    42: f"{generate_text(42, 150)}\n{PASSAGE}",
    43: f"{generate_text(43, 150)} {PASSAGE}",
    44: None,
    45: "",
    **{
        doc_id: generate_text(doc_id, 150).replace(" ", "$$$ ")
        for doc_id in range(46, 52)
    },
}
ROWS = [
    (doc_id, text, "en", ["a", "b", None][doc_id % 3], len(text or ""))
    for doc_id, text in TEXTS.items()
]
COLLIDING_COLUMN_NAMES = "doc row rest size kept repeated_spans mix_offsets mix_offset copy component_id".split()


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs = make_df(spark, ROWS, DOCUMENT_SCHEMA)
    results = []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, str(tmp_path))
        assert output_df.dtypes == docs.dtypes
        results.append(collect_dicts(output_df))
        docs = make_df(spark, [row.values() for row in results[-1]], DOCUMENT_SCHEMA)
    filtered_rows, deduplicated_rows, span_deduplicated_rows, mixed_rows = results

    assert sorted(row["doc_id"] for row in filtered_rows) == list(range(44))
    assert sorted(row["doc_id"] for row in deduplicated_rows) == [*range(40), 42, 43]
    expected = {
        **{doc_id: TEXTS[doc_id] for doc_id in [*range(40), 42]},
        43: f"{generate_text(43, 150)} ",
    }
    assert {row["doc_id"]: row["text"] for row in span_deduplicated_rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in span_deduplicated_rows)
    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert (
        all(row in span_deduplicated_rows for row in mixed_rows)
        and max(copy_counts.values()) == 2
    )
    assert abs(len(mixed_rows) - 1.5 * len(span_deduplicated_rows)) <= 2

    segments = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    assert (
        Counter(segment["doc_id"] for segment in segments if segment["start"] == 0)
        == copy_counts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, name, stage
):
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        (2, generate_text(2, 20_000), "en", "a", 0),
    ]
    rows += [(3, generate_text(3, 80), None, "b", None)] * 2
    schema_ddl = ", ".join(
        [DOCUMENT_SCHEMA, *(f"{column} string" for column in COLLIDING_COLUMN_NAMES)]
    )
    docs = make_df(spark, [(*row, *COLLIDING_COLUMN_NAMES) for row in rows], schema_ddl)
    result = collect_dicts(stage(spark, docs, ""))
    if name == "packing":
        assert sum(segment["start"] == 0 for segment in result) == len(rows)
    else:
        assert {2, 3} <= {row["doc_id"] for row in result}
        assert all(row in collect_dicts(docs) for row in result)
    assert stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), "").collect() == []


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark, "trial") as materialize:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
