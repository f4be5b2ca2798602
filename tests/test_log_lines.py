"""Tests for log parsing, ingestion and template mining. All log lines are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.jobs import logs
from ordermill.models.log_templates import mine_templates
from ordermill.operators.access_logs import method_profile, valid_requests
from ordermill.operators.app_logs import parse_events
from ordermill.queries.server_logs import mine_log_templates
from ordermill.schemas import TIMESTAMPED_LINE_SCHEMA
from ordermill.session import session_settings
from ordermill.sinks.tables import QuarantiningTable
from ordermill.streaming.runner import Schedule, await_queries
from ordermill.streaming.text_logs import TextLogs
from tests.builders import timestamp_at, make_df
from tests.comparison import assert_rows, collect_dicts, collect_rows, run_sql

REQUEST_LOG_LINE = (
    "2025-03-01T00:00:00+00:00 level=info method=GET url=/ status=200 duration=87ms"
)


def make_log_lines_df(spark, lines):
    return make_df(
        spark,
        [
            ("a.log", line_no, line, timestamp_at())
            for line_no, line in enumerate(lines, 1)
        ],
        TIMESTAMPED_LINE_SCHEMA,
    )


def test_access_log_ingestion_is_idempotent_and_quarantines_invalid_lines(
    spark, tmp_path
):
    edge_case_line = "2025-03-01T05:30:00.5+05:30 level== method=get url=/é?a=\t status=099 duration=007ms"
    corruptions = [
        ("ms", "ms\n"),
        (" url", "  url"),
        ("+00:00", "Z"),
        (":00+", ":00.1234567+"),
        ("03-01", "02-29"),
        ("T00", "T24"),
        ("GET", ""),
        ("200", "2000"),
        ("200", "２００"),
        ("87", "-87"),
        ("87", "1" * 13),
    ]
    invalid_lines = [
        "",
        REQUEST_LOG_LINE * 2,
        *(REQUEST_LOG_LINE.replace(*corruption) for corruption in corruptions),
    ]
    for _ in range(2):
        table = logs.ingest_access_logs(
            make_log_lines_df(
                spark, [REQUEST_LOG_LINE, edge_case_line, *invalid_lines]
            ),
            str(tmp_path),
        )

    assert_rows(
        table.accepted(),
        [
            ("a.log", 1, timestamp_at(), "info", "GET", "/", 200, 87),
            ("a.log", 2, timestamp_at(seconds=0.5), "=", "get", "/é?a=\t", 99, 7),
        ],
    )
    assert_rows(
        table.quarantined(), [("a.log", *line) for line in enumerate(invalid_lines, 3)]
    )


def test_request_rate_is_null_for_zero_time_span(spark):
    profile_df = method_profile(
        valid_requests(make_log_lines_df(spark, [REQUEST_LOG_LINE, REQUEST_LOG_LINE]))
    )
    assert_rows(profile_df, [("GET", 2, 1.0, 0.0, 87.0, 87, 87, None)])


def test_parses_values_from_key_value_lines(spark):
    long_text = 'word \\" ' * 50_000
    cases = {
        "msg=a=b": "a=b",
        "msg=": "",
        'msg=""': "",
        r"msg=a\n": r"a\n",
        r'msg="a\n\r\t\q\"\\n\\\n"': 'a\n\r\tq"\\n\\\n',
        'msg=first msg="last one" x=1': "last one",
        'err="x msg=inner" Msg=a xmsg=b': None,
        "x=1 " * 50_000 + "msg=end": "end",
        f'msg="{long_text}"': long_text.replace("\\", ""),
    }
    events_df = parse_events(make_log_lines_df(spark, cases)).orderBy("line_no")
    assert collect_rows(events_df.select("is_valid", "msg")) == [
        (True, text) for text in cases.values()
    ]


def test_quarantines_malformed_key_value_lines(spark, tmp_path):
    invalid_lines = [
        "",
        "text",
        "=a",
        "a=1 ",
        " a=1",
        "a=1  b=2",
        'a="x',
        'a="x"y',
        'a=x"y',
        r'a="x\"',
    ]
    table = logs.ingest_app_logs(
        make_log_lines_df(spark, ["status=503", "status=50", *invalid_lines]),
        str(tmp_path),
    )
    assert_rows(table.accepted().select("line_no", "status"), [(1, 503), (2, None)])
    assert_rows(
        table.quarantined().select("line_no", "line"), enumerate(invalid_lines, 3)
    )


def test_mining_merges_variants_and_keeps_rare_new_template_separate(spark):
    names = ["ash", "birch", "cedar", "elm", "fir", "oak"]
    baseline_lines = [
        *(
            f'level=error msg="timeout after {n}ms" url=http://a.test/{n}'
            for n in range(3)
        ),
        *(f'level=warn msg="shard {name} is slow"' for name in names),
        *(f'level=info msg="{name} signed in"' for name in names),
        *['level=error msg="invalid id"', 'level=ERROR msg="invalid id"'] * 20,
        "\t/src/handler:12 +0x1f",
        "",
    ]
    recent_df = make_df(
        spark,
        [("b.log", 1, 'level=error msg="invalid token"', timestamp_at(days=3))],
        TIMESTAMPED_LINE_SCHEMA,
    )
    templates_df = mine_templates(
        make_log_lines_df(spark, baseline_lines).union(recent_df)
    )
    assert_rows(
        templates_df.select("level", "template", "parameters", "line_count", "is_new"),
        [
            ("error", "timeout after <*>", "url", 3, False),
            ("warn", "shard <*> is slow", "", 6, False),
            ("info", "<*> signed in", "", 6, False),
            ("error", "invalid id", "", 40, False),
            ("error", "invalid token", "", 1, True),
            (None, "<*> <*>", None, 1, False),
        ],
    )


def test_mining_separates_errors_with_shared_prefix_and_flags_latest_as_new(spark):
    operations = [
        "opening file",
        "parsing list",
        "loading cache",
        "parsing body",
        "sending mail",
    ]
    lines = [
        f'level=error msg="error {operation}" err=EOF'
        for operation in [*operations, "closing socket"]
    ]
    recent_df = make_df(
        spark, [("b.log", 1, lines[-1], timestamp_at(days=9))], TIMESTAMPED_LINE_SCHEMA
    )
    templates_df = mine_templates(
        make_log_lines_df(spark, lines[:-1]).union(recent_df)
    ).select("template", "is_new")
    expected = [(f"error {operation} | EOF", False) for operation in operations]
    assert_rows(templates_df, [*expected, ("error closing socket | EOF", True)])


def test_lines_are_numbered_exactly_once_across_file_splits_and_crash_recovery(
    spark, tmp_path, monkeypatch
):
    files = {
        "access/a.log": f"\ufeff{REQUEST_LOG_LINE}\r\n\r{REQUEST_LOG_LINE}\n"
        + "x\n" * 3000,
        "access/b.log": "no end",
        "app/c.log": "level=info status=503\n\n",
    }
    for file_name, text in files.items():
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_bytes(text.encode())
    job = TextLogs(spark, f"{tmp_path}/out")
    schedule = Schedule(f"{tmp_path}/state", catch_up=True)

    def run_streaming_job():
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            await_queries(
                job.start(f"{tmp_path}/access", f"{tmp_path}/app", schedule, 1)
            )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(QuarantiningTable, "append")
        run_streaming_job()
    run_streaming_job()

    expected = [
        ("a.log", 1, 200, None),
        ("a.log", 2, None, ""),
        ("a.log", 3, 200, None),
    ]
    expected += [("a.log", line_no, None, "x") for line_no in range(4, 3004)]
    expected += [
        ("b.log", 1, None, "no end"),
        ("c.log", 1, 503, None),
        ("c.log", 2, None, ""),
    ]
    file_name = "substring_index(file_name, '/', -1)"
    assert_rows(
        job.outcomes().selectExpr(file_name, "line_no", "status", "rejected_line"),
        expected,
    )
    numbered_lines_df = spark.read.parquet(job.lines_folder("app")).filter(
        "logged_at IS NOT NULL"
    )
    assert_rows(
        numbered_lines_df.select("line_no", "line"),
        [(1, "level=info status=503"), (2, "")],
    )


def test_small_template_set_covers_all_sample_lines(spark, sample_dir):
    templates = collect_dicts(mine_log_templates(spark, sample_dir))
    count_sql = (
        "SELECT count(*), count(DISTINCT line) FROM app_log_lines WHERE line <> ''"
    )
    [(line_count, distinct_line_count)] = collect_rows(run_sql(count_sql, sample_dir))
    assert sum(template["line_count"] for template in templates) == line_count
    assert len({template["template_id"] for template in templates}) == len(templates)
    assert len(templates) < distinct_line_count / 20
