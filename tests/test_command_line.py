"""Tests for the CLI and its settings file. All addresses and credentials are fake."""

import re
from pathlib import Path

import pytest

from ordermill import cli
from ordermill.queries.index import discover_queries
from ordermill.schemas import (
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    SUBMISSION_SCHEMA,
    TIMESTAMPED_LINE_SCHEMA,
    VOTE_SCHEMA,
    WIRE_FIELDS,
)
from ordermill.settings import Settings, SettingsError
from ordermill.streaming.logs import ErrorCounts, FailureAlerts
from ordermill.streaming.votes import VoteTally
from tests.builders import (
    timestamp_at,
    append_parquet_file,
    make_message_rows,
    make_order_payload,
)
from tests.comparison import assert_rows

ROOT = Path(__file__).parents[1]
EXAMPLE = str(ROOT / "settings.example.toml")
SETTINGS = """
output_folder = "${SHOP}/tables"
schedule = { checkpoints = "${SHOP}/checkpoints" }
customers = { kind = "files", path = "${SHOP}/customers.csv", file_format = "csv" }
store = { kind = "folder", path = "${SHOP}/store" }
changelog = { kind = "folder", path = "${SHOP}/changelog" }
topics.orders = { kind = "folder", path = "${SHOP}/topics/orders" }
topics.replay = { kind = "folder", path = "${SHOP}/topics/replay" }
topics.posts = { kind = "folder", path = "${SHOP}/topics/posts" }
topics.votes = { kind = "folder", path = "${SHOP}/topics/votes" }
feeds.votes = { folder = "${SHOP}/votes" }
feeds.access_logs = { folder = "${SHOP}/web", file_format = "text" }
feeds.app_logs = { folder = "${SHOP}/tables/text_logs/app_lines" }
text_logs = { access_folder = "${SHOP}/web", app_folder = "${SHOP}/board" }
"""


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    (tmp_path / "settings.toml").write_text(SETTINGS)
    (tmp_path / "customers.csv").write_text("customer_id,source,state\n7,Search,TX\n")
    monkeypatch.setenv("SHOP", str(tmp_path))
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(*args):
        cli.main(["--settings", f"{tmp_path}/settings.toml", *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_order_commands_populate_all_outputs_from_csv(spark, run, tmp_path):
    orders_path = tmp_path / "orders.csv"
    lines = [
        ",".join(WIRE_FIELDS),
        "1,2025-03-01,,1,1,,,5,7",
        "1,2025-03-01,,1,1,,,6,7.0",
        "cut",
    ]
    orders_path.write_text("\n".join(lines))
    assert run("publish", orders_path, "--batch-id", 0) == "published 2, set aside 1\n"
    orders_path.write_text("\n".join([*lines, "2,,,1,1,,,10,7"]))
    assert run("resend", orders_path) == "resent 1\n"

    run("consume", "--catch-up")
    consumer = Settings.load(f"{tmp_path}/settings.toml").consumer(spark)
    assert_rows(consumer.summary(), [("Search", "TX", 21.0, 2, 16.0)])
    for *command, output_path, expected_count in [
        ("republish", "replay", "topics/replay", 2),
        ("screen-orders", "tables/screened_orders", 3),
        ("compact-store", "store/snapshots", 2),
        ("archive-orders", "tables/order_archive", 2),
        ("compact-changelog", "tables/current_totals", 1),
        ("backfill-changelog", "tables/rebuilt_changelog", 1),
    ]:
        run(*command)
        assert spark.read.parquet(f"{tmp_path}/{output_path}").count() == expected_count


def test_batch_commands_ingest_customers_requests_and_logs(spark, run, tmp_path):
    (tmp_path / "export.csv").write_text("header\n8,Ann,Email,NY,2025-01-01\n")
    (tmp_path / "access.log").write_text("-- log rotated --\n")
    append_parquet_file(
        tmp_path / "forms", [(1, timestamp_at(), "example.com", "A")], SUBMISSION_SCHEMA
    )
    append_parquet_file(tmp_path / "votes", [(1, timestamp_at(), "5")], VOTE_SCHEMA)
    append_parquet_file(
        tmp_path / "app",
        [("a.log", 1, "level=info", timestamp_at())],
        TIMESTAMPED_LINE_SCHEMA,
    )
    for command, input_path, output_path, expected_count in [
        ("refresh-customers", "export.csv", "tables/customers/changes", 1),
        ("post-links", "forms", "topics/posts", 1),
        ("post-votes", "votes", "topics/votes", 1),
        ("ingest-access-logs", "access.log", "tables/requests", 1),
        ("ingest-app-logs", "app", "tables/events", 1),
    ]:
        run(command, tmp_path / input_path, "--batch-id", 0)
        assert spark.read.parquet(f"{tmp_path}/{output_path}").count() == expected_count

    settings = Settings(
        {"customers": {"kind": "table", "path": f"{tmp_path}/tables/customers"}}
    )
    assert_rows(settings.customers(spark).select("customer_id"), [("7",), ("8",)])
    run("follow", "vote_tally", "--catch-up")
    assert_rows(
        VoteTally(spark, f"{tmp_path}/tables/vote_tally").points(),
        [(5, 1, timestamp_at(), timestamp_at())],
    )


def test_merge_store_upserts_into_seeded_store(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "old", [(order_id, *[None] * 8) for order_id in "12"], ORDER_SCHEMA
    )
    append_parquet_file(
        tmp_path / "backlog",
        make_message_rows([make_order_payload(order_id=2)]),
        MESSAGE_SCHEMA,
    )
    run("seed-store", tmp_path / "old")
    run("merge-store", tmp_path / "backlog", "--batch-id", 0)
    orders_df = Settings.load(f"{tmp_path}/settings.toml").store(spark).orders()
    assert_rows(orders_df.select("order_id", "total"), [("1", None), ("2", 42.5)])


def test_log_jobs_stream_from_text_files_and_numbered_lines(spark, run, tmp_path):
    failure_line = f"{timestamp_at().isoformat()} level=error method=GET url=/ status=500 duration=1ms\n"
    for folder, text in (
        ("web", failure_line * 3),
        ("board", "level=error msg=oops\n" * 2),
    ):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.log").write_text(text)
    run("follow-text-logs", "--catch-up")
    for job in ("failure_alerts", "error_counts"):
        run("follow", job, "--catch-up")
    assert (
        FailureAlerts(spark, f"{tmp_path}/tables/failure_alerts").alerts().count() == 5
    )
    counts_df = ErrorCounts(spark, f"{tmp_path}/tables/error_counts").counts()
    assert_rows(counts_df.select("msg", "error_count"), [("oops", 2)])


def test_lists_queries_and_prints_or_writes_results(spark, run, sample_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )
    assert "body_head" in run("query", "failed_responses", "--data", sample_dir)
    run(
        "query",
        "failed_responses",
        "--data",
        sample_dir,
        "--output",
        tmp_path / "result",
    )
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_documentation_lists_every_query():
    documented_queries = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert documented_queries == list(discover_queries())


def test_invalid_settings_raise_descriptive_errors():
    with pytest.raises(SettingsError, match="lack topics.orders"):
        Settings({}).topic()
    with pytest.raises(SettingsError, match="kafka, folder"):
        Settings({"topics": {"orders": {"kind": "pipe"}}}).topic()
