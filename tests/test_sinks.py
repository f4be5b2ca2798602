"""Tests that batch writes to sink tables are idempotent and atomic."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, raise_error
from ordermill.operators.orders import type_orders
from ordermill.sinks.keyed import COMPACTION_CHECK_INTERVAL, KeyedTable
from ordermill.sinks.order_store import ParquetOrderStore
from ordermill.sinks.tables import BatchTable
from ordermill.sources import folders
from tests.builders import make_df, messages, make_order_payload
from tests.comparison import assert_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_rows(table.read(), [])
    for batch_id, rows in [(0, [("a", 1)]), (1, [("b", 2)]), (1, [("b", 2)]), (2, [])]:
        table.append(make_df(spark, rows, KEY_VALUE_SCHEMA), batch_id)
    failing_df = (
        make_df(spark, [("c", 3)], KEY_VALUE_SCHEMA)
        .repartition(2)
        .filter(isnull(raise_error("key")))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.append(failing_df, 3)

    assert table.batch_ids() == [0, 1, 2]
    assert_rows(table.read(), [("a", 1, 0), ("b", 2, 1)])


@pytest.mark.parametrize("many_changes", [False, True])
def test_keyed_table_upserts_deletes_and_compacts(
    spark, tmp_path, request, many_changes
):
    if many_changes:
        request.getfixturevalue("large_data_plans")
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    initial_rows = [("a", 1), ("b", 1), ("c", 1), (None, 1)]
    table.upsert(make_df(spark, initial_rows, KEY_VALUE_SCHEMA), 0)
    changes_df = make_df(spark, [("a", None), ("b", -1), (None, 2)], KEY_VALUE_SCHEMA)
    table.upsert(changes_df, 1, delete=col("value") < 0)
    table.compact()
    table.upsert(make_df(spark, [("b", 3), ("c", 3)], KEY_VALUE_SCHEMA), 2)

    assert_rows(table.read(before=1), initial_rows)
    assert_rows(table.read(before=2), [("a", None), ("c", 1), (None, 2)])
    assert_rows(
        table.read_outcomes(2),
        [
            ("a", None, "kept"),
            ("b", 3, "inserted"),
            ("c", 3, "updated"),
            (None, 2, "kept"),
        ],
    )
    assert not any("changes/batch_id=1" in file for file in table.read().inputFiles())


def test_keyed_table_auto_compacts_only_when_changes_exceed_snapshot_size(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        spark.range(5000).selectExpr("sha1(string(id)) AS key", "0 AS value"), 0
    )
    for check_number in (1, 2):
        table.upsert(
            make_df(spark, [("a", check_number)], KEY_VALUE_SCHEMA),
            check_number * COMPACTION_CHECK_INTERVAL,
        )
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["batch_id=0"]
    assert_rows(table.read().agg(count("*"), F.sum("value")), [(5001, 2)])


def test_snapshot_read_does_not_shuffle_unchanged_rows(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA), 0)
    table.compact()
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out

    table.upsert(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), 1)
    table.read().explain()
    last_branch_of_union = re.search(r"\n {3}\+- (.*)", capsys.readouterr().out)[1]
    assert re.match("BroadcastHashJoin .* LeftAnti", last_branch_of_union)


def test_writer_lists_changes_directory_only_on_first_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ordermill.sinks.keyed.COMPACTION_CHECK_INTERVAL", 2)
    table = KeyedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["key"])
    store = ParquetOrderStore(spark, f"{tmp_path}/store")
    listing_calls = set()
    original_matching = folders.matching
    monkeypatch.setattr(
        folders,
        "matching",
        lambda *args: listing_calls.add((batch_id, args[1]))
        or original_matching(*args),
    )
    for batch_id in range(4):
        previous_count = table.read(before=batch_id).count()
        table.upsert(
            make_df(spark, [(str(batch_id), previous_count)], KEY_VALUE_SCHEMA),
            batch_id,
        )
        store.upsert(
            type_orders(messages(spark, [make_order_payload(order_id=batch_id)])),
            batch_id,
        )
    assert {
        call_batch_id
        for call_batch_id, pattern in listing_calls
        if "/changes/" in pattern
    } == {0}
    assert_rows(table.read(), [(str(i), i) for i in range(4)])
    assert store.orders().count() == 4
