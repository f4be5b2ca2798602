"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from ordermill.operators.orders import type_orders
from ordermill.queries import (
    link_board,
    order_audits,
    sales_reports,
    sales_totals,
    server_logs,
)
from ordermill.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_order_parsing_uses_no_shuffle_or_python_udf(spark, sample_dir, plan_of):
    plan = plan_of(type_orders(read_table(spark, sample_dir, "order_messages")))
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        sales_totals.sales_by_source_state,
        sales_totals.enrich_orders,
        order_audits.order_redeliveries,
        order_audits.order_field_quality,
        order_audits.approx_hot_keys,
    ],
)
def test_messages_are_parsed_once(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("from_json") == 1
    assert plan.count("order_messages.parquet") == 1


def test_log_line_regex_is_evaluated_once(spark, sample_dir, plan_of):
    assert (
        plan_of(server_logs.access_minute_series(spark, sample_dir)).count("RLIKE") == 1
    )


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(sales_reports.sales_cube(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<total:double,customer_id:string>",
        "struct<customer_id:string,source:string,state:string>",
    }


def test_status_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(link_board.failed_responses(spark, sample_dir))
    assert "Or(LessThan(status,200),GreaterThan(status,299))" in plan


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(sales_reports.top_products_by_category(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan
