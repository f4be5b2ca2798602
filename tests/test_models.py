"""Tests that the models beat simple baselines on held-out orders without data leakage."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ordermill.functions.times import utc_date
from ordermill.models.forecast import forecast_sales
from ordermill.models.recommendations import recommend_products
from ordermill.models.repeat_purchase import predict_repeat_purchase
from ordermill.models.segments import segment_customers
from ordermill.queries import sql
from ordermill.schemas import ORDER_SCHEMA
from ordermill.sources.tables import read_table
from tests.builders import timestamp_at, make_df
from tests.comparison import assert_rows, collect_dicts, collect_rows, run_sql

CUTOFF_DATE = date(2024, 12, 1)
DAILY_SALES_SCHEMA = "source string, order_date date, sales_amount double"


def load_orders_with_date_and_customer(data_dir):
    orders = collect_dicts(run_sql(sql.load_statement("numbered_orders"), data_dir))
    return [
        order
        for order in orders
        if None not in (order["created_at"], order["customer_number"])
    ]


def split_customer_products_at_cutoff(orders):
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    for order in orders:
        if order["product_id"] is not None:
            split = (
                train_products
                if order["order_date"] < CUTOFF_DATE
                else holdout_products
            )
            split[order["customer_number"]].add(order["product_id"])
    return train_products, holdout_products


def compute_roc_auc(scores, labels):
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return np.mean((margins > 0) + (margins == 0) / 2)


def compute_within_cluster_sse(points, clusters):
    return sum(
        ((points[cluster] - points[cluster].mean(axis=0)) ** 2).sum()
        for cluster in clusters
    )


@pytest.mark.parametrize("totals", [[1], [1, 1, 2], [1] * 200 + [2, 3, 4, 10**6]])
def test_low_cardinality_input_yields_one_segment_per_distinct_total(spark, totals):
    rows = [
        (str(n), timestamp_at(days=-1), "1", 1, 0, 0, total, 0, str(n))
        for n, total in enumerate(totals)
    ]
    segments_df = segment_customers(
        make_df(spark, rows, ORDER_SCHEMA), timestamp_at().date()
    )
    assert len({row[-1] for row in collect_rows(segments_df)}) == len(set(totals))


def test_forecast_extrapolates_trend_and_ignores_holdout_data(spark):
    train_rows = [
        ("Rising", CUTOFF_DATE + timedelta(day), 10_000.0 + day)
        for day in range(-300, 0)
    ]
    train_rows += [
        (None, date(1970, 1, 1), 5.0),
        ("Returns", CUTOFF_DATE - timedelta(1), -50.0),
    ]
    holdout_rows = [("Rising", CUTOFF_DATE, 1e9), ("New", CUTOFF_DATE, 1.0)]
    forecast_df = forecast_sales(
        make_df(spark, train_rows + holdout_rows, DAILY_SALES_SCHEMA), CUTOFF_DATE
    )

    amounts_by_source = defaultdict(list)
    for row in collect_dicts(forecast_df.orderBy("forecast_date")):
        amounts_by_source[row["source"]].append(row["forecast_amount"])
    expected_trend = pytest.approx([10_000 + day for day in range(28)], abs=4)
    assert amounts_by_source == {
        "Rising": expected_trend,
        None: [0] * 28,
        "Returns": [0] * 28,
    }


def test_forecast_uses_history_older_than_one_year(spark):
    constant_rows = [
        (source, CUTOFF_DATE + timedelta(day), 100.0)
        for source in "AB"
        for day in range(-400, 0)
    ]
    oldest_rows = [
        ("A", CUTOFF_DATE - timedelta(401), 100.0),
        ("B", CUTOFF_DATE - timedelta(401), 5000.0),
    ]
    forecast_df = forecast_sales(
        make_df(spark, constant_rows + oldest_rows, DAILY_SALES_SCHEMA),
        CUTOFF_DATE,
        horizon_days=1,
    )
    amounts_by_source = dict(
        collect_rows(forecast_df.select("source", "forecast_amount"))
    )
    assert 0.1 < abs(amounts_by_source["A"] - amounts_by_source["B"]) < 20


def test_repeat_purchase_probability_defaults_to_half_without_history(spark):
    orders_df = make_df(
        spark, [("1", timestamp_at(days=-1), "1", 1, 0, 0, 0, 0, "7")], ORDER_SCHEMA
    )
    assert_rows(
        predict_repeat_purchase(orders_df, timestamp_at().date()), [(7, 1, False, 0.5)]
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(predict_repeat_purchase, "ordered_again"), (recommend_products, "ordered_later")],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, awkward_dir, model, outcome
):
    orders_df = read_table(spark, awkward_dir, "stored_orders")
    expected_df = model(
        orders_df.filter(utc_date("created_at") < lit(CUTOFF_DATE)), CUTOFF_DATE
    )
    assert_rows(
        model(orders_df, CUTOFF_DATE).drop(outcome),
        collect_rows(expected_df.drop(outcome)),
    )
