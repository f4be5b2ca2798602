"""Tests that recommendation tasks are bounded in size and partitioning does not change results."""

import json
import random
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from itertools import pairwise
from multiprocessing import get_context

import pytest

from ordermill.models.recommendations import recommend
from ordermill.session import build_session, session_settings
from tests.builders import timestamp_at, make_df
from tests.comparison import assert_rows
from tests.local_session import SMALL_DATA_SETTINGS

PURCHASE_SCHEMA = (
    "customer_number bigint, created_at timestamp, order_id string, product_id string"
)


def make_purchases_df(spark, histories):
    rows = [
        (customer_number, timestamp_at(seconds=i), f"{customer_number}-{i}", product)
        for customer_number, history in enumerate(histories)
        for i, product in enumerate(history)
    ]
    return make_df(spark, rows, PURCHASE_SCHEMA)


def brute_force_recommendations(histories):
    transition_counts = defaultdict(Counter)
    for history in histories:
        transitions = {pair for pair in pairwise(history) if pair[0] != pair[1]}
        for src, dst in transitions | {pair[::-1] for pair in transitions}:
            transition_counts[src][dst] += 1
    buyer_counts = Counter(product for history in histories for product in set(history))
    for customer_number, history in enumerate(histories):
        scores = Counter()
        for purchased, order_count in Counter(history).items():
            smoothed_total = transition_counts[purchased].total() + 10
            scores |= Counter(
                {
                    item: n / smoothed_total * order_count
                    for item, n in transition_counts[purchased].items()
                }
            )
        ranked = sorted(
            buyer_counts.keys() - history,
            key=lambda item: (-scores[item], -buyer_counts[item], item),
        )
        yield from (
            (customer_number, product, rank)
            for rank, product in enumerate(ranked[:5], 1)
        )


def count_recommendations_with_event_log(histories, folder):
    settings = {
        "spark.master": "local[2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session(SMALL_DATA_SETTINGS | settings) as spark:
        return recommend(make_purchases_df(spark, histories), 5).count()


def test_task_memory_is_bounded_when_few_orders_yield_millions_of_candidates(tmp_path):
    rng = random.Random(1)
    catalogue = [f"p{i}" for i in range(2000)]
    histories = [rng.sample(catalogue, 50) for _ in range(2000)]
    # Use a separate process because event logging can't be enabled in a running session.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert (
            pool.submit(
                count_recommendations_with_event_log, histories, tmp_path
            ).result()
            == 10_000
        )

    (event_log,) = tmp_path.glob("local-*")
    events = map(json.loads, event_log.read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert max(metrics["Peak Execution Memory"] for metrics in task_metrics) < 100e6


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_recommendations_match_brute_force_with_high_volume_customers(
    spark, broadcast_limit
):
    rng = random.Random(2)
    catalogue = [f"p{i}" for i in range(1100)]
    typical_histories = [
        rng.choices(catalogue[:40], k=rng.randint(1, 30)) for _ in range(100)
    ]
    high_volume_histories = [rng.choices(catalogue, k=600), catalogue[2:]]
    histories = [*typical_histories, *high_volume_histories, ["without neighbours"]]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        recommendations_df = recommend(make_purchases_df(spark, histories), 5)
        assert_rows(recommendations_df, list(brute_force_recommendations(histories)))


def test_empty_purchases_yield_no_recommendations(spark):
    assert_rows(recommend(make_purchases_df(spark, []), 5), [])
