"""Tests that skew-safe plans match brute-force results and distribute hot keys across partitions."""

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when, zeroifnull

from ordermill.functions import exact
from ordermill.plans import joins, sequences
from ordermill.plans.graphs import connected_components, page_rank
from ordermill.plans.joins import fits_broadcast, join_lookup
from ordermill.plans.reuse import new_work_path, get_shared_dir
from ordermill.plans.sequences import Sequences
from ordermill.session import session_settings
from tests.builders import make_df
from tests.comparison import assert_rows, exact_page_rank, collect_rows


def compute_max_task_share(df):
    counts = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("hot_keys", [[], ["hot", None]])
def test_sequences_match_python_reference(spark, hot_keys):
    rng = random.Random(1)
    keys = hot_keys * 300 + [f"key {i}" for i in range(300)]
    rows = [
        (rng.choice(keys), position, rng.choice([None, *range(900)]))
        for position in range(2000)
    ]
    df = make_df(spark, rows, "key string, place int, value int")
    result = Sequences.of(df, ["key"], ["place"]).with_columns(
        previous=sequences.previous_row("value"),
        running_sum=sequences.running_sum(zeroifnull("value")),
        running_min=sequences.running_min("value"),
        row_number=sequences.row_number(),
        total=sequences.total(zeroifnull("value")),
    )

    values_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        previous = {"value": values_by_key[key][-1]} if values_by_key[key] else None
        values_by_key[key].append(value)
        non_null_values = [x for x in values_by_key[key] if x is not None]
        running_stats = (
            sum(non_null_values),
            min(non_null_values, default=None),
            len(values_by_key[key]),
        )
        expected.append((key, position, value, previous, *running_stats))
    assert (result.sliced is not None) == bool(hot_keys)
    assert_rows(
        result.rows,
        [(*row, sum(filter(None, values_by_key[row[0]]))) for row in expected],
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_single_sequence_is_distributed_across_partitions(spark, keys):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    numbered_df = (
        Sequences.of(df, keys, ["id"])
        .with_columns(position=sequences.row_number())
        .rows
    )
    assert numbered_df.filter(col("position") != col("id") + 1).isEmpty()
    assert compute_max_task_share(numbered_df.filter(col("position") > 0)) < 0.5


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, how):
    join_key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") % 500)
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    tags = [(i, "a") for i in range(400)] + [(1, "b"), (None, "c")]
    lookup_df = make_df(spark, tags, "key int, tag string")
    joined_df = join_lookup(skewed_df, lookup_df, "key", ["id"], how)
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    assert compute_max_task_share(joined_df) < 0.3


def test_fits_broadcast_uses_measured_size(spark):
    df = make_df(spark, [("x" * 2000,)], "text string")
    for threshold, expected in [("1k", False), ("3KB", True), ("-1", False)]:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert fits_broadcast(df) == expected


def test_connected_components_on_long_path_star_and_pair(spark):
    path = random.Random(1).sample(range(100_000), 100_000)
    edges = [*zip(path, path[1:]), *((-1, leaf) for leaf in range(-30, -1)), (-50, -51)]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, edges, "src int, dst int"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-50, -51},
        set(range(-30, 0)),
        set(path),
    ]


@pytest.mark.usefixtures("large_data_plans")
def test_hub_edges_and_component_members_are_distributed_across_partitions(
    spark, monkeypatch
):
    joined_dfs = []
    original_join = joins.LookupJoin.join
    monkeypatch.setattr(
        joins.LookupJoin,
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    edges_df = spark.range(1, 6000).selectExpr(
        "id AS src", "if(id % 100 = 0, -id, 0) AS dst"
    )
    sizes = Counter(
        component for _, component in collect_rows(connected_components(edges_df))
    )
    assert Counter(sizes.values()) == {5941: 1, 2: 59}
    assert all(
        compute_max_task_share(df) < 0.3 for df in (*joined_dfs[:2], joined_dfs[-1])
    )


@pytest.mark.usefixtures("large_data_plans")
def test_page_rank_with_hub_dangling_nodes_and_cycle(spark):
    hub_edges = [("hub", f"leaf {i}", 0.01) for i in range(100)]
    cycle_edges = [("leaf 1", "a", 1.0), ("a", "leaf 1", 0.5), ("a", "hub", 0.5)]
    edges = [*hub_edges, *cycle_edges, ("start", "a", 1.0)]
    scores_df = page_rank(
        make_df(spark, edges, "src string, dst string, share double"), 0.85, 1e-4
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_page_rank(edges), rel=1e-4
    )


@pytest.mark.parametrize(
    "left", [0.1, 0.0, -2e15, 1e-12, 5e-324, 1.7976931348623157e308]
)
def test_fixed_point_amounts_retract_without_rounding_error(spark, left):
    retracted = [
        0.2,
        1e14 + 0.3,
        1e40,
        -1e308,
        1e-300,
        0.01,
        999999.9999999999,
        1e6,
        left,
    ]
    rows = [(amount, sign) for sign in (1, -1) for amount in retracted]
    rows += [(left, 1), (float("nan"), 1), (None, 1)]
    fixed_point_df = exact.with_fixed_point_units(
        make_df(spark, rows, "amount double, sign int"), "amount"
    )
    band_totals_df = fixed_point_df.groupBy("band").agg(
        expr("sum(units * sign) AS units")
    )
    assert collect_rows(band_totals_df.agg(F.sum(exact.to_double("units")))) == [
        (left,)
    ]


@pytest.mark.usefixtures("large_data_plans")
def test_stream_join_replicates_lookup_rows_only_for_recent_hot_keys(
    spark, monkeypatch
):
    lookup_dfs = []
    original_materialize = joins.materialize_for_joins
    monkeypatch.setattr(
        joins,
        "materialize_for_joins",
        lambda *args: lookup_dfs.append(args[0]) or original_materialize(*args),
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 1, id % 500) AS key"
    )
    joined_df = joins.join_stream(
        skewed_df, spark.range(500).toDF("key"), "key", ["id"], lambda: skewed_df
    )
    replica_counts = dict(collect_rows(lookup_dfs[0].groupBy("key").count()))
    assert replica_counts.pop(1) > 16 and set(replica_counts.values()) == {1}
    assert joined_df.count() == 30_000 and compute_max_task_share(joined_df) < 0.25


def test_work_paths_are_under_session_checkpoint_dir(spark):
    assert new_work_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
