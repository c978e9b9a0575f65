"""Tests that generic operators match brute-force results and stay balanced when one key holds a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from cartlake import scratch
from cartlake.operators.components import connected_components
from cartlake.operators.cooccurrence import (
    count_baskets,
    basket_members,
    find_frequent_pairs,
)
from cartlake.operators.frames import normalize_names
from cartlake.operators.geometric_median import geometric_medians
from cartlake.operators.joins import lookup, salted_join
from cartlake.operators.running import Slicing, medians, running_totals
from cartlake.operators.sizing import hot_keys, is_broadcastable
from cartlake.sources import files
from tests.support import assert_rows, collect_rows, settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_leftmost_column_keeps_normalized_name_on_collision(spark):
    df = (
        spark.range(1)
        .selectExpr("1", "2", "3", "4")
        .toDF("Order ID", "order-id", "order_id_2", " a.b ")
    )
    assert normalize_names(df).columns == [
        "order_id",
        "order_id_3",
        "order_id_2",
        "a.b",
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "hot", [[1, None], [None], [7, 45]], ids=["right guess", "null only", "wrong guess"]
)
def test_salted_join_matches_unsalted_join(spark, how, hot):
    left = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 50 END AS key"
    )
    right = spark.createDataFrame(
        [(key, -key) for key in range(40)] + [(1, 5), (None, 6)], "key bigint, v int"
    )
    assert_rows(
        salted_join(left, right, "key", "id", hot, how),
        collect_rows(left.join(right, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    left = spark.range(60_000).selectExpr("id", f"IF(id % 3 = 0, {hot_key}, id) AS key")
    right = spark.range(60_000).groupBy(col("id").alias("key")).count()
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        counts_df = (
            lookup(left, right, "key", "id")
            .groupBy(spark_partition_id())
            .agg(F.count("*"), F.sum("count"))
        )
        assert max(row[1] for row in counts_df.collect()) < 60_000 / 10


def test_hot_keys_detects_only_skewed_keys(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS skewed", "id AS even"
    )
    assert set(hot_keys(df, "skewed")) == {-1, None}
    assert hot_keys(df, "even") == []


def test_broadcast_requires_known_size_within_threshold(spark):
    known_size_df = scratch.materialize(spark.range(10_000))
    unknown_size_df = spark.createDataFrame([(1,)], "id int")
    for threshold, fits in (("1m", True), ("1k", False), ("-1", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert (
                is_broadcastable(known_size_df.distinct())
                == is_broadcastable(known_size_df.where("id = 1"))
                == fits
            )
            assert not is_broadcastable(unknown_size_df)


@pytest.mark.parametrize("slice_by", [Slicing.RANGES, Slicing.NONE, "-n DIV 300"])
def test_running_totals_carry_across_slices_and_reset_per_group(spark, slice_by):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", None]), n, rng.randint(-5, 9))
        for n in range(2000)
    ]
    expected = []
    for group in ("hot", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    df = spark.createDataFrame(rows, "g string, n int, v int")
    assert_rows(
        running_totals(df, [desc("n")], {"so_far": "v"}, ["g"], slice_by), expected
    )


@pytest.mark.parametrize("hot", [[], [0, 2, 1500]])
def test_medians_are_exact_with_ties_and_nulls(spark, hot):
    rng = random.Random(4)
    groups = {
        size: [float(rng.randint(0, 1 + size // 3)) for _ in range(size)]
        for size in (1, 2, 3, 10, 1500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    expected = [
        (size, size + 1, statistics.median(values)) for size, values in groups.items()
    ] + [(0, 1, None)]
    assert_rows(
        medians(spark.createDataFrame(rows, "g int, v double"), "g", ["v"], hot),
        expected,
    )


@pytest.mark.parametrize("tile_size", [3, 1024])
@pytest.mark.parametrize("hot", [[], [0, 2]])
def test_frequent_pairs_match_brute_force(spark, monkeypatch, tile_size, hot):
    rng = random.Random(5)
    baskets = [
        {0, *rng.sample(range(90), size)}
        for size in [60, 60, 40, *rng.choices(range(1, 6), k=150)]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket] * 2 + [
        (None, 1),
        (1, None),
    ]
    monkeypatch.setattr("cartlake.operators.cooccurrence.hot_keys", lambda *_: hot)
    members = basket_members(
        spark.createDataFrame(rows, "cart int, sku int"), "cart", "sku"
    )
    assert collect_rows(count_baskets(members)) == [(len(baskets),)]
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert_rows(find_frequent_pairs(members, tile_size), expected)


def test_frequent_pairs_avoid_pair_explosion_on_large_baskets(spark):
    items = spark.range(200_000)
    large_baskets = items.selectExpr("-1 - id DIV 100000 AS basket", "id AS item")
    small_baskets = items.selectExpr("id DIV 2 AS basket", "id AS item")
    pairs = find_frequent_pairs(
        basket_members(large_baskets.union(small_baskets), "basket", "item")
    )
    assert_rows(
        pairs.groupBy(expr("item_b - item_a"), "shared").count(), [(1, 2, 100_000)]
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *[(1999, leaf) for leaf in range(1000, 1600)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(260)
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows(
        connected_components(
            spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
        ),
        expected,
    )


def mean_distance(points, x, y):
    return np.average(
        np.hypot(points[:, 0] - x, points[:, 1] - y), weights=points[:, 2]
    )


def minimize_convex(objective, low, high):
    """Return the minimum value of a convex function using ternary search."""
    for _ in range(45):
        third = (high - low) / 3
        low, high = (
            (low, high - third)
            if objective(low + third) < objective(high - third)
            else (low + third, high)
        )
    return objective(low)


def test_geometric_medians_are_within_tolerance_for_edge_cases(spark):
    rng = np.random.default_rng(7)
    cases = {
        None: [(3.3, 4.1, 7)],
        "two equal": [(0, 0, 1), (1, 1, 1)],
        "nearly equal": [(0, 0, 500), (9, 2, 497)],
        "line": [(x, 2 * x, 1 + x % 3) for x in range(21)],
        "on a point": [(0, 0, 10), (5, 0, 4), (0, 5, 4), (-5, -5, 4)],
        "beside a point": [(0, 0, 140), (50, 0, 100), (0, 50, 100)],
        "far outlier": [
            *[(x, y, 1) for x, y in rng.normal(size=(50, 2)) / 1000],
            (170, 80, 3),
        ],
        "two towns": [
            (x + 30 * (n % 2), y, 1)
            for n, (x, y) in enumerate(rng.normal(size=(41, 2)) / 100)
        ],
    }
    cases |= {
        f"random {n}": [(*rng.normal(size=2), rng.zipf(1.8)) for _ in range(n % 9 + 2)]
        for n in range(30)
    }
    rows = [
        (name, float(x), float(y), int(weight))
        for name, points in cases.items()
        for x, y, weight in points
    ]
    hubs = geometric_medians(
        spark.createDataFrame(rows, "g string, x double, y double, weight bigint"), "g"
    ).collect()
    assert Counter(hub.g for hub in hubs) == Counter(list(cases))
    for hub in hubs:
        points = np.array(cases[hub.g], dtype=float)
        (xmin, ymin, _), (xmax, ymax, _) = points.min(axis=0), points.max(axis=0)
        optimum = minimize_convex(
            lambda x: minimize_convex(
                lambda y: mean_distance(points, x, y), ymin, ymax
            ),
            xmin,
            xmax,
        )
        assert hub.total_weight == points[:, 2].sum()
        assert hub.mean_distance == pytest.approx(
            mean_distance(points, hub.hub_x, hub.hub_y)
        )
        assert hub.mean_distance <= 1.001 * optimum + 1e-9


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_cluster_session({}))


def test_temporary_folder_cleans_up_only_its_own_tables(spark):
    with scratch.temporary_folder(spark) as temp_dir:
        retained_df = scratch.materialize(scratch.materialize(spark.range(3), temp_dir))
    assert not Path(temp_dir.removeprefix("file:")).exists()
    assert retained_df.count() == 3


def test_scratch_scope_cleans_up_only_tables_materialized_in_scope(spark):
    before_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(2)).inputFiles()
    after_df = scratch.materialize(spark.range(3))
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert (before_df.count(), after_df.count()) == (1, 3)
