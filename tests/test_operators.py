"""Test operators against brute-force implementations on data with hot keys, nulls and ties."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, spark_partition_id

from tests.comparing import assert_rows, collect_sorted_rows
from tripline.operators import checks, joins, sketches
from tripline.operators.components import connected_components
from tripline.operators.frames import create_local_df
from tripline.operators.intervals import daily_peak_concurrency
from tripline.operators.joins import find_hot_keys, lookup_join
from tripline.operators.outliers import sigma_clip
from tripline.operators.proximity import cluster_by_proximity
from tripline.session import using_settings

# Disable AQE partition coalescing so small inputs span multiple tasks, as large inputs would.
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
MIDNIGHT = datetime(2024, 3, 10)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_join_returns_same_rows_for_broadcast_and_shuffle(
    spark, how, broadcast_bytes
):
    keys = [None] * 500 + [7] * 1000 + [-1] * 500 + list(range(1000))
    names = {key: f"name of {key}" for key in [None, *range(1, 2000, 3)]}
    df = create_local_df(
        spark,
        [(key, number) for number, key in enumerate(keys)],
        "key long, number long",
    )
    joined_df = lookup_join(
        df,
        create_local_df(spark, names.items(), "key long, name string"),
        ["key"],
        how,
        broadcast_bytes,
    )
    expected = {
        "left": [(key, number, names.get(key)) for number, key in enumerate(keys)],
        "inner": [
            (key, number, names[key]) for number, key in enumerate(keys) if key in names
        ],
        "left_semi": [(key, number) for number, key in enumerate(keys) if key in names],
        "left_anti": [
            (key, number) for number, key in enumerate(keys) if key not in names
        ],
    }
    assert_rows(joined_df, expected[how])


def test_lookup_join_avoids_partition_skew_from_hot_key(spark):
    df = spark.range(600_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 100_000).selectExpr("id AS key", "id AS value")
    assert_rows(find_hot_keys(df, ["key"]), [(-1, 3)])
    assert find_hot_keys(spark.range(600_000), ["id"]) is None
    with using_settings(spark, NO_COALESCING):
        assert (
            max_partition_rows(lookup_join(df, lookup_df, ["key"], broadcast_bytes=0))
            < 100_000
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skewed_lookup_join_without_broadcast_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    key_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN -1 ELSE id END AS key"
    )
    df = spark.range(20_000, numPartitions=8).selectExpr(
        key_expr, "id div 10 AS number"
    )
    lookup_df = spark.range(1, 20_000, 3).selectExpr(
        "nullif(id, 1) AS key", "string(id) AS name"
    )
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    ).drop("other")
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how, broadcast_bytes=0),
        list(map(tuple, expected_df.collect())),
    )


def test_hot_key_with_identical_rows_is_split_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(600_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 100_000).selectExpr("id AS key", "id AS value")
    with using_settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_partition_rows(lookup_join(df, lookup_df, ["key"], broadcast_bytes=0))
            < 100_000
        )


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROUTING_SAMPLE", 1.0)
    df = spark.range(20_000, numPartitions=1).selectExpr("IF(id < 16, -1, id) AS key")
    assert find_hot_keys(df, ["key"]) is None
    with using_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        assert_rows(find_hot_keys(df, ["key"]), [(-1, 4)])


def test_check_failure_counts_match_violation_rows(spark):
    df = create_local_df(
        spark,
        [(1, "N"), (1, "y"), (0, "y"), (-2, None), (None, "N"), (None, ""), (9, "Y")],
        "n long, flag string",
    )
    parent_df = create_local_df(spark, [(1,), (1,), (None,)], "n long")
    suite = {
        "not_null": (checks.not_null("n"), 2),
        "unique": (checks.unique("n"), 1),
        "between": (checks.between("n", 1, 7), 3),
        "open": (checks.between("n"), 0),
        "positive": (checks.positive("n"), 2),
        "non_negative": (checks.non_negative("n"), 1),
        "accepted": (checks.accepted_values("flag", ["N", "Y", None]), 2),
        "expression": (checks.expression_is_true("n < 5 OR flag = 'N'"), 1),
        "no_nulls": (checks.no_nulls_in_columns(), 3),
        "relationships": (checks.relationships("n", parent_df, "n"), 3),
        "scoped_row_check": (checks.between("n", 1, 7).where("flag = 'y'"), 1),
        "scoped_table_check": (checks.unique("n").where("flag = 'y'"), 0),
        "user's own": (
            checks.TableCheck(
                lambda table: table.groupBy("flag").count().where("count = 2")
            ),
            2,
        ),
    }
    expected = [(name, failures) for name, (_, failures) in suite.items()]
    assert [
        (name, check.violations(df).count()) for name, (check, _) in suite.items()
    ] == expected
    assert_rows(
        checks.count_failures(df, {name: check for name, (check, _) in suite.items()}),
        expected,
    )
    assert_rows(checks.count_failures(df, {}), [])


def test_daily_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(2)
    starts = [
        MIDNIGHT
        + timedelta(
            seconds=rng.choice([0, 86_340, 86_400, 172_700]) + rng.randrange(240) / 2
        )
        for _ in range(300)
    ]
    intervals = [
        (
            start,
            start
            + timedelta(seconds=rng.choice([-1, 0, 0.5, 20, 60, 90, 86_400, 86_401])),
        )
        for start in starts
    ]
    valid_intervals = [
        (start, end)
        for start, end in intervals
        if timedelta(0) < end - start <= timedelta(days=1)
    ]
    expected = []
    for day, start_count in Counter(
        start.date() for start, _ in valid_intervals
    ).items():
        negated_peak, peak_time = min(
            (-sum(a <= ts < b for a, b in valid_intervals), ts)
            for ts, _ in valid_intervals
            if ts.date() == day
        )
        expected.append((day, start_count, -negated_peak, peak_time))
    df = create_local_df(
        spark,
        [*intervals, (None, MIDNIGHT), (MIDNIGHT, None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows(daily_peak_concurrency(df, "a", "b"), expected)


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for source, target in edges:
        if component_by_node[source] is not component_by_node[target]:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(60)] + [(-(2**63), 2**63 - 1), (500, 500)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges_df = create_local_df(
        spark,
        [(*edge, rng.randrange(99)) for edge in edges],
        "source long, target long, locality int",
    )
    with using_settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "3"}):
        actual = (
            connected_components(edges_df)
            .groupBy("root")
            .agg(collect_list("node"))
            .collect()
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


@pytest.mark.parametrize("step", [timedelta(seconds=15), timedelta(microseconds=1)])
def test_proximity_clusters_match_pairwise_comparison(spark, step):
    rng = random.Random(4)
    tolerance = timedelta(seconds=60)
    num_steps = timedelta(seconds=900) // step

    def sample_timestamp():
        return MIDNIGHT + rng.randrange(-num_steps // 2, num_steps // 2) * step

    points = [
        (rng.choice(["a", "b", "c", None]), sample_timestamp(), sample_timestamp())
        for _ in range(320)
    ]
    points += [
        ("chain", MIDNIGHT + n * tolerance, MIDNIGHT - n * tolerance)
        for n in range(-40, 40)
    ]
    points += [
        ("gap", MIDNIGHT + n * (tolerance + timedelta(microseconds=1)), MIDNIGHT)
        for n in range(3)
    ]
    points += points[:10] + [("copies", MIDNIGHT, MIDNIGHT)] * 50
    rng.shuffle(points)
    edges = [
        (i, j)
        for i, (key, a, b) in enumerate(points)
        for j, (other_key, c, d) in enumerate(points[:i])
        if key == other_key and abs(a - c) <= tolerance and abs(b - d) <= tolerance
    ]
    expected = [
        (n, min(cluster), len(cluster))
        for cluster in reference_connected_components(range(len(points)), edges)
        for n in cluster
        if len(cluster) > 1
    ]

    rows = [
        (n, *point)
        for n, point in enumerate(
            [*points, ("copies", None, MIDNIGHT), ("copies", MIDNIGHT, None)]
        )
    ]
    df = create_local_df(
        spark, rows, "id long, key string, a timestamp_ntz, b timestamp_ntz"
    )
    assert_rows(cluster_by_proximity(df, "id", ["key"], ("a", "b"), 60), expected)


def reference_sigma_clip(values):
    inliers, iterations = values, 0
    while True:
        mean, threshold = (
            statistics.fmean(inliers),
            3 * statistics.pstdev(inliers) + 0.005,
        )
        next_inliers = [value for value in inliers if abs(value - mean) <= threshold]
        if len(next_inliers) == len(inliers):
            return (
                iterations,
                len(inliers),
                len(values) - len(inliers),
                mean,
                min(inliers),
                max(inliers),
            )
        inliers, iterations = next_inliers, iterations + 1


def test_sigma_clip_matches_reference_implementation(spark):
    rng = random.Random(5)
    groups = {
        1: [round(rng.lognormvariate(2.7, 0.8), 2) for _ in range(3000)],
        2: [7.5],
        None: [0.1] * 40,
        # These values all fall into one bucket, so each iteration must rescan the rows.
        2**60 + 1: [1e7 + rng.expovariate(1) for _ in range(400)],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows += [(1, value) for value in (0.0, -5.0, math.nan, math.inf, None)] + [
        (3, -1.0)
    ]
    actual_df = sigma_clip(
        create_local_df(spark, rows, "g long, x double"), "g", "x", slack=0.005
    )
    assert reference_sigma_clip(groups[2**60 + 1])[0] > 1
    assert_rows(
        actual_df,
        [(group, *reference_sigma_clip(values)) for group, values in groups.items()],
    )


def test_hll_estimates_are_within_tolerance_and_count_shared_keys_once(spark):
    df = spark.range(300_000).selectExpr(
        "CAST(id % 3 AS STRING) AS g", "id % 50000 AS a", "NULL AS b"
    )
    estimates_df = sketches.estimate_distinct(
        sketches.build_hll_sketches(df, "g", ["a", "b"]), "g"
    )
    actual = collect_sorted_rows(estimates_df)
    assert [(group, count) for group, count, _ in actual] == [
        ("0", 100_000),
        ("1", 100_000),
        ("2", 100_000),
        (None, 300_000),
    ]
    assert all(abs(estimate - 50_000) < 2500 for *_, estimate in actual)


def test_quantiles_are_within_rank_tolerance_after_sketch_compaction_and_merge(spark):
    df = spark.range(1_200_000, numPartitions=300).selectExpr(
        "IF(id % 3 = 0, NULL, 'hot') AS g",
        "CAST(id AS DOUBLE) AS rising",
        "CAST('NaN' AS DOUBLE) AS absent",
    )
    actual = collect_sorted_rows(
        sketches.estimate_quantiles(df, "g", ["rising", "absent"], [1, 50, 99])
    )
    sizes = {"hot": 800_000, None: 400_000}
    assert [row[:4] for row in actual] == [
        (g, "rising", percent, sizes[g]) for g in sizes for percent in (1, 50, 99)
    ]
    assert all(
        abs(estimate / 1_200_000 - percent / 100) < 0.002
        for _, _, percent, _, estimate in actual
    )


def test_frequent_items_finds_all_heavy_hitters_when_sketches_overflow(spark):
    item_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' WHEN id % 299 = 2 THEN 'cool'
        ELSE CAST(id AS STRING) END"""
    df = spark.range(300_000, numPartitions=12).selectExpr(f"{item_expr} AS text")
    with using_settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "40"}):
        actual = dict(sketches.frequent_items(df, col("text"), one_in=100).collect())
    assert actual.keys() == {"hot", "warm"}
    assert 0 <= actual["hot"] - 100_000 < 1500 and 0 <= actual["warm"] - 4000 < 1500
