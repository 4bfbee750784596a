"""Tests comparing distributed ranks and percentiles with in-memory sorting on skewed data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialtally.operators import ordering
from dialtally.operators.skew import broadcast_if_small, with_group_aggregates
from tests.comparison import assert_same_rows


@pytest.fixture
def values():
    rng = Random(3)
    groups = ["hot"] * 900 + ["pair"] * 2 + ["lone"] + ["five"] * 5 + ["mid"] * 70
    return [
        (group, key, rng.choice([0.0, 0.0, -1.5, rng.random()]))
        for key, group in enumerate(groups)
    ]


@pytest.fixture
def rows(cluster_like, values):
    return cluster_like.createDataFrame(values, "team string, key int, value double")


def test_row_numbers_follow_sort_order_across_partitions(rows, values):
    expected = []
    for group in {group for group, _, _ in values}:
        members = sorted((-value, key) for team, key, value in values if team == group)
        expected += [
            (key, position, len(members))
            for position, (_, key) in enumerate(members, 1)
        ]
    ranked_df = ordering.with_row_number(rows, ["team"], [F.desc("value"), "key"])
    assert_same_rows(ranked_df.select("key", "position", "group_size"), expected)


def test_skewed_group_is_ranked_across_multiple_partitions(rows):
    ranked_df = ordering.with_row_number(rows, ["team"], ["value", "key"])
    results = ranked_df.select(
        "team", "position", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in results if row.team == "hot"}) > 2


def test_with_ntile_matches_window_ntile(rows):
    order = [F.desc("value"), F.col("key")]
    expected = rows.withColumn(
        "tile", F.ntile(4).over(Window.partitionBy("team").orderBy(*order))
    )
    assert_same_rows(ordering.with_ntile(rows, ["team"], order, 4, "tile"), expected)


def test_with_dense_rank_matches_window_dense_rank(rows):
    expected_rank = F.dense_rank().over(
        Window.partitionBy("team").orderBy(F.desc("value"))
    )
    result_df = ordering.with_dense_rank(rows, ["team"], "value", "key")
    assert_same_rows(result_df, rows.select("*", expected_rank))


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_exact_percentile_matches_numpy(rows, values, fraction):
    expected = [("empty", 0, None)]
    for group in {group for group, _, _ in values}:
        members = [value for team, _, value in values if team == group]
        expected.append((group, len(members), float(np.quantile(members, fraction))))
    null_df = rows.sparkSession.createDataFrame(
        [("empty", 0, None), ("hot", 0, None)], rows.schema
    )
    result_df = ordering.exact_percentile(
        rows.union(null_df), ["team"], "value", fraction
    )
    assert_same_rows(result_df, expected)


def test_group_aggregates_match_window_and_split_skewed_group_across_partitions(rows):
    team_window = Window.partitionBy("team")
    expected = rows.select(
        "*", F.min("value").over(team_window), F.sum("key").over(team_window)
    )
    aggregations = {"least": (F.min, "value"), "total": (F.sum, "key")}
    result_df = with_group_aggregates(rows, "team", "key", aggregations)
    assert_same_rows(result_df, expected)
    results = result_df.select("*", F.spark_partition_id().alias("task")).collect()
    assert len({row.task for row in results if row.team == "hot"}) == 8


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(1_000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_threshold(rows, max_bytes, broadcast):
    teams_df = broadcast_if_small(rows.select("team").distinct(), max_bytes)
    plan = rows.join(teams_df, "team")._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == broadcast
