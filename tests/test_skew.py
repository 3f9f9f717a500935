"""Tests for skew handling: hot keys must be spread across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import skew
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.ordered import percentiles, rank_distinct_values
from ledgerlens.operators.skew import HotKeys, lookup, tiled_join
from tests.rows import values

pytestmark = pytest.mark.usefixtures("tiny_pieces")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id DIV 4 END AS key"
    return spark.range(600).selectExpr(
        "id AS row_id", key_expr, "nullif(id * 7 % 11, 0) AS value"
    )


@pytest.fixture
def shuffled_as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df) -> float:
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    partition_ids = [row.task for row in rows if row.key == 0]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_hot_keys_are_split_in_proportion_to_row_count(skewed):
    (hot_keys,) = HotKeys.find(["key"], skewed)
    assert sorted(hot_keys.pieces.values()) == [17, 34]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS label")
    assert values(lookup(skewed, lookup_df, ["key"], how)) == values(
        skewed.join(lookup_df, "key", how)
    )


def test_tiled_join_matches_plain_join(skewed):
    right_df = skewed.where("row_id < 90").selectExpr("row_id AS other_id", "key")
    joined_df = tiled_join(skewed, right_df, ["key"], ["row_id"], ["other_id"])
    assert values(joined_df) == values(skewed.join(right_df, "key"))


def test_lookup_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="key"):
        lookup(skewed, spark.range(3).selectExpr("int(id) AS key"), ["key"])


def test_hot_keys_beyond_max_listed_keys_are_still_split(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    (hot_keys,) = HotKeys.find(["key"], skewed)
    split_keys_df = (
        hot_keys.mark(skewed).where("_pieces > 1").groupBy("key", "_pieces").count()
    )
    assert len(hot_keys.pieces) == 1 and values(split_keys_df) == [
        (None, 17, 100),
        (0, 34, 201),
    ]


@pytest.mark.parametrize("listed_keys", [1, 10])
def test_group_aggregates_match_window_functions(skewed, monkeypatch, listed_keys):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    value = F.col("value")
    groups = (
        Groups.of(skewed, ["key"])
        .with_totals(size=F.count("*"))
        .with_running(
            [F.desc("row_id")], so_far=Running.sum(value), least=Running.min(value)
        )
    )
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy(F.desc("row_id"))
    expected_df = skewed.select(
        "*",
        F.count("*").over(key_window),
        F.sum(value).over(running_window),
        F.min(value).over(running_window),
    )
    assert values(groups.rows()) == values(expected_df)


def test_hot_key_is_spread_across_partitions(spark, skewed, shuffled_as_if_large):
    joined_df = lookup(skewed, spark.range(100).toDF("key"), ["key"])
    numbered_groups = Groups.of(skewed, ["key"]).with_running(
        ["row_id"], place=Running.sum(F.lit(1))
    )
    assert largest_task_share(joined_df) < 0.3
    assert largest_task_share(numbered_groups.rows()) < 0.3


def test_percentiles_are_exact(skewed):
    ranked_df = rank_distinct_values(skewed.where("key = 0"), "row_id", ["key"])
    sorted_ids = [row_id for (row_id,) in values(skewed.where("key = 0"), "row_id")]
    assert len(sorted_ids) == 201
    percentiles_df = ranked_df.agg(
        *percentiles("row_id", {"median": 50, "p95": 95, "most": 100})
    )
    assert values(percentiles_df) == [
        (sorted_ids[100], sorted_ids[190], sorted_ids[200])
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(-1000, 1000), 900)
    star = list(range(2000, 2300))
    star_edges = [(star[7], leaf) for leaf in star]
    edges = [*zip(chain, chain[1:]), *star_edges, (5000, 5001), (6000, 6000)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "first long, second long")
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df) == [
        (min(chain), sorted(chain)),
        (2000, star),
        (5000, [5000, 5001]),
    ]
