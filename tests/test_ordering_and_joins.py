"""Tests that skew-aware operators match native Spark results and spread large groups across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foresift.limits import MAX_CATEGORIES
from foresift.operators import joins, ordering, reshape
from tests.support import assert_same_rows, limits


@pytest.fixture(scope="module")
def skewed(table):
    """Return a DataFrame with a hot key (about half the rows), null keys, many ties and some single-row groups."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 4 + ["Я", "a", "A", ""]
    values = [None, -0.0, 0.0, 1.5]
    rows = [
        (rng.choice([*keys, f"solo{i}"]), i, rng.choice([*values, rng.random()]))
        for i in range(600)
    ]
    return table(rows, "key string, id int, x double")


def _largest_task_share(spark, df):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = df.rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [["key"], []])
def test_running_sums_match_native_window(skewed, either_strategy, by):
    window = Window.partitionBy(*by).orderBy(F.desc_nulls_last("x"), "id")
    total = F.sum("id")
    expected = skewed.withColumns(
        {"so_far": total.over(window), "all": total.over(Window.partitionBy(*by))}
    )
    amount = F.col("id")
    actual = ordering.with_running_sums(
        skewed,
        by,
        [*ordering.descending("x"), "id"],
        {"so_far": amount},
        {"all": amount},
    )
    assert_same_rows(actual, expected)


def test_lag_is_correct_across_partition_boundaries(skewed, either_strategy):
    expected = skewed.withColumn(
        "before", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(ordering.with_lag(skewed, ["key"], "id", "before"), expected)


def test_row_number_spreads_single_group_across_partitions(spark, split_everything):
    assert (
        _largest_task_share(
            spark, ordering.with_row_number(spark.range(2_000), [], ["id"])
        )
        < 0.3
    )


def test_row_number_uses_native_window_for_small_groups_in_large_table(
    spark, split_everything, capsys
):
    ordering.with_row_number(
        spark.range(2_000).withColumn("key", F.col("id") % 200), ["key"], ["id"]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_row_number_handles_empty_input(skewed, either_strategy):
    assert (
        ordering.with_row_number(skewed.limit(0), ["key"], ["id"], size="size").count()
        == 0
    )


def test_centred_moving_average_uses_partial_windows_at_edges(table):
    df = table(enumerate([1.0, 2.0, 3.0, 4.0, 10.0], 1), "place bigint, x double")
    smoothed = ordering.with_centred_moving_average(
        df, [], "place", "x", 2, "mean"
    ).orderBy("place")
    assert [row.mean for row in smoothed.collect()] == pytest.approx(
        [2, 2.5, 4, 4.75, 17 / 3]
    )


def test_centred_moving_average_is_correct_across_block_boundaries(
    spark, split_everything
):
    df = spark.range(1, 101).selectExpr("id", "double(id * id) AS x")
    expected = df.withColumn(
        "mean", F.avg("x").over(Window.orderBy("id").rowsBetween(-2, 2))
    )
    assert_same_rows(
        ordering.with_centred_moving_average(df, [], "id", "x", 2, "mean"), expected
    )


def test_dedupe_keeps_first_row_per_key(skewed):
    deduplicated = ordering.dedupe_first(skewed, ["key"], ["id"]).select("key", "id")
    assert_same_rows(deduplicated, skewed.groupBy("key").agg(F.min("id").alias("id")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_native_join(table, skewed, either_strategy, how):
    lookup = table(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )
    assert_same_rows(
        joins.join_balanced(skewed, lookup, ["key"], how),
        skewed.join(lookup, ["key"], how),
    )


def test_balanced_join_spreads_hot_key_across_partitions(
    spark, table, split_everything
):
    facts = spark.range(2_000).selectExpr("id", "'hot' AS key")
    joined = joins.join_balanced(
        facts, table([("hot", 1)], "key string, label int"), ["key"]
    )
    assert _largest_task_share(spark, joined) < 0.5


def test_many_to_one_join_rejects_duplicate_keys_and_suffixes_overlapping_columns(
    table, skewed
):
    with pytest.raises(joins.DuplicateKeyError, match="hot"):
        joins.join_many_to_one(
            skewed, table([("hot",), ("hot",)], "key string"), ["key"]
        )
    joined = joins.join_many_to_one(
        skewed,
        table([("a", 1.0)], "key string, x double"),
        ["key"],
        suffixes=("_1", "_2"),
    )
    assert joined.columns == ["key", "id", "x_1", "x_2"]


def test_vocabulary_sorts_by_code_point_and_enforces_category_limit(spark, skewed):
    assert reshape.vocabulary(skewed.filter("key NOT LIKE 'solo%'"), ["key"]) == {
        "key": ["", "A", "a", "hot", "Я"]
    }
    with limits(spark, {MAX_CATEGORIES: 5}), pytest.raises(
        ValueError, match=MAX_CATEGORIES.key
    ):
        reshape.vocabulary(skewed, ["key"])
