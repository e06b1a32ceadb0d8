"""Test that skew-aware operators match native Spark and spread hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clientloom.operators.ordered import (
    OrderedGroups,
    first_values,
    collect_sorted,
    with_position,
)
from clientloom.operators.skew import (
    HotKeys,
    skew_aware_join,
    grid_join,
    with_group_aggregates,
)
from clientloom.settings import changed_settings
from clientloom.sources.scratch import stage
from tests.support.rows import assert_same_rows, max_partition_rows

pytestmark = pytest.mark.usefixtures("cramped")
ROW_COUNT = 3000


def ordered_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("rank", "id")


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 997 END AS key"
    return stage(
        spark.range(ROW_COUNT).selectExpr("id", key_expr, "hash(id) % 50 AS rank")
    )


@pytest.fixture(autouse=True)
def keep_partitions(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_native_join_and_balances_partitions(spark, rows, how):
    lookup = spark.range(0, 997, 3).selectExpr("id AS key", "-id AS value")
    joined = skew_aware_join(rows, lookup, ["key"], "id", how)
    assert_same_rows(joined, rows.join(lookup, "key", how))
    assert max_partition_rows(joined) < ROW_COUNT / 4


def test_group_aggregates_match_window_without_increasing_skew(rows):
    non_null_df = rows.dropna()
    aggs = {"size": F.count("*"), "least": F.min("id")}
    windowed = {name: agg.over(Window.partitionBy("key")) for name, agg in aggs.items()}
    actual = with_group_aggregates(non_null_df, ["key"], **aggs)
    assert_same_rows(actual, non_null_df.withColumns(windowed))
    assert max_partition_rows(actual) <= max_partition_rows(rows)


def test_with_position_matches_row_number_across_group_slices(rows):
    actual = with_position(rows, ["key"], ["rank", "id"])
    assert_same_rows(
        actual, rows.withColumn("position", F.row_number().over(ordered_window()))
    )
    assert max_partition_rows(actual) < ROW_COUNT / 2


def test_ordered_groups_match_lag_and_lead_across_group_slices(rows):
    groups = OrderedGroups(rows, ["key"], ["rank", "id"])
    actual = groups.following(
        groups.previous(groups.rows, ["id"], "before"), ["id"], "after"
    )
    shifted = {"before": F.lag(F.struct("id")), "after": F.lead(F.struct("id"))}
    expected = rows.withColumns(
        {name: expr.over(ordered_window()) for name, expr in shifted.items()}
    )
    assert groups.is_cut
    assert_same_rows(actual.select(expected.columns), expected)


def test_collected_lists_are_complete_and_sorted_for_hot_keys(rows):
    ids = F.sort_array(F.collect_list(F.struct("rank", "id"))).id
    assert_same_rows(
        first_values(rows, ["key"], ["rank", "id"], "id", 5),
        rows.groupBy("key").agg(F.slice(ids, 1, 5).alias("first_values")),
    )
    assert_same_rows(
        collect_sorted(rows, ["key"], "id", "ids"),
        rows.groupBy("key").agg(F.sort_array(ids).alias("ids")),
    )


def test_uniformly_distributed_keys_are_not_salted(rows):
    assert not HotKeys.of(rows, ["id"])


@pytest.mark.parametrize("crowded", ["left", "right", "both"])
def test_grid_join_distributes_hot_keys_on_either_side(rows, crowded):
    large = rows.filter("id < 400")
    small = rows.filter("id < 2")
    left = small if crowded == "right" else large
    right = small if crowded == "left" else large
    right = right.toDF("other", "key", "other_rank")
    joined = grid_join(left, right, ["key"], ("id", "other"))
    assert_same_rows(joined, left.join(right, "key"))
    assert max_partition_rows(joined) < joined.count() / 2
