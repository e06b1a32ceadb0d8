"""Approximate statistics from mergeable sketches, computed in one pass without shuffling ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions.times import utc_day
from clientloom.operators.scoring import customer_links

# 2**14 registers keep the standard error of a distinct count below 1%.
REGISTER_BITS = 14
QUANTILE_ACCURACY = 10_000
SKETCHES_PER_LANE = 1000


def _merge_bucket() -> Column:
    """Return a bucket id for pre-merging sketches, so no task receives one from every file."""
    return (F.spark_partition_id() / SKETCHES_PER_LANE).cast("int").alias("lane")


def estimate_link_cardinality(links: DataFrame) -> DataFrame:
    """Count links and estimate distinct endpoint ids per link type, by month and overall.

    Estimates for the ``all`` period come from merging the monthly HyperLogLog sketches.
    """
    type_columns = ["mainType", "relType"]
    id_columns = {"main_ids": "mainTypeId", "rel_ids": "relTypeId"}
    sketches = (
        F.hll_sketch_agg(column, REGISTER_BITS).alias(name)
        for name, column in id_columns.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in id_columns
    )
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        links.dropna(subset=type_columns)
        .select("*", _merge_bucket())
        .groupBy(
            "lane", *type_columns, F.trunc(utc_day("createdAt"), "month").alias("month")
        )
        .agg(F.count("*").alias("links"), *sketches)
        .withColumn("period", F.explode(periods))
        .groupBy(*type_columns, "period")
        .agg(F.sum("links").alias("links"), *estimates)
    )


def score_quantiles(
    scored_customers: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate score at each percentile, with the total number of ``customers``."""
    scores = F.percentile_approx(
        "score", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        scored_customers.agg(scores.alias("score"), F.count("*").alias("customers"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(F.inline(F.arrays_zip("percent", "score")), "customers")
    )


def find_link_heavy_hitters(links: DataFrame, share_denominator: int) -> DataFrame:
    """Return customer ids that account for at least ``1 / share_denominator`` of customer links.

    The result is approximate, but never includes ids with less than half that share. With ten
    counters per possible result, the frequent-item sketch error is under a quarter of that share.
    """
    num_counters = F.lit(10 * share_denominator)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("mainTypeId"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * share_denominator)
    )
    return (
        customer_links(links)
        .select("mainTypeId", _merge_bucket())
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("links"))
        # Group by a constant: a global aggregate would try to merge zero sketches on empty input.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("links").alias("total_links"))
        .select(F.inline(top_k).alias("mainTypeId", "links"), "total_links")
        .filter(F.col("links") * (4 * share_denominator) >= 3 * F.col("total_links"))
    )
