"""Approximate dashboard metrics for which a sketch is much cheaper than exact aggregation."""

from pyspark.sql import DataFrame, SparkSession

from clientloom.operators import estimates
from clientloom.operators.scoring import with_scores
from clientloom.plans.scoring import read_scoring_inputs
from clientloom.sources.collections import read_collection

TIER_PERCENTS = (10, 25, 50, 75, 90, 95, 99)


def approx_link_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct document count for each link type, per month and overall."""
    return estimates.estimate_link_cardinality(
        read_collection(spark, input_dir, "conformities")
    )


def approx_score_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the score quantiles that split all customers into tiers."""
    return estimates.score_quantiles(
        with_scores(*read_scoring_inputs(spark, input_dir)), TIER_PERCENTS
    )


def approx_heavy_link_owners(
    spark: SparkSession, input_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy-hitter customers, whose link share reaches ``1 / one_in`` and distorts scores."""
    return estimates.find_link_heavy_hitters(
        read_collection(spark, input_dir, "conformities"), one_in
    )
