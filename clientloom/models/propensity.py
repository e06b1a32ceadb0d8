"""Propensity model that predicts whether a customer has a deal from non-deal features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.models import logistic
from clientloom.operators.scoring import PROFILE_POINTS, customer_links, with_profile

LINK_FEATURES = ["task", "ticket", "company"]
FEATURES = [*PROFILE_POINTS, *LINK_FEATURES, "activity"]


def build_examples(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Build one example per customer with its features, ``has_deal`` label and ``held_out`` flag.

    Counts are log-transformed so that outliers such as catch-all customers don't dominate the fit.
    """
    link_types = ["deal", *LINK_FEATURES]
    link_counts = (
        customer_links(links)
        .filter(F.col("relType").isin(link_types))
        .groupBy(F.col("mainTypeId").alias("_id"))
        .agg(
            *(
                F.count_if(F.col("relType") == link_type).alias(link_type)
                for link_type in link_types
            )
        )
    )
    return (
        with_profile(customers)
        .join(link_counts, "_id", "left")
        .fillna(0, link_types)
        .select(
            "_id",
            (F.col("deal") > 0).alias("has_deal"),
            logistic.is_held_out("_id").alias("held_out"),
            "filled.*",
            *(F.log1p(link_type).alias(link_type) for link_type in LINK_FEATURES),
            F.log1p(F.col("task") + F.col("ticket")).alias("activity"),
        )
    )


def train_model(examples: DataFrame) -> dict[str, float]:
    """Fit the model on the examples outside the holdout set."""
    return logistic.fit(examples.filter("NOT held_out"), FEATURES, "has_deal")


def predict_probabilities(
    examples: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Predict the ``probability`` of a deal for every example."""
    probability = logistic.probability(weights).alias("probability")
    return examples.select("_id", "has_deal", "held_out", probability)
