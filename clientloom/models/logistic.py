"""Logistic regression models stored as weights and scored with a column expression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.sources.collections import dataframe_from_columns
from clientloom.sources.schemas import DOUBLE, STRING, schema
from clientloom.sources.scratch import stage

INTERCEPT = "intercept"
REGULARISATION = 1e-3
MODEL_SCHEMA = schema(feature=STRING, weight=DOUBLE)


def is_held_out(key: Column | str) -> Column:
    """Return whether a key is in the deterministic 25% holdout set, excluded from all training."""
    return F.sha2(key, 256) < "4"


def _feature_value(feature: str) -> Column:
    return F.zeroifnull(F.col(feature).cast("double"))


def fit(
    examples: DataFrame, features: Sequence[str], label: str, rising: bool = False
) -> dict[str, float]:
    """Fit an intercept and one weight per feature; ``rising`` forces non-negative feature weights.

    Duplicate examples are aggregated into weighted rows first, so each optimizer pass reads less.
    A pseudo-count of 0.5 is added per class, which keeps the fit defined when a class is missing.
    """
    values = F.array(*map(_feature_value, features)).alias("values")
    weighted_examples = examples.groupBy(
        values, F.col(label).cast("double").alias("label")
    ).count()
    prior = dataframe_from_columns(
        examples.sparkSession,
        values=[[0.0] * len(features)] * 2,
        label=[0.0, 1.0],
        count=[0.5] * 2,
    )
    training_df = stage(weighted_examples.unionByName(prior)).withColumn(
        "features", array_to_vector("values")
    )
    estimator = LogisticRegression(weightCol="count", regParam=REGULARISATION, tol=1e-5)
    if rising:
        estimator.setLowerBoundsOnCoefficients(
            DenseMatrix(1, len(features), [0.0] * len(features))
        )
    model = estimator.fit(training_df)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def probability(weights: Mapping[str, float]) -> Column:
    """Compute the predicted probability from the model's feature columns, treating null as 0."""
    terms = (
        _feature_value(name) * weight
        for name, weight in weights.items()
        if name != INTERCEPT
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights[INTERCEPT]))))


def weights_to_df(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    """Convert model weights to a DataFrame of ``feature`` and ``weight`` for saving."""
    return dataframe_from_columns(spark, feature=weights, weight=weights.values())


def weights_from_df(df: DataFrame) -> dict[str, float]:
    """Load saved model weights from a DataFrame with one row per feature."""
    weights = dict(df.select("feature", "weight").collect())
    if INTERCEPT not in weights:
        raise ValueError("No model has been saved in this output folder")
    return weights
