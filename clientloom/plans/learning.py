"""Machine learning alternatives to the rule-based scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession

from clientloom.models import logistic, matching, propensity
from clientloom.models.segments import with_segments
from clientloom.operators.scoring import TOTALS, with_scores
from clientloom.operators.sizes import stage_if_large
from clientloom.plans.scoring import read_scoring_inputs
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import read_collections
from clientloom.sources.scratch import stage


def deal_propensity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict each customer's probability of having a deal, using learned instead of fixed weights.

    A fixed 25% of customers is held out for evaluation. The model is saved as
    ``deal_propensity_model``. If ``train`` is false, the saved model is used.
    """
    model_table = Workspace(spark, output_dir).table(
        "deal_propensity_model", logistic.MODEL_SCHEMA
    )
    examples = propensity.build_examples(*read_scoring_inputs(spark, input_dir))
    if train:
        examples = stage_if_large(examples)
        model_table.replace(
            logistic.weights_to_df(spark, propensity.train_model(examples))
        )
    return propensity.predict_probabilities(
        examples, logistic.weights_from_df(model_table.read())
    )


def customer_segments(
    spark: SparkSession, input_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by their deal, ticket and task counts."""
    feature_cols = ["deals", "tickets", "tasks"]
    scored = with_scores(*read_scoring_inputs(spark, input_dir))
    features = stage(scored.select("_id", *TOTALS).toDF("_id", *feature_cols))
    return with_segments(features, feature_cols, segments)


def duplicate_match_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_probability: float = 0.5,
    max_names_per_avatar: int = matching.MAX_NAMES_PER_AVATAR,
) -> DataFrame:
    """Propose merges for customers without an avatar, using a model trained on those with one.

    Returns at most one row per such customer: the merge target ``match_id``, the ``probability``
    and the match keys the pair shares. Avatars used under more than ``max_names_per_avatar`` names
    are excluded from labelling. The model is saved as ``duplicate_match_model``.
    """
    collection_names = "customers", "conformities", "avatar_files"
    customers, links, avatar_files = read_collections(
        spark, input_dir, *collection_names
    )
    key_combinations = matching.build_match_key_combinations(customers, links)
    personal_avatars = matching.get_personal_pictures(
        customers, avatar_files, max_names_per_avatar
    )
    labelled_pairs = matching.build_labelled_pairs(
        key_combinations, personal_avatars, customers
    )
    weights = matching.train(labelled_pairs, personal_avatars, customers)
    Workspace(spark, output_dir).save(
        "duplicate_match_model", logistic.weights_to_df(spark, weights)
    )
    candidate_pairs = matching.generate_candidate_pairs(key_combinations, customers)
    return matching.propose_merges(candidate_pairs, customers, weights, min_probability)
