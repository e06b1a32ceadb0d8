"""Customer entity resolution, trained on pairs labelled by avatar similarity.

The match keys are name, email address, phone number and linked record. Each has a strength from 0
to 1 that decreases as more customers share it, down-weighting placeholder addresses and common
names. Names, emails and phone numbers that are present on both sides but differ count against a
match.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.functions import pixels
from clientloom.functions.contacts import email_addresses, phone_numbers
from clientloom.functions.values import has_text
from clientloom.models import logistic
from clientloom.operators.duplicates import NAME_COLUMNS, active_customers, join_images
from clientloom.operators.pictures import decode_images_for_urls
from clientloom.operators.scoring import scoring_links
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import (
    skew_aware_join,
    salted_join,
    with_group_aggregates,
)
from clientloom.sources.scratch import stage

CONTACT_MATCH_KEYS = ["name", "email", "phone"]
MATCH_KEYS = [*CONTACT_MATCH_KEYS, "record"]
FEATURES = [*MATCH_KEYS, *(f"{kind}_differs" for kind in CONTACT_MATCH_KEYS)]
# A name gets full strength if the odds of a coincidental match are below one in this many.
RARE_NAME_ODDS = 500
# By default, an avatar shared by more distinct names than this is ignored as a stock image.
MAX_NAMES_PER_AVATAR = 4
SAME_PICTURE_CORRELATION = 0.95


def _build_name_match_keys(active_df: DataFrame) -> DataFrame:
    """Build name keys, with a ``rarity`` based on how often both name parts co-occur by chance."""
    parts = (
        F.lower(F.trim(F.coalesce(part, F.lit("")))).alias(part)
        for part in NAME_COLUMNS
    )
    names = with_counts = active_df.select("_id", *parts).filter(
        F.concat(*NAME_COLUMNS) != ""
    )
    for part in NAME_COLUMNS:
        part_counts = names.groupBy(part).agg(
            F.count("*").cast("double").alias(f"{part}s")
        )
        with_counts = skew_aware_join(
            with_counts, part_counts, [part], "_id", keys_like=names
        )
    odds = active_df.count() / (F.col("firstNames") * F.col("lastNames"))
    rarity = F.least(F.round(F.log1p(odds) / math.log(RARE_NAME_ODDS), 1), F.lit(1.0))
    return with_counts.select(
        "_id", F.lit("name"), F.concat_ws(" ", *NAME_COLUMNS), rarity
    )


def _find_shared_match_keys(active_df: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``_id``, ``kind`` and ``clue`` (value and strength) for keys that customers share."""
    contact_cols = {"email": email_addresses(), "phone": phone_numbers()}
    stack_args = [
        arg
        for kind in contact_cols
        for value in contact_cols[kind]
        for arg in (F.lit(kind), value)
    ]
    contact_keys = active_df.select(
        "_id", F.stack(F.lit(len(stack_args) // 2), *stack_args).alias("kind", "value")
    )
    linked_records = scoring_links(links).selectExpr(
        "mainTypeId", "concat(relTypeId, ' ', relType)"
    )
    linked_records = stage_if_large(linked_records.toDF("_id", "value").distinct())
    record_keys = skew_aware_join(
        linked_records, active_df.select("_id"), ["_id"], "value"
    )
    match_keys = stage(
        contact_keys.distinct()
        .unionByName(record_keys.withColumn("kind", F.lit("record")))
        .withColumn("rarity", F.lit(1.0))
        .union(_build_name_match_keys(active_df))
        .filter("value <> ''")
        .withColumn("value", F.xxhash64("kind", "value"))
    )
    strength = F.min("rarity") / F.sqrt(F.nullif(F.count("*") - 1, F.lit(0)))
    shared_keys = match_keys.groupBy("value").agg(strength.alias("strength")).dropna()
    joined = skew_aware_join(match_keys, shared_keys, ["value"], "_id")
    return stage(
        joined.select("_id", "kind", F.struct("value", "strength").alias("clue"))
    )


def build_match_key_combinations(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``combination`` of shared match keys per ``_id``, with each key's strength."""
    match_keys = _find_shared_match_keys(active_customers(customers), links)
    # A customer has at most two keys of each contact kind. Null omits that kind from a combination.
    keys_by_kind = {
        k: F.collect_list(F.when(F.col("kind") == k, F.col("clue")))
        for k in CONTACT_MATCH_KEYS
    }
    keys_with_null = (
        F.array_append(keys, None).alias(kind) for kind, keys in keys_by_kind.items()
    )
    contact_keys = match_keys.groupBy("_id").agg(*keys_with_null)
    record_keys = match_keys.filter("kind = 'record'").selectExpr(
        "_id", "clue AS record"
    )
    combined = salted_join(record_keys, contact_keys, ["_id"], "record")
    combined = combined.unionByName(contact_keys, allowMissingColumns=True)
    for kind in CONTACT_MATCH_KEYS:
        combined = combined.withColumn(kind, F.explode(kind))
    strengths = (F.col(f"{kind}.strength").alias(kind) for kind in MATCH_KEYS)
    combination = F.xxhash64(*MATCH_KEYS).alias("combination")
    return stage(
        combined.dropna("all", subset=MATCH_KEYS).select("_id", combination, *strengths)
    )


def _collect_contact_details(customers: DataFrame) -> DataFrame:
    """Return each ``_id`` with a struct of its non-empty name, email and phone values."""
    name = F.lower(F.trim(F.concat_ws(" ", *map(F.trim, NAME_COLUMNS))))
    contact_cols = {
        "name": [name],
        "email": email_addresses(),
        "phone": phone_numbers(),
    }
    arrays = (
        F.filter(F.array(*cols), has_text).alias(kind)
        for kind, cols in contact_cols.items()
    )
    return customers.select("_id", F.struct(*arrays))


def generate_candidate_pairs(
    combinations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Generate (``customer_id``, ``match_id``) pairs among these customers, with ``FEATURES``.

    Each combination is a blocking key. Customers in a block are paired only with its merge
    survivor: the lowest ID, preferring customers with an avatar. This rules out reversed pairs
    and merge cycles, and avoids enumerating all pairs within a block.
    """
    priority = F.struct((~has_text("avatar")).alias("faceless"), "_id").alias(
        "standing"
    )
    block_members = skew_aware_join(
        combinations, customers.select("_id", priority), ["_id"], "combination"
    )
    pairs = stage(
        with_group_aggregates(
            stage_if_large(block_members), ["combination"], survivor=F.min("standing")
        )
        .filter("_id <> survivor._id")
        .groupBy(F.expr("_id AS customer_id"), F.expr("survivor._id AS match_id"))
        .agg(*(F.max(kind).alias(kind) for kind in MATCH_KEYS))
    )
    details = _collect_contact_details(customers)
    enriched = salted_join(
        pairs, details.toDF("match_id", "b"), ["match_id"], "customer_id"
    )
    enriched = enriched.join(
        details.toDF("customer_id", "a").hint("merge"), "customer_id"
    )
    # Encode a mismatch as -1 so that, with non-negative weights, it can only lower the score.
    mismatch_sql = (
        "-int(least(size(a.{0}), size(b.{0})) > 0 AND NOT arrays_overlap(a.{0}, b.{0}))"
    )
    mismatches = (
        f"{mismatch_sql.format(kind)} AS {kind}_differs" for kind in CONTACT_MATCH_KEYS
    )
    return stage(enriched.selectExpr(*pairs.columns, *mismatches))


def get_personal_pictures(
    customers: DataFrame, files: DataFrame, max_names: int = MAX_NAMES_PER_AVATAR
) -> DataFrame:
    """Return the ``_id`` and ``picture`` of active customers, excluding stock images.

    An avatar counts as a stock image if more than ``max_names`` distinct names share it.
    """
    avatar_urls = (
        active_customers(customers)
        .selectExpr("_id", *NAME_COLUMNS, "avatar AS url")
        .filter("url <> ''")
    )
    avatars = stage(
        join_images(
            avatar_urls, decode_images_for_urls(avatar_urls, files, pixels.thumbnail)
        )
    )
    name_counts = avatars.groupBy("digest").agg(
        F.count_distinct(F.struct(NAME_COLUMNS)).alias("names")
    )
    stock_avatars = stage_if_large(name_counts.filter(F.col("names") > max_names))
    personal_avatars = skew_aware_join(
        avatars, stock_avatars, ["digest"], "_id", "left_anti"
    )
    return stage(
        personal_avatars.select("_id", F.struct("digest", "vector").alias("picture"))
    )


def _correlations(one: pa.Array, other: pa.Array) -> pa.Array:
    left, right = (
        pixels.standardised(pixels.to_matrix(side.to_pylist())) for side in (one, other)
    )
    return pa.array((left * right).sum(axis=1))


def build_labelled_pairs(
    combinations: DataFrame, pictures: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build candidate pairs with a ``same`` label (the pictures match) and a ``held_out`` flag.

    Only customers with pictures are paired, so no label is lost to a survivor without a picture.
    """
    pairs = generate_candidate_pairs(
        combinations, customers.join(pictures, "_id", "left_semi")
    )
    with_picture = skew_aware_join(
        pairs, pictures.toDF("customer_id", "a"), ["customer_id"], "match_id"
    )
    match_pictures = pictures.toDF("match_id", "b")
    correlation = F.arrow_udf(_correlations, "double")("a.vector", "b.vector")
    return skew_aware_join(
        with_picture, match_pictures, ["match_id"], "customer_id", keys_like=pairs
    ).select(
        *pairs.columns,
        (
            F.expr("a.digest = b.digest") | (correlation >= SAME_PICTURE_CORRELATION)
        ).alias("same"),
        logistic.is_held_out(F.least("customer_id", "match_id")).alias("held_out"),
    )


def train(
    labelled_pairs: DataFrame, pictures: DataFrame, customers: DataFrame
) -> dict[str, float]:
    """Fit the model on labelled pairs outside the holdout set and correct for selection bias.

    Records of the same person tend to both have a picture, while unrelated customers do so only
    by chance. Non-matches are therefore undersampled by a factor equal to the fraction of
    customers with a picture. The intercept is adjusted for this, erring towards fewer merges.
    """
    weights = logistic.fit(
        labelled_pairs.filter("NOT held_out"), FEATURES, "same", rising=True
    )
    picture_coverage = (pictures.count() + 1) / (
        active_customers(customers).count() + 1
    )
    weights[logistic.INTERCEPT] += math.log(picture_coverage)
    return weights


def propose_merges(
    pairs: DataFrame,
    customers: DataFrame,
    weights: Mapping[str, float],
    min_probability: float,
) -> DataFrame:
    """Return the best match for each customer without an avatar, if it meets ``min_probability``."""
    without_avatar = customers.filter(~has_text("avatar")).selectExpr(
        "_id AS customer_id"
    )
    evidence = F.array_compact(
        F.array([F.when(F.isnotnull(kind), kind) for kind in MATCH_KEYS])
    )
    proposal = F.struct("match_id", "probability", evidence.alias("evidence"))
    return (
        pairs.withColumn("probability", logistic.probability(weights))
        .filter(F.col("probability") >= min_probability)
        .groupBy("customer_id")
        .agg(
            F.min_by(proposal, F.struct(-F.col("probability"), "match_id")).alias(
                "best"
            )
        )
        .join(without_avatar, "customer_id", "left_semi")
        .select("customer_id", "best.*")
    )
