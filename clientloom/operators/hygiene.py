"""Checks for unused or partially configured features, channels and brands in a CRM account."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions.json_values import to_json_object
from clientloom.functions.values import (
    distinct_elements,
    first_matching_label,
    has_entries,
    map_lookup,
)
from clientloom.operators.ordered import collect_sorted
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join, with_group_aggregates
from clientloom.sources.collections import dataframe_from_columns, union_all
from clientloom.sources.schemas import RECORD_COLLECTIONS
from clientloom.sources.scratch import stage

# Maps each feature collection to the CRM suggestion message used when it is empty.
FEATURE_MESSAGES = {
    "channels": "notUsingChannels",
    "integrations": "notUsingIntegrations",
    "brands": "notUsingBrands",
    "engage_messages": "notUsingEngages",
    "deals": "notUsingDeals",
    "tasks": "notUsingTasks",
    "tickets": "notUsingTickets",
    "knowledgebase_article": "notUsingKb",
    "response_templates": "notUsingResponseTemplates",
    "email_templates": "notUsingEmailTemplates",
    "scripts": "notUsingEmailScripts",
    "tags": "notUsingEmailTags",
}
TABLE_FEATURES = [name for name in FEATURE_MESSAGES if name not in RECORD_COLLECTIONS]
_PROBE_ROWS = 200

# Suggestion messages for channels (keyed by the empty array column) and for brands.
CHANNEL_MESSAGES = {
    "integrationIds": "channelsWithoutIntegration",
    "memberIds": "channelsWithoutMembers",
}
BRAND_MESSAGE = "brandsWithoutIntegration"


def record_counts(records: DataFrame) -> DataFrame:
    """Count the ``documents`` of each feature that has records."""
    feature_records = records.filter(F.col("collection_name").isin(RECORD_COLLECTIONS))
    return feature_records.groupBy("collection_name").agg(
        F.count("*").alias("documents")
    )


def feature_usage(counts: DataFrame, features: Collection[str]) -> DataFrame:
    """Sum ``documents`` per feature, defaulting to zero, and add a ``message`` if it is unused."""
    zero_counts = dataframe_from_columns(
        counts.sparkSession, collection_name=features, documents=[0] * len(features)
    )
    message = F.when(
        F.col("documents") == 0, map_lookup("collection_name", FEATURE_MESSAGES)
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("collection_name")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("message", message)
    )


def suggested_feature() -> Column:
    """Map a row's ``message`` to its feature collection."""
    return map_lookup(
        "message", {message: name for name, message in FEATURE_MESSAGES.items()}
    )


def usage_of_all_features(
    tables: Mapping[str, DataFrame], records: DataFrame
) -> DataFrame:
    """Compute feature usage across ``tables`` and ``records`` in one pass."""
    labeled_tables = [
        df.select(F.lit(name).alias("collection_name")) for name, df in tables.items()
    ]
    feature_records = records.filter(F.col("collection_name").isin(RECORD_COLLECTIONS))
    documents = union_all([*labeled_tables, feature_records.select("collection_name")])
    return feature_usage(documents.withColumn("documents", F.lit(1)), FEATURE_MESSAGES)


def find_unused_features(
    tables: Mapping[str, DataFrame], records: DataFrame
) -> list[str]:
    """Return features with no documents. Each probe stops after the first few matching rows."""
    unseen = set(RECORD_COLLECTIONS)
    names = records.select("collection_name")
    while probe_rows := names.filter(F.col("collection_name").isin(*unseen)).take(
        _PROBE_ROWS
    ):
        unseen -= {row.collection_name for row in probe_rows}
    return sorted(unseen | {name for name, df in tables.items() if df.isEmpty()})


def check_empty_channels(channels: DataFrame) -> DataFrame:
    """Return one row per channel and ``message``, flagging whether the message ``applies``."""
    checks = [
        F.struct(
            F.lit(message).alias("message"), (~has_entries(column)).alias("applies")
        )
        for column, message in CHANNEL_MESSAGES.items()
    ]
    return channels.select("*", F.inline(F.array(checks)))


def brands_without_integration(brands: DataFrame, integrations: DataFrame) -> DataFrame:
    """Return the ``_id`` of each brand that has no integration."""
    referenced_ids = integrations.selectExpr("brandId AS _id").distinct()
    return brands.select("_id").join(referenced_ids, "_id", "left_anti")


def find_empty_channels_and_brands(
    channels: DataFrame, brands: DataFrame, integrations: DataFrame
) -> DataFrame:
    """Return one row per finding: the ``message`` and the affected channel or brand ``_id``."""
    unused_brands = brands_without_integration(brands, integrations)
    empty_channels = (
        check_empty_channels(channels).filter("applies").select("message", "_id")
    )
    return empty_channels.unionByName(
        unused_brands.withColumn("message", F.lit(BRAND_MESSAGE))
    )


def is_brand_message() -> Column:
    """Return whether a ``message`` refers to brands rather than channels."""
    return F.col("message") == BRAND_MESSAGE


def collect_finding_ids(findings: DataFrame) -> DataFrame:
    """Collect a sorted, possibly empty array of ``ids`` for each of the three messages."""
    messages = [*CHANNEL_MESSAGES.values(), BRAND_MESSAGE]
    return (
        dataframe_from_columns(findings.sparkSession, message=messages)
        .join(
            collect_sorted(stage_if_large(findings), ["message"], "_id", "ids"),
            "message",
            "left",
        )
        .withColumn("ids", F.coalesce("ids", F.array()))
    )


def findings_to_suggestions(finding_ids: DataFrame) -> DataFrame:
    """Convert collected finding ids to suggestions with a ``message`` and JSON ``data``."""
    payload = to_json_object(
        "message",
        F.when(~is_brand_message(), F.col("ids")).alias("channelIds"),
        F.when(is_brand_message(), F.col("ids")).alias("brandIds"),
    )
    return finding_ids.select("message", payload.alias("data"))


def _explode_integrations(channels: DataFrame, *columns: str) -> DataFrame:
    integration_id = F.explode(distinct_elements("integrationIds")).alias(
        "integration_id"
    )
    return channels.select(F.col("_id").alias("channel_id"), integration_id, *columns)


def compute_channel_health(channels: DataFrame, integrations: DataFrame) -> DataFrame:
    """Flag empty channels, count their members and valid integrations, and list dangling ids."""
    existing_ids = integrations.selectExpr("_id AS integration_id")
    channel_integrations = _explode_integrations(channels)
    unmatched = (
        skew_aware_join(
            channel_integrations,
            existing_ids,
            ["integration_id"],
            "channel_id",
            "left_anti",
        )
        .groupBy(F.col("channel_id").alias("_id"))
        .agg(F.sort_array(F.collect_list("integration_id")).alias("unknown_ids"))
    )
    unknown_ids = F.coalesce("unknown_ids", F.array())
    valid_count = F.size(distinct_elements("integrationIds")) - F.size(unknown_ids)
    return channels.join(unmatched, "_id", "left").select(
        "_id",
        (~has_entries("integrationIds")).alias("no_integrations"),
        (~has_entries("memberIds")).alias("no_members"),
        valid_count.cast("bigint").alias("live_integrations"),
        unknown_ids.alias("unknown_ids"),
        F.size(distinct_elements("memberIds")).cast("bigint").alias("members"),
    )


def _partial_audience_counts(
    brand_channels: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return partial counts that sum to ``channels`` and distinct ``members`` per brand ``_id``.

    A brand's largest channel contributes its size without being exploded per brand, and its other
    channels add only members not in that channel. This avoids a cross product of brands and
    members for catch-all channels.
    """
    teams = channels.select(
        F.col("_id").alias("channel_id"), distinct_elements("memberIds").alias("team")
    )
    largest = F.max(F.struct("team_size", "channel_id"))
    brand_channels = stage(
        with_group_aggregates(stage_if_large(brand_channels), ["_id"], largest=largest)
    )
    is_largest = F.col("channel_id") == F.col("largest.channel_id")
    member = F.explode("team").alias("member")
    other_members = (
        skew_aware_join(
            brand_channels.filter(~is_largest), teams, ["channel_id"], "_id"
        )
        .select("_id", "largest.channel_id", member)
        .distinct()
    )
    channel_members = teams.select("channel_id", member)
    not_in_largest = skew_aware_join(
        stage_if_large(other_members),
        channel_members,
        ["member", "channel_id"],
        "_id",
        "left_anti",
    )
    base_counts = brand_channels.select(
        "_id", F.lit(1), F.when(is_largest, F.col("team_size"))
    )
    return base_counts.union(not_in_largest.selectExpr("_id", "0", "1")).toDF(
        "_id", "channels", "members"
    )


def compute_brand_coverage(
    brands: DataFrame, integrations: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count each brand's integrations, channels and members, and label its first ``gap``."""
    brand_integrations = integrations.selectExpr(
        "_id AS integration_id", "brandId AS _id"
    ).dropna()
    with_team_size = channels.withColumn(
        "team_size", F.size(distinct_elements("memberIds"))
    )
    channel_integrations = _explode_integrations(with_team_size, "team_size")
    brand_channels = skew_aware_join(
        channel_integrations, brand_integrations, ["integration_id"], "channel_id"
    ).drop("integration_id")
    count_columns = ["integrations", "channels", "members"]
    totals = (
        brand_integrations.selectExpr("_id", "1 AS integrations")
        .unionByName(
            _partial_audience_counts(brand_channels.distinct(), channels),
            allowMissingColumns=True,
        )
        .groupBy("_id")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )
    gap = first_matching_label(
        "none",
        no_integration=F.col("integrations") == 0,
        no_channel=F.col("channels") == 0,
        no_member=F.col("members") == 0,
    )
    return (
        brands.join(totals, "_id", "left")
        .fillna(0, count_columns)
        .withColumn("gap", gap)
    )
