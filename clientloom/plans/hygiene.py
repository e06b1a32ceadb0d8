"""Suggestion jobs for unused features and empty channels or brands, plus link integrity checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.functions.json_values import to_json_object
from clientloom.operators import hygiene, links
from clientloom.operators.results import suggestions
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.workspace import TRIAL_TIME, Workspace, run_name
from clientloom.sources.collections import (
    dataframe_from_columns,
    read_collection,
    read_collections,
    read_feature_records,
)
from clientloom.sources.schemas import STRING, schema
from clientloom.sources.scratch import stage


def _read_features(
    spark: SparkSession, input_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    names = hygiene.TABLE_FEATURES
    tables = {
        name: read_collection(spark, input_dir, name, missing_ok=True) for name in names
    }
    return tables, read_feature_records(spark, input_dir)


def collection_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the documents for each of the twelve features. Missing collections count as empty."""
    usage = hygiene.usage_of_all_features(*_read_features(spark, input_dir))
    return usage.select("collection_name", "documents")


def feature_suggestion_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Upsert a suggestion for each feature with no documents and return the stored rows.

    For an existing suggestion, only ``is_notified`` is reset.
    """
    store = ResultStore.continuing(Workspace(spark, output_dir), input_dir)
    unused_features = hygiene.find_unused_features(*_read_features(spark, input_dir))
    messages = dataframe_from_columns(spark, message=hygiene.FEATURE_MESSAGES.values())
    suggestions_df = messages.filter(hygiene.suggested_feature().isin(unused_features))
    suggestions_df = suggestions_df.withColumn("data", to_json_object("message"))
    return store.raise_suggestions("features", run_at, suggestions_df).select(
        hygiene.suggested_feature().alias("collection_name"),
        "message",
        "action",
        F.when(F.col("action") == "reset", F.col("_id")).alias("existing_id"),
        "is_notified",
        "created_at",
    )


def empty_channels_and_brands(spark: SparkSession, input_dir: str) -> DataFrame:
    """List channels without integrations or members, and brands without integrations.

    Returns the findings behind the three suggestions as one row each, so there is no size limit.
    """
    tables = read_collections(spark, input_dir, "channels", "brands", "integrations")
    return hygiene.find_empty_channels_and_brands(*tables)


def emptiness_suggestion_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Upsert the three suggestions for empty channels and brands, even if there are no findings.

    An existing suggestion has ``is_notified`` reset but keeps its old ID list, so the current
    ``found_ids`` are returned alongside ``stored_ids``. Use :func:`suggestion_refresh` to update
    the lists.
    """
    store = ResultStore.continuing(Workspace(spark, output_dir), input_dir)
    findings = stage(
        hygiene.collect_finding_ids(empty_channels_and_brands(spark, input_dir))
    )
    stored = store.raise_suggestions(
        "emptiness", run_at, hygiene.findings_to_suggestions(findings)
    )
    stored_ids = F.when(hygiene.is_brand_message(), F.col("brandIds")).otherwise(
        F.col("channelIds")
    )
    return stored.join(findings.select("message", "ids"), "message").select(
        "message",
        F.col("ids").alias("found_ids"),
        "action",
        F.array_sort(stored_ids).alias("stored_ids"),
        "is_notified",
    )


def suggestion_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Upsert the empty channel and brand suggestions that have findings, updating their ID lists.

    Returns all suggestions in the store after the update.
    """
    store = ResultStore.continuing(Workspace(spark, output_dir), input_dir)
    findings = hygiene.collect_finding_ids(empty_channels_and_brands(spark, input_dir))
    suggestions_df = hygiene.findings_to_suggestions(findings.filter("size(ids) > 0"))
    upserted = store.raise_suggestions(
        "refresh", run_at, suggestions_df, refresh_data=True
    )
    return (
        suggestions(store.table.read())
        .join(upserted.select("_id", "action"), "_id", "left")
        .selectExpr(
            "if(action <=> 'inserted', NULL, _id) AS existing_id",
            "message",
            "array_sort(coalesce(channelIds, brandIds)) AS ids",
            "is_notified",
            "created_at",
        )
    )


def channel_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each channel is empty or references integrations that no longer exist."""
    return hygiene.compute_channel_health(
        *read_collections(spark, input_dir, "channels", "integrations")
    )


def brand_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each brand's messages reach a member and, if not, the first routing gap."""
    tables = read_collections(spark, input_dir, "brands", "integrations", "channels")
    return hygiene.compute_brand_coverage(*tables)


def dangling_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check both endpoints of every link for referential integrity and return the invalid ones."""
    tables = read_collections(
        spark, input_dir, "conformities", "customers", "companies"
    )
    return links.find_dangling_endpoints(
        *tables, read_feature_records(spark, input_dir)
    )


def unlinked_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the deals, tickets and tasks that do not contribute to any customer's score."""
    tables = read_collections(spark, input_dir, "conformities", "customers")
    return links.find_unlinked_records(read_feature_records(spark, input_dir), *tables)


def record_duplicate_links(
    workspace: Workspace, run_label: str, conformities: DataFrame
) -> DataFrame:
    """Append links that duplicate an older link to ``removed_links`` and return them."""
    table = workspace.table("removed_links", schema(_id=STRING, kept_id=STRING))
    return table.append(links.find_duplicate_links(conformities), run_label)


def link_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Write a deduplicated version of ``conformities``, since duplicate links inflate scores.

    Returns the rows appended to ``removed_links``: each removed ID and the ID of the retained link.
    """
    workspace = Workspace(spark, output_dir)
    run_label = run_name("dedup", run_at)
    table = workspace.collection(input_dir, "conformities")
    conformities = table.read(before=run_label)
    duplicate_links = record_duplicate_links(workspace, run_label, conformities)
    table.replace(conformities.join(duplicate_links, "_id", "left_anti"), run_label)
    return duplicate_links
