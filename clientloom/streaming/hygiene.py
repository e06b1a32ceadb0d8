"""Streaming detection of unused features and empty channels or brands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.operators import feed, hygiene
from clientloom.operators.feed import DOCUMENT_KEY
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import (
    empty_dataframe,
    read_collections,
    stream_collection,
)
from clientloom.sources.schemas import RECORD_COLLECTIONS, SCHEMAS
from clientloom.streaming.runner import run_stream


def stream_feature_usage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update record counts in ``feature_usage``, clearing a feature's suggestion once it is used."""
    workspace = Workspace(spark, output_dir)
    empty_counts = hygiene.record_counts(
        empty_dataframe(spark, SCHEMAS["feature_records"])
    )
    initial_usage = hygiene.feature_usage(empty_counts, RECORD_COLLECTIONS)
    usage = workspace.table_starting_as(
        "feature_usage", initial_usage, ["collection_name"]
    )

    def process_batch(counts: DataFrame, label: str) -> None:
        unchanged = usage.read().join(counts, "collection_name", "left_anti")
        usage.replace(unchanged.unionByName(counts, allowMissingColumns=True), label)

    records = stream_collection(spark, input_dir, "feature_records")
    run_stream(
        hygiene.record_counts(records),
        workspace,
        "feature-usage",
        process_batch,
        interval,
    )
    usage.create()
    return usage.read()


def _check_affected_brands(ownership: DataFrame, changes: DataFrame) -> DataFrame:
    """Check whether the empty-brand message ``applies`` to old and new brands after ``changes``."""
    previous = ownership.join(changes, DOCUMENT_KEY, "left_semi")
    affected = stage_if_large(
        previous.select("brandId").union(changes.select("brandId")).dropna().distinct()
    )
    related = skew_aware_join(ownership, affected, ["brandId"], "_id", "left_semi")
    new_ownership = related.join(changes, DOCUMENT_KEY, "left_anti")
    for rows in changes.filter("NOT deleted"), affected:
        new_ownership = new_ownership.unionByName(rows, allowMissingColumns=True)
    is_empty_brand = F.bool_and(F.col("collection_name") == "brands").eqNullSafe(True)
    checks = new_ownership.groupBy(F.col("brandId").alias("_id")).agg(
        is_empty_brand.alias("applies")
    )
    return checks.withColumn("message", F.lit(hygiene.BRAND_MESSAGE))


def stream_emptiness_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update ``emptiness_findings`` as channels, brands and integrations change.

    The streaming state stores each document's latest change. ``brand_ownership`` maps every brand
    and integration to its brand id, so that reassigning or deleting an integration also rechecks
    its previous brand.
    """
    workspace = Workspace(spark, output_dir)
    names = ("channels", "brands", "integrations")
    channels, brands, integrations = read_collections(spark, input_dir, *names)
    initial_findings = hygiene.find_empty_channels_and_brands(
        channels, brands, integrations
    )
    findings = workspace.table_starting_as(
        "emptiness_findings", initial_findings, ["_id", "message"]
    )
    initial_ownership = brands.selectExpr(
        "'brands' AS collection_name", "_id", "_id AS brandId"
    )
    initial_ownership = initial_ownership.union(
        integrations.selectExpr("'integrations'", "_id", "brandId")
    )
    ownership = workspace.table_starting_as(
        "brand_ownership", initial_ownership, DOCUMENT_KEY
    )
    findings.create()

    def process_batch(changes: DataFrame, label: str) -> None:
        is_channel = F.col("collection_name") == "channels"
        checks = hygiene.check_empty_channels(changes.filter(is_channel))
        checks = checks.selectExpr(
            "message", "_id", "applies AND NOT deleted AS applies"
        )
        brand_id_expr = "if(collection_name = 'brands', _id, brandId) AS brandId"
        ownership_changes = changes.filter(~is_channel).selectExpr(
            *DOCUMENT_KEY, brand_id_expr, "deleted"
        )
        checks = checks.unionByName(
            _check_affected_brands(ownership.read(), ownership_changes)
        )
        # Write findings first: a replayed batch must still see the pre-batch ownership.
        findings.upsert(checks, label, remove=~F.col("applies"))
        ownership.upsert(ownership_changes, label, remove=F.col("deleted"))

    parsed = feed.parse_collection_changes(
        stream_collection(spark, input_dir, "document_feed"), *names
    )
    fields = [*hygiene.CHANNEL_MESSAGES, "brandId"]
    latest = feed.latest_changes(parsed.filter(feed.is_loaded()), DOCUMENT_KEY, fields)
    run_stream(latest, workspace, "emptiness", process_batch, interval)
    return findings.read()
