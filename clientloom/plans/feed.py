"""Jobs that ingest the raw change feed and incrementally update customers and scores."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.operators import feed, scoring
from clientloom.sinks.workspace import TRIAL_TIME, Workspace, run_name
from clientloom.sources.collections import read_collection, read_collections
from clientloom.sources.schemas import DOCUMENT_FIELDS
from clientloom.sources.scratch import stage


def _append_new_changes(workspace: Workspace, name: str, changes: DataFrame) -> None:
    workspace.table(name, changes.schema, ["change_id"]).append_missing(changes)


def load_validated_changes(
    workspace: Workspace, input_dir: str, *collections: str
) -> DataFrame:
    """Return the parsed changes for ``collections`` (default: all).

    Invalid changes are also written to ``quarantine``.
    """
    changes = feed.deduplicate_changes(
        read_collection(workspace.spark, input_dir, "document_feed")
    )
    if collections:
        parsed = stage(feed.parse_collection_changes(changes, *collections))
    else:
        parsed = stage(feed.parse_changes(changes, DOCUMENT_FIELDS))
    _append_new_changes(workspace, "quarantine", feed.rejected_changes(parsed))
    return parsed


def collections_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw changes into one typed table per collection and return each change's outcome.

    The tables are named ``<collection>_changes``. Changes that fail schema validation go to
    ``quarantine`` with their raw text and rejection reason. The feed is parsed once for all tables.
    Writes are idempotent: changes already in a table are skipped.
    """
    workspace = Workspace(spark, output_dir)
    parsed = load_validated_changes(workspace, input_dir)
    tables = {}
    for collection, fields in DOCUMENT_FIELDS.items():
        loaded = parsed.filter(
            feed.is_loaded() & (F.col("collection_name") == collection)
        )
        tables[f"{collection}_changes"] = loaded.select(
            "change_id", "changed_at", "op", *fields
        )
    write_table = inheritable_thread_target(spark)(
        partial(_append_new_changes, workspace)
    )
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(write_table, tables, tables.values()))

    fields = sorted(set().union(*DOCUMENT_FIELDS.values()))
    non_null_count = sum(F.isnotnull(field).cast("int") for field in fields)
    return parsed.select(
        "change_id",
        "collection_name",
        "outcome",
        F.when(F.col("outcome") != "unknown_collection", F.col("_id")).alias("doc_id"),
        F.when(feed.is_loaded(), non_null_count).alias("filled_fields"),
    )


def customers_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Write a new version of ``customers`` with each customer's latest valid change applied.

    The result is independent of arrival order. Invalid changes go to ``quarantine``. Applied
    changes are tracked in ``customer_versions``, so a stale change never undoes a later merge.
    """
    workspace = Workspace(spark, output_dir)
    run_label = run_name("upsert", run_at)
    customers = workspace.collection(input_dir, "customers")
    latest = feed.latest_loaded_changes(
        load_validated_changes(workspace, input_dir, "customers"), "customers"
    )
    versions = workspace.table("customer_versions", latest.schema, ["_id"])
    version = F.struct(*feed.CHANGE_ORDER)
    candidates = latest.join(
        versions.read().select("_id", version.alias("applied")), "_id", "left"
    )
    versions.upsert(
        candidates.filter(F.isnull("applied") | (version > F.col("applied"))), run_label
    )
    applied_labels = set(customers.labels())
    for label in versions.labels():
        if label not in applied_labels:
            customers.replace(
                feed.apply_changes(customers.read(), versions.written(label)), label
            )
    current = customers.read().join(
        versions.read().select("_id", "changed_at"), "_id", "left"
    )
    return current.withColumn("profileScore", scoring.profile_score_as_int())


def incremental_rescoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Incrementally update ``link_totals`` from link changes and return the scores that changed.

    Only the first run counts all links. ``link_revisions`` tracks the latest change applied to
    each link, so duplicate and stale changes are ignored, and an interrupted run is completed by
    the next. ``conformities`` must remain the snapshot from before the feed started.
    """
    workspace = Workspace(spark, output_dir)
    run_label = run_name("rescoring", run_at)
    collection_names = "customers", "conformities", "document_feed"
    customers, links, changes = read_collections(spark, input_dir, *collection_names)
    revisions = workspace.table("link_revisions", feed.LINK_REVISION_SCHEMA, ["_id"])
    totals = workspace.table_starting_as(
        "link_totals", scoring.link_totals(links), ["mainTypeId"]
    )
    totals.create()

    parsed = feed.parse_collection_changes(
        feed.deduplicate_changes(changes), "conformities"
    )
    revisions.upsert(feed.link_revisions(parsed, revisions.read(), links), run_label)
    applied_labels = set(totals.labels())
    for label in revisions.labels():
        if label not in applied_labels:
            deltas = scoring.link_total_deltas(revisions.written(label))
            totals.upsert(scoring.apply_total_deltas(totals.read(), deltas), label)
    deltas = scoring.link_total_deltas(revisions.written(run_label))
    return scoring.score_changes_from_deltas(
        customers, totals.written(run_label), deltas
    )


def feed_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the fields and types in raw documents and flag fields the schemas would drop."""
    return feed.profile_fields(read_collection(spark, input_dir, "document_feed"))
