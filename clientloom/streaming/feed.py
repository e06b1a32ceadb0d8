"""A mirror of all collections, built from the raw change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.functions.values import first_matching_label
from clientloom.operators import feed
from clientloom.operators.feed import DOCUMENT_KEY
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import stream_collection
from clientloom.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema
from clientloom.streaming.runner import run_stream

MIRROR_SCHEMA = schema(
    collection_name=STRING,
    _id=STRING,
    change_id=LONG,
    deleted=BOOLEAN,
    doc=STRING,
    changes=LONG,
    changed_at=TIMESTAMP,
)


def stream_collection_mirror(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest version of every document in the ``mirror`` table.

    The streaming state deduplicates changes and tracks the latest per document, so no micro-batch
    reads the mirror. Deleted documents are kept as tombstones, so a late-arriving older change
    can't restore them. Changes without a document id go to ``mirror_quarantine``.
    """
    workspace = Workspace(spark, output_dir)
    mirror = workspace.table("mirror", MIRROR_SCHEMA, DOCUMENT_KEY)

    def process_batch(latest: DataFrame, label: str) -> None:
        rejected = feed.rejected_changes(latest)
        workspace.table("mirror_quarantine", rejected.schema).append(rejected, label)
        is_delete = F.col("op") == "delete"
        columns = {"deleted": is_delete, "doc": F.when(~is_delete, F.col("doc"))}
        mirror.upsert(latest.filter(feed.is_loaded()).withColumns(columns), label)

    outcome = first_matching_label(
        feed.LOADED, malformed=F.isnull("document"), no_id=F.isnull("_id")
    )
    change = F.struct(*feed.CHANGE_ORDER, "op", "doc", outcome.alias("outcome"))
    # Give each change without a document id its own group, so that it is emitted exactly once.
    quarantine_key = F.when(F.isnull("_id"), F.col("change_id")).alias("stray")
    changes = stream_collection(spark, input_dir, "document_feed").dropDuplicates(
        ["change_id"]
    )
    by_document = feed.with_parsed_documents(changes).groupBy(
        *DOCUMENT_KEY, quarantine_key
    )
    latest = by_document.agg(F.max(change).alias("last"), F.count("*").alias("changes"))
    run_stream(
        latest.select(*DOCUMENT_KEY, "changes", "last.*"),
        workspace,
        "mirror",
        process_batch,
        interval,
    )
    return mirror.read().drop("changed_at")
