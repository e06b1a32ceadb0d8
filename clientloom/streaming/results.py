"""Streaming jobs that track unread results and run completion in the result store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.functions.json_values import to_json_object, parse_json_fields
from clientloom.operators import reads, results
from clientloom.sinks.outbox import Outbox
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import stream_collection
from clientloom.sources.schemas import LONG, STRING, schema
from clientloom.streaming.runner import run_stream

UNREAD_SCHEMA = schema(_id=STRING, type=STRING)
ANNOUNCEMENT_SCHEMA = schema(run_id=STRING, type=STRING, declared=LONG)


def stream_unread_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update ``unread_counts`` from the result and request streams.

    Both streams share one state entry per result, so a request counts even if it arrives first.
    The underlying results are stored in ``unread_results``.
    """
    workspace = Workspace(spark, output_dir)
    unread = workspace.table("unread_results", UNREAD_SCHEMA, ["_id"])
    counts = workspace.table_starting_as(
        "unread_counts", reads.counts_by_type(unread.read())
    )

    def process_batch(states: DataFrame, label: str) -> None:
        unread.upsert(
            states.filter("type IS NOT NULL"), label, remove=F.col("requests") > 0
        )
        counts.replace(reads.counts_by_type(unread.read()), label)

    unseen_results = reads.unseen_results(
        stream_collection(spark, input_dir, "job_results")
    )
    requests = reads.detail_requests(
        stream_collection(spark, input_dir, "api_requests")
    )
    states = (
        unseen_results.select("_id", "type")
        .unionByName(requests.select("_id", "request_id"), allowMissingColumns=True)
        .groupBy("_id")
        .agg(F.max("type").alias("type"), F.count("request_id").alias("requests"))
    )
    run_stream(states, workspace, "unread", process_batch, interval)
    counts.create()
    return counts.read()


def stream_run_completion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish one message per run once its parent row and declared number of children arrive.

    Messages are written to the ``run_announcements`` outbox. Returns all runs published so far.
    """
    workspace = Workspace(spark, output_dir)
    outbox = Outbox(workspace, "run_announcements")

    def process_batch(progress: DataFrame, label: str) -> None:
        completed_runs = progress.filter("children >= declared")
        payload = to_json_object(*ANNOUNCEMENT_SCHEMA.names).alias("value")
        outbox.publish_new(
            completed_runs.select(F.col("run_id").alias("key"), payload), label
        )

    progress = results.run_progress(stream_collection(spark, input_dir, "job_results"))
    run_stream(progress, workspace, "completion", process_batch, interval)
    return outbox.table.read().select(parse_json_fields("value", ANNOUNCEMENT_SCHEMA))
