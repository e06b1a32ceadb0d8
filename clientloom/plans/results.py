"""Queries and maintenance jobs for the result store.

Jobs write the store under ``output_dir``, seeded from the input's ``job_results``. Without an
``output_dir``, reports read only the input's ``job_results``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.operators import reads, results
from clientloom.operators.scoring import changed_scores
from clientloom.plans.scoring import read_scoring_inputs
from clientloom.sinks.outbox import to_entries
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.workspace import TRIAL_TIME, Workspace, run_name
from clientloom.sources.collections import empty_dataframe, read_collection
from clientloom.sources.schemas import BOOLEAN, INT, LONG, STRING, STRING_ARRAY, schema

TRIAL_SCORING_TIME = TRIAL_TIME.replace(hour=6)
TRIAL_CUT_OFF = datetime(2025, 10, 1, tzinfo=UTC)
INBOX_CALLS_SCHEMA = schema(
    call_no=INT,
    position=LONG,
    _id=STRING,
    isNotified=BOOLEAN,
    data=STRING,
    subs=STRING_ARRAY,
)


def _open_store(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> ResultStore:
    """Open the result store. The input must contain ``job_results`` if ``output_dir`` is unset."""
    initial_results = read_collection(
        spark, input_dir, "job_results", missing_ok=bool(output_dir)
    )
    return ResultStore(Workspace(spark, output_dir), initial_results)


def _read_store(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    return _open_store(spark, input_dir, output_dir).table.read()


def _read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_collection(spark, input_dir, "api_requests")


def job_type_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count unseen runs and suggestions by job type."""
    return reads.counts_by_type(
        reads.unseen_results(_open_store(spark, input_dir, output_dir).top_level())
    )


def job_list(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    job_type: str | None = None,
    is_notified: bool | None = None,
    limit: int = reads.DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """List the oldest runs or suggestions for one job type, or for each logged list request.

    If ``job_type`` is given, skip the request log and return the first ``limit`` rows (0 for all),
    optionally filtered by ``is_notified``.
    """
    store = _open_store(spark, input_dir, output_dir)
    if job_type is not None:
        return reads.get_job_list(
            store.top_level(job_type), is_notified, limit
        ).orderBy("position")
    return reads.oldest_jobs(
        store.top_level(), reads.list_requests(_read_requests(spark, input_dir))
    )


def job_detail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_children: int = reads.CHILDREN_PER_DETAIL,
    result_id: str | None = None,
) -> DataFrame:
    """Mark each requested result as seen, and return it with the data of its first children.

    If ``result_id`` is given, skip the request log and process only that result, if it exists.
    """
    store = ResultStore.continuing(Workspace(spark, output_dir), input_dir)
    snapshot = store.table.read()
    if result_id is None:
        ids = reads.requested_ids(_read_requests(spark, input_dir))
        store.mark_seen(ids)
        details = reads.get_job_details(snapshot, ids, max_children)
    else:
        store.mark_one_seen(result_id)
        details = reads.get_job_detail(snapshot, result_id, max_children)
    return details.withColumn("is_notified", F.lit(True))


def result_inbox_read(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    job_type: str = results.SCORING,
    is_notified: bool | None = False,
    limit: int = reads.DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """List the inbox, fetch the first result and mark it as seen, then list the inbox again.

    Returns the three responses tagged with ``call_no``, or no rows if the inbox is empty.
    """
    dirs = input_dir, Workspace(spark, output_dir).folder
    responses = [job_list(spark, *dirs, job_type, is_notified, limit)]
    for first_row in responses[0].select("_id").take(1):
        detail = job_detail(spark, *dirs, result_id=first_row["_id"])
        responses.append(
            detail.selectExpr("*", "1L AS position", "is_notified AS isNotified")
        )
        responses.append(job_list(spark, *dirs, job_type, is_notified, limit))
    combined = empty_dataframe(spark, INBOX_CALLS_SCHEMA)
    for call_no, response in enumerate(responses, 1):
        combined = combined.unionByName(
            response.withColumn("call_no", F.lit(call_no)), True
        )
    return combined.select(INBOX_CALLS_SCHEMA.names)


def mark_notified(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark results in the detail request log as seen. Returns the store with a ``changed`` flag."""
    store = ResultStore.continuing(Workspace(spark, output_dir), input_dir)
    marked = store.mark_seen(reads.requested_ids(_read_requests(spark, input_dir)))
    return (
        store.table.read()
        .join(marked.selectExpr("_id", "true AS changed"), "_id", "left")
        .selectExpr(
            "_id", "parent_id", "type", "is_notified", "changed IS NOT NULL AS changed"
        )
    )


def result_store_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_SCORING_TIME,
    attempts: int = 2,
) -> DataFrame:
    """Save the changed scores as a run without publishing them, and return the appended rows.

    The run is saved ``attempts`` times to simulate retries. It should be appended only once, so
    this job also checks that writes to a storage location are idempotent.
    """
    workspace = Workspace(spark, output_dir)
    entries = to_entries(changed_scores(*read_scoring_inputs(spark, input_dir)))
    for _ in range(attempts):
        ResultStore.continuing(workspace, input_dir).save_run(
            results.SCORING, run_at, entries
        )
    return (
        ResultStore(workspace)
        .table.read()
        .filter(F.col("_id").startswith(run_name(results.SCORING, run_at)))
        .withColumn(
            "data", F.from_json("data", "count bigint, _id string, score bigint")
        )
        .selectExpr(
            "*", "data.count AS result_count", "data._id AS customer_id", "data.score"
        )
        .drop("data")
    )


def result_store_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit runs for missing, extra or orphaned child rows left by an interruption or retry."""
    return results.audit_runs(_read_store(spark, input_dir, output_dir))


def result_store_retention(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = TRIAL_CUT_OFF,
) -> DataFrame:
    """Archive seen runs older than ``cut_off``, and return the location of each row."""
    store = ResultStore.continuing(Workspace(spark, output_dir), input_dir)
    store.archive_expired(cut_off)
    columns = ["_id", "parent_id", "type"]
    retained = store.table.read().selectExpr(*columns, "'store' AS location")
    return retained.union(store.archive.read().selectExpr(*columns, "'archive'"))


def score_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each customer's score history from the saved results of past runs."""
    return results.score_timeline(_read_store(spark, input_dir, output_dir))


def unapplied_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find saved scores that were not applied to the customer record, so they can be resent."""
    customers = read_collection(spark, input_dir, "customers")
    return results.find_unapplied_scores(
        _read_store(spark, input_dir, output_dir), customers
    )


def result_read_delay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the number of opened results and the time to first read for each job type."""
    top_level_results = _open_store(spark, input_dir, output_dir).top_level()
    return reads.read_delays(top_level_results, _read_requests(spark, input_dir))
