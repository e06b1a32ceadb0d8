"""Compute responses to result store read requests, processing a whole request log in one batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.operators.ordered import first_values, with_position, with_running_sum
from clientloom.operators.results import JOB_TYPES
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.collections import dataframe_from_columns

# Read API routes and response size limits.
LIST_ROUTE = "/get-jobs"
DETAIL_ROUTE = "/get-job-detail"
DEFAULT_LIST_LENGTH = 10
CHILDREN_PER_DETAIL = 1000
CREATION_ORDER = ["created_at", "_id"]


def unseen_results(store: DataFrame) -> DataFrame:
    """Return the runs and suggestions of the current job types that no user has seen."""
    return store.filter("parent_id IS NULL AND NOT is_notified").filter(
        F.col("type").isin(JOB_TYPES)
    )


def counts_by_type(rows: DataFrame) -> DataFrame:
    """Count rows per job type (``name``), including types with no rows."""
    zero_counts = dataframe_from_columns(rows.sparkSession, name=JOB_TYPES).withColumn(
        "rows", F.lit(0)
    )
    counts = rows.selectExpr("type AS name", "1 AS rows").unionByName(zero_counts)
    return counts.groupBy("name").agg(F.sum("rows").alias("notificationsCount"))


def list_requests(requests: DataFrame) -> DataFrame:
    """Return distinct valid list requests as ``job_type``, ``notified_filter``, ``row_limit``."""
    request_args = requests.filter(F.col("route") == LIST_ROUTE).selectExpr(
        "args['type'] AS job_type",
        "coalesce(args['isNotified'], '') AS flag",
        f"coalesce(args['limit'], '{DEFAULT_LIST_LENGTH}') AS length",
    )
    return (
        request_args.filter("job_type IS NOT NULL AND flag IN ('true', 'false', '')")
        .filter(F.col("length").rlike(r"\A[0-9]{1,9}\z"))
        .selectExpr(
            "job_type",
            "if(flag = '', 'any', flag) AS notified_filter",
            "try_cast(length AS int) AS row_limit",
        )
        .distinct()
    )


def _bit_length(number: Column) -> Column:
    return F.length(F.bin(number))


def oldest_jobs(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the runs or suggestions for each list request, oldest first. A limit of 0 means all.

    Rows are numbered once per type and filter. Each joins only to requests whose limit has at
    least the bit length of its position, which keeps the join size close to the output size.
    """
    keys = ["job_type", "notified_filter"]
    jobs = store.filter("parent_id IS NULL").selectExpr(
        "type AS job_type",
        "explode(array_compact(array('any', string(is_notified)))) AS notified_filter",
        "created_at",
        "_id",
        "is_notified AS isNotified",
        "data",
    )
    ranked_jobs = stage_if_large(with_position(jobs, keys, CREATION_ORDER))
    max_magnitude = F.when(F.col("row_limit") == 0, 63).otherwise(
        _bit_length(F.col("row_limit"))
    )
    responses = skew_aware_join(
        ranked_jobs.withColumn("magnitude", _bit_length(F.col("position"))),
        stage_if_large(requests).withColumn(
            "magnitude", F.explode(F.sequence(F.lit(1), max_magnitude))
        ),
        [*keys, "magnitude"],
        "position",
    ).filter("row_limit = 0 OR position <= row_limit")
    return responses.select(*keys, "row_limit", "position", "_id", "isNotified", "data")


def get_job_list(jobs: DataFrame, is_notified: bool | None, limit: int) -> DataFrame:
    """Return the oldest ``limit`` runs or suggestions of a single type. A limit of 0 means all.

    Filters on ``is_notified`` if given. Columns match :func:`oldest_jobs`, minus the request columns.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative")
    if is_notified is not None:
        jobs = jobs.filter(F.col("is_notified") == is_notified)
    if limit:
        jobs = jobs.orderBy(*CREATION_ORDER).limit(limit)
    ranked_jobs = with_position(stage_if_large(jobs), ["type"], CREATION_ORDER)
    return ranked_jobs.selectExpr(
        "position", "_id", "is_notified AS isNotified", "data"
    )


def detail_requests(requests: DataFrame) -> DataFrame:
    """Return job detail requests, each with the requested ``_id``."""
    route_requests = requests.filter(F.col("route") == DETAIL_ROUTE)
    parsed = route_requests.selectExpr(
        "request_id", "requested_at", "args['_id'] AS _id"
    )
    return parsed.filter("_id IS NOT NULL")


def requested_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct ``_id`` values from job detail requests."""
    return stage_if_large(detail_requests(requests).select("_id").distinct())


def _with_children(
    parents: DataFrame, children: DataFrame, max_children: int
) -> DataFrame:
    first_children = first_values(
        children, ["parent_id"], CREATION_ORDER, "data", max_children
    )
    return (
        parents.join(
            first_children.withColumnRenamed("parent_id", "_id"), "_id", "left"
        )
        .withColumn("subs", F.coalesce("first_values", F.array()))
        .select("_id", "type", "data", "subs")
    )


def get_job_details(store: DataFrame, ids: DataFrame, max_children: int) -> DataFrame:
    """Return the rows matching ``ids``, with the data of their oldest children as ``subs``."""
    parent_ids = ids.selectExpr("_id AS parent_id")
    children = store.filter("parent_id IS NOT NULL")
    matched_children = skew_aware_join(
        children, parent_ids, ["parent_id"], "_id", "left_semi"
    )
    return _with_children(
        store.join(ids, "_id", "left_semi"), matched_children, max_children
    )


def get_job_detail(store: DataFrame, result_id: str, max_children: int) -> DataFrame:
    """Like :func:`get_job_details` for one id. Each task emits only its local top-N children."""
    children = (
        store.filter(F.col("parent_id") == result_id)
        .orderBy(*CREATION_ORDER)
        .limit(max_children)
    )
    return _with_children(
        store.filter(F.col("_id") == result_id), stage_if_large(children), max_children
    )


def read_delays(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Return per-type counts of opened results and the exact median and p90 time to first read.

    Percentiles are computed from a running sum over the delay histogram.
    """
    results = store.filter("parent_id IS NULL").select("_id", "type", "created_at")
    delay_seconds = F.expr(
        "(unix_micros(requested_at) - unix_micros(created_at)) DIV 1000000"
    )
    read_events = stage_if_large(
        detail_requests(requests).select("_id", "requested_at").distinct()
    )
    histogram = stage_if_large(
        skew_aware_join(read_events, results, ["_id"], "requested_at")
        .filter("requested_at >= created_at")
        .groupBy("_id", "type")
        .agg(F.min(delay_seconds).alias("delay"))
        .groupBy("type", "delay")
        .count()
    )
    opened_counts = histogram.groupBy("type").agg(F.sum("count").alias("opened"))
    cumulative = with_running_sum(
        histogram, ["type"], ["delay"], F.col("count"), "so_far"
    )
    with_totals = skew_aware_join(
        cumulative,
        stage_if_large(opened_counts),
        ["type"],
        "delay",
        keys_like=histogram,
    )
    percentiles = with_totals.groupBy("type").agg(
        F.max("opened").alias("opened"),
        F.expr(
            "min(delay) FILTER (WHERE 100 * so_far >= 50 * opened) AS median_seconds"
        ),
        F.expr("min(delay) FILTER (WHERE 100 * so_far >= 90 * opened) AS p90_seconds"),
    )
    result_counts = results.groupBy("type").agg(F.count("*").alias("results"))
    return result_counts.join(percentiles, "type", "left").fillna(0, ["opened"])
