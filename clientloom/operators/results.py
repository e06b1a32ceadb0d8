"""Parse and audit the runs, suggestions and scores in the result store."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions.json_values import get_strict_field, with_json_object
from clientloom.functions.times import instant
from clientloom.functions.values import first_matching_label
from clientloom.operators.ordered import OrderedGroups
from clientloom.operators.scoring import profile_score_as_int
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.schemas import LONG, STRING, STRING_ARRAY

# The ``type`` values that jobs write to the result store.
MERGE = "mergeCustomers"
ENRICHMENT = "fillCompanyInfo"
SCORING = "customerScoring"
SUGGESTION = "suggestion"
JOB_TYPES = [MERGE, ENRICHMENT, SCORING, SUGGESTION]


def is_run() -> Column:
    """Return a predicate matching the parent row of a run."""
    return F.isnull("parent_id") & (F.col("type") != SUGGESTION)


def runs(store: DataFrame) -> DataFrame:
    """Return each run's ``run_id``, ``type`` and ``declared`` child count."""
    parents = with_json_object(store.filter(is_run()), "data", "document")
    declared_count = get_strict_field("document", "count", LONG)
    return parents.select(
        F.col("_id").alias("run_id"), "type", declared_count.alias("declared")
    )


def run_progress(store: DataFrame) -> DataFrame:
    """Like :func:`runs`, plus the current ``children`` count. Uses one aggregation to support streaming."""
    run_rows = store.filter(is_run() | F.isnotnull("parent_id")).select(
        F.coalesce("parent_id", "_id").alias("run_id"),
        "parent_id",
        *(F.when(is_run(), F.col(name)).alias(name) for name in ("type", "data")),
    )
    return (
        with_json_object(run_rows, "data", "document")
        .groupBy("run_id")
        .agg(
            F.max("type").alias("type"),
            F.max(get_strict_field("document", "count", LONG)).alias("declared"),
            F.count("parent_id").alias("children"),
        )
    )


def suggestions(store: DataFrame) -> DataFrame:
    """Return suggestions with ``message``, ``channelIds`` and ``brandIds`` parsed from ``data``."""
    field_types = {
        "message": STRING,
        "channelIds": STRING_ARRAY,
        "brandIds": STRING_ARRAY,
    }
    columns = {
        name: get_strict_field("document", name, data_type)
        for name, data_type in field_types.items()
    }
    rows = store.filter(F.col("type") == SUGGESTION)
    return (
        with_json_object(rows, "data", "document").withColumns(columns).drop("document")
    )


def audit_runs(store: DataFrame) -> DataFrame:
    """Reconcile each run's actual and declared child counts, and flag orphaned parent ids."""
    # Compare hashes to avoid shuffling the full payloads.
    data_hash = F.unhex(F.sha2("data", 256))
    child_counts = (
        store.filter("parent_id IS NOT NULL")
        .groupBy(F.col("parent_id").alias("run_id"))
        .agg(
            F.count("*").alias("children"),
            F.count_distinct(data_hash).alias("distinct_children"),
        )
    )
    state = first_matching_label(
        "complete",
        orphaned=F.isnull("type"),
        unreadable=F.isnull("declared"),
        short=F.expr("children < declared"),
        excess=F.expr("children > declared"),
    )
    return (
        runs(store)
        .join(child_counts, "run_id", "full")
        .fillna(0, ["children", "distinct_children"])
        .select(
            "run_id", "declared", "children", "distinct_children", state.alias("state")
        )
    )


def expired_runs(store: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the parent rows of runs that were created before ``cutoff`` and have been seen."""
    return store.filter(
        is_run() & F.col("is_notified") & (F.col("created_at") < instant(cutoff))
    )


def split_by_runs(store: DataFrame, parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the store into the given ``parents`` with their children, and all remaining rows."""
    selected_runs = stage_if_large(
        parents.selectExpr("_id AS run_id", "true AS chosen")
    )
    rows = store.withColumn("run_id", F.coalesce("parent_id", "_id"))
    flagged = skew_aware_join(rows, selected_runs, ["run_id"], "_id", "left")
    matched = flagged.filter("chosen")
    unmatched = flagged.filter("chosen IS NULL")
    return matched.select(store.columns), unmatched.select(store.columns)


def _latest_stored_scores(store: DataFrame, *keys: str) -> DataFrame:
    """Return the latest stored score and its timestamp per ``keys`` group, in the struct ``last``."""
    children = store.filter((F.col("type") == SCORING) & F.isnotnull("parent_id"))
    scores = with_json_object(children, "data", "document").select(
        "_id",
        "created_at",
        F.col("parent_id").alias("run_id"),
        get_strict_field("document", "_id", STRING).alias("customer_id"),
        get_strict_field("document", "score", LONG).alias("score"),
    )
    latest_score = F.max(F.struct("created_at", "_id", "run_id", "score"))
    return (
        scores.dropna(subset=["customer_id", "score"])
        .groupBy(*keys)
        .agg(latest_score.alias("last"))
    )


def score_timeline(store: DataFrame) -> DataFrame:
    """Return each customer's score per run, with its validity period and change from the previous."""
    scores = _latest_stored_scores(store, "customer_id", "run_id").select(
        "customer_id", "last.*"
    )
    timeline = OrderedGroups(
        stage_if_large(scores), ["customer_id"], ["created_at", "_id"]
    )
    rows = timeline.previous(timeline.rows, ["score"], "before")
    return timeline.following(rows, ["created_at"], "after").selectExpr(
        "customer_id",
        "run_id",
        "score",
        "created_at AS valid_from",
        "after.created_at AS valid_to",
        "score - before.score AS score_change",
    )


def find_unapplied_scores(store: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers whose record is missing or does not match their latest stored score."""
    latest_scores = _latest_stored_scores(store, "customer_id").selectExpr(
        "customer_id", "last.run_id", "last.score AS stored_score"
    )
    profile_scores = customers.selectExpr(
        "_id AS customer_id", "profileScore", "true AS present"
    )
    reason = first_matching_label(
        "different",
        customer_missing=F.isnull("present"),
        never_set=F.isnull("profileScore"),
    )
    return (
        latest_scores.join(profile_scores, "customer_id", "left")
        .filter("stored_score IS DISTINCT FROM profileScore")
        .select(*latest_scores.columns, profile_score_as_int(), reason.alias("reason"))
    )
