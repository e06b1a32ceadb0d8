"""Run the scheduled jobs in order against a shared result store and outbox."""

from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.functions.times import instant, utc_day
from clientloom.operators import feed
from clientloom.operators.scoring import scoring_links
from clientloom.plans.companies import company_enrichment_job
from clientloom.plans.duplicates import duplicate_customers_job
from clientloom.plans.feed import load_validated_changes
from clientloom.plans.hygiene import emptiness_suggestion_job, feature_suggestion_job
from clientloom.plans.scoring import customer_scoring_job
from clientloom.sinks.outbox import Outbox
from clientloom.sinks.tables import Table
from clientloom.sinks.workspace import TRIAL_TIME, Workspace, run_name
from clientloom.sources.collections import RevisedInput, union_all
from clientloom.sources.schemas import DOCUMENT_FIELDS, LONG, STRING, TIMESTAMP, schema
from clientloom.sources.scratch import (
    scratch_scope,
    get_or_compute,
    sharing_scope,
    stage_partitioned_by,
)

TRIAL_DAY = TRIAL_TIME.date()
TRIAL_LAST_DAY = TRIAL_DAY + timedelta(days=6)
RUN_REPORT_SCHEMA = schema(
    job=STRING,
    run_at=TIMESTAMP,
    results=LONG,
    rows_added=LONG,
    rows_reset=LONG,
    total=LONG,
)
_SUGGESTION_COUNT_EXPRS = [
    "count(*)",
    "count_if(action = 'inserted')",
    "count_if(action = 'reset')",
]
_GROUP_COUNT_EXPR = "count_if(customer_id = leader_id)"


def _run_count_exprs(count_expr: str = "count(*)") -> list[str]:
    return [count_expr, f"{count_expr} + least({count_expr}, 1)", "0L"]


class Slot(NamedTuple):
    """A job that runs at ``hour`` (UTC) at ``every``-day intervals from the first of each month.

    ``counts`` and ``total`` are SQL aggregates over the job's output, used to build its run report.
    """

    job: Callable[[SparkSession, str, str, datetime], DataFrame]
    hour: int
    every: int
    counts: list[str]
    total: str = "NULL"

    def run(
        self, workspace: Workspace, inputs: str | RevisedInput, run_at: datetime
    ) -> DataFrame:
        """Run the job and return a single-row report matching ``RUN_REPORT_SCHEMA``."""
        output = self.job(workspace.spark, inputs, workspace.folder, run_at)
        metrics = map(F.expr, [*self.counts, f"bigint({self.total})"])
        report = output.select(F.lit(self.job.__name__), instant(run_at), *metrics)
        return report.toDF(*RUN_REPORT_SCHEMA.names)


SCHEDULE = [
    Slot(feature_suggestion_job, 0, 1, _SUGGESTION_COUNT_EXPRS),
    Slot(
        emptiness_suggestion_job, 2, 1, _SUGGESTION_COUNT_EXPRS, "sum(size(found_ids))"
    ),
    Slot(company_enrichment_job, 4, 3, _run_count_exprs()),
    Slot(customer_scoring_job, 6, 3, _run_count_exprs(), "zeroifnull(sum(score))"),
    Slot(
        duplicate_customers_job, 8, 3, _run_count_exprs(_GROUP_COUNT_EXPR), "count(*)"
    ),
]


def _iter_due_runs(first_day: date, last_day: date) -> Iterator[tuple[Slot, datetime]]:
    for day in map(
        date.fromordinal, range(first_day.toordinal(), last_day.toordinal() + 1)
    ):
        for scheduled_job in SCHEDULE:
            if (day.day - 1) % scheduled_job.every == 0:
                yield scheduled_job, datetime.combine(
                    day, time(scheduled_job.hour), UTC
                )


def scheduled_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date = TRIAL_DAY,
    sink: str | None = None,
    sink_options: dict[str, str] | None = None,
) -> DataFrame:
    """Run all jobs that are due on ``day``, and report what each added to the store.

    Writes are labeled by job and run time, so rerunning after an interruption resumes without
    saving or publishing duplicates. If a ``sink`` such as files or kafka is given, pending outbox
    messages are then forwarded to it.
    """
    workspace = Workspace(spark, output_dir)
    reports = [
        job.run(workspace, input_dir, run_at)
        for job, run_at in _iter_due_runs(day, day)
    ]
    if sink:
        Outbox(workspace).forward(sink, **sink_options or {})
    return union_all(reports).drop("total")


def _history(
    documents: DataFrame, name: str, changes: DataFrame, moments: list[datetime]
) -> DataFrame:
    """Build a collection's version history. For links, scheduled jobs need only scoring links."""
    versions = feed.build_version_history(changes, moments, name, documents)
    if name != "conformities":
        return versions
    return scoring_links(versions).drop("_id", "relTypeId", "createdAt")


def _backfill_runs(
    workspace: Workspace,
    input_dir: str,
    changes: DataFrame,
    pending_runs: dict[str, tuple[Slot, datetime]],
    reports: Table,
) -> None:
    """Execute the pending runs in order, building each collection's history on first read."""
    run_times = [run_at for _, run_at in pending_runs.values()]

    def get_snapshot(run_at: datetime, name: str, documents: DataFrame) -> DataFrame:
        if name not in DOCUMENT_FIELDS:
            return documents
        return feed.snapshot_as_of(
            get_or_compute(_history, documents, name, staged_changes, run_times), run_at
        )

    with sharing_scope():
        staged_changes = stage_partitioned_by(
            changes.filter(feed.is_loaded()), "collection_name"
        )
        for run_id, (scheduled_job, run_at) in pending_runs.items():
            inputs = RevisedInput(input_dir, partial(get_snapshot, run_at))
            with scratch_scope():
                reports.append(scheduled_job.run(workspace, inputs, run_at), run_id)


def schedule_backfill_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = TRIAL_DAY,
    last_day: date = TRIAL_LAST_DAY,
) -> DataFrame:
    """Backfill a date range, running each job on a snapshot of the collections as of its run time.

    A snapshot is the input with the change feed applied up to that time. Invalid changes go to
    ``quarantine``. Completed runs are recorded in ``backfilled_runs`` and skipped on restart or
    when the range is extended.
    """
    workspace = Workspace(spark, output_dir)
    reports = workspace.table("backfilled_runs", RUN_REPORT_SCHEMA)
    changes = load_validated_changes(workspace, input_dir)
    completed_runs = set(reports.labels())
    pending_runs = {
        run_id: (scheduled_job, run_at)
        for scheduled_job, run_at in _iter_due_runs(first_day, last_day)
        if (run_id := run_name(scheduled_job.job.__name__, run_at))
        not in completed_runs
    }
    if pending_runs:
        _backfill_runs(workspace, input_dir, changes, pending_runs, reports)
    return reports.read().filter(utc_day("run_at").between(first_day, last_day))
