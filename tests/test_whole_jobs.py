"""Tests for the composite jobs: notification delivery, customer cleanup and backfill."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from clientloom import plans
from clientloom.plans import feed_sql, hygiene_sql, scoring_sql
from clientloom.plans.duplicates import merge_mapping_table
from clientloom.sinks.outbox import DeliveryError, Outbox, delivered_messages_table
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.workspace import Workspace
from clientloom.sources.schemas import DOCUMENT_FIELDS, SCHEMAS
from tests.support import plain
from tests.support.rows import (
    add_rows,
    assert_same_rows,
    timestamp_at_day,
    read_rows,
    rows_of,
    run_sql,
)
from tests.support.stops import SimulatedCrash, run_with_crashes

CLEANED_TABLES = ("customers", "conformities")


def read_cleaned_tables(workspace: Workspace) -> dict[str, list[dict]]:
    return {
        name: rows_of(workspace.table(name, SCHEMAS[name]).read())
        for name in CLEANED_TABLES
    }


def assert_same_tables(actual: dict, expected: dict) -> None:
    for name in CLEANED_TABLES:
        assert_same_rows(actual[name], expected[name])


def test_results_are_delivered_exactly_once_after_outage_and_crashes(
    spark, odd, tmp_path, workspace
):
    def deliver(destination: Path):
        return plans.notification_delivery_job(
            spark, odd, workspace.folder, run_date, str(destination)
        )

    run_date, blocking_file, queue_dir = (
        date(2026, 1, 1),
        tmp_path / "a-file",
        tmp_path / "queue",
    )
    blocking_file.touch()
    with pytest.raises(DeliveryError):
        deliver(blocking_file / "queue")
    run_date = date(2026, 1, 2)
    entries_df = run_with_crashes(lambda: deliver(queue_dir), str(queue_dir))

    scores = run_sql(odd, scoring_sql.CHANGED_SCORES)
    groups = plain.find_duplicate_groups(odd)
    expected = [
        ("customerScoring", row["_id"], row["score"], None, None) for row in scores
    ]
    for company in plain.compute_successful_enrichments(odd):
        expected.append(
            ("fillCompanyInfo", company["_id"], None, company["description"], None)
        )
    expected += [
        ("mergeCustomers", c["_id"], None, None, g[0]["_id"]) for g in groups for c in g
    ]
    actual_df = entries_df.filter("queue = 'sparkNotification'").drop(
        "queue", "message_key"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)

    plans.scoring_messages(spark, odd, workspace.folder, timestamp_at_day(400))
    assert deliver(queue_dir).count() == len(expected) + len(scores)
    delivered_df = (
        delivered_messages_table(spark, str(queue_dir))
        .read()
        .toDF("topic", "key", "value")
    )
    assert_same_rows(delivered_df, Outbox(workspace).table.read())


def test_cleanup_matches_individual_steps_and_is_idempotent(
    spark, odd, tmp_path, workspace
):
    stepwise_workspace = Workspace(spark, str(tmp_path / "stepwise"))
    workspace_dir = workspace.folder
    merge_steps = plans.merged_customer_records, plans.merge_relink
    for step in *merge_steps, plans.link_dedup, plans.score_writeback:
        assert not step(spark, odd, stepwise_workspace.folder).isEmpty()
    report = rows_of(
        run_with_crashes(
            lambda: plans.customer_cleanup_job(spark, odd, workspace_dir), workspace_dir
        )
    )
    cleaned = read_cleaned_tables(workspace)
    assert_same_tables(cleaned, read_cleaned_tables(stepwise_workspace))

    merge_mapping = {
        c["_id"]: group[0]["_id"]
        for group in plain.find_duplicate_groups(odd)
        for c in group[1:]
    }
    link_counts = Counter(
        link["mainTypeId"]
        for link in cleaned["conformities"]
        if link["mainType"] == "customer"
    )
    expected_rows = (
        customer
        | {
            "merged_into": merge_mapping.get(customer["_id"]),
            "links": link_counts[customer["_id"]],
        }
        for customer in cleaned["customers"]
    )
    assert_same_rows(
        report, ({name: row[name] for name in report[0]} for row in expected_rows)
    )
    assert {(r["status"], r["links"]) for r in report if r["merged_into"]} == {
        ("Deleted", 0)
    }
    cleaned_dir = add_rows(tmp_path / "final", **cleaned)
    assert run_sql(cleaned_dir, scoring_sql.CHANGED_SCORES) == []
    assert run_sql(cleaned_dir, hygiene_sql.DUPLICATE_LINKS) == []

    assert_same_rows(
        plans.customer_cleanup_job(spark, odd, workspace_dir, timestamp_at_day(400)),
        report,
    )
    assert_same_tables(read_cleaned_tables(workspace), cleaned)
    assert dict(merge_mapping_table(workspace).read().collect()) == merge_mapping


def test_writebacks_preserve_earlier_writes_and_are_idempotent(spark, odd, workspace):
    job_dirs = odd, workspace.folder
    removed_links = rows_of(plans.link_dedup(spark, *job_dirs))
    plans.merge_relink(spark, *job_dirs)
    plans.customers_upsert(spark, *job_dirs)
    plans.score_writeback(spark, *job_dirs)
    written_tables = read_cleaned_tables(workspace)
    assert len(written_tables["conformities"]) == len(
        read_rows(odd, "conformities")
    ) - len(removed_links)
    assert_same_rows(plans.link_dedup(spark, *job_dirs), removed_links)
    plans.customers_upsert(spark, *job_dirs, timestamp_at_day(400))
    assert_same_tables(read_cleaned_tables(workspace), written_tables)


def test_relink_resolves_transitive_merges(spark, tmp_path, workspace):
    statuses = {
        "a": "Active",
        "b": "Deleted",
        "c": "Deleted",
        "d": "Deleted",
        "revived": "Active",
    }
    input_dir = add_rows(
        tmp_path,
        customers=[{"_id": _id, "status": status} for _id, status in statuses.items()],
        conformities=[
            {"_id": _id, "mainType": "customer", "mainTypeId": _id} for _id in statuses
        ],
        avatar_files=[],
    )
    previous_merges = [("d", "c"), ("c", "b"), ("b", "a"), ("revived", "a")]
    mapping_table = merge_mapping_table(workspace)
    mapping_table.upsert(
        spark.createDataFrame(previous_merges, mapping_table.schema), "earlier-runs"
    )
    relinked_df = plans.merge_relink(spark, input_dir, workspace.folder).select(
        "_id", "mainTypeId"
    )
    assert dict(relinked_df.collect()) == dict.fromkeys("bcd", "a")


def test_backfill_uses_point_in_time_state_and_only_adds_new_days(
    spark, odd, tmp_path, workspace
):
    def backfill(end_day: int):
        date_range = date(2026, 1, 1), date(2026, 1, end_day)
        return plans.schedule_backfill_job(spark, odd, workspace.folder, *date_range)

    def write_snapshot(day: int) -> str:
        """Write the collections as of the given day. All changes are timestamped at midnight."""
        tables = {name: read_rows(odd, name) for name in SCHEMAS}
        changes_to_date = [
            row
            for row in tables["document_feed"]
            if row["changed_at"] <= timestamp_at_day(364 + day)
        ]
        input_dir = add_rows(
            tmp_path / f"before{day}", **tables | {"document_feed": changes_to_date}
        )
        updated_tables = {
            name: run_sql(input_dir, feed_sql.current_state_query(name))
            for name in DOCUMENT_FIELDS
        }
        return add_rows(tmp_path / f"after{day}", **tables | updated_tables)

    with patch.object(Outbox, "publish", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        backfill(1)
    assert backfill(1).count() == 5
    report_df = backfill(2)

    daily_workspace = Workspace(spark, str(tmp_path / "daily"))
    snapshots = {day: write_snapshot(day) for day in (1, 2)}
    runs = [
        plans.scheduled_run(
            spark, snapshots[day], daily_workspace.folder, date(2026, 1, day)
        )
        for day in snapshots
    ]
    assert_same_rows(report_df.drop("total"), runs[0].union(runs[1]))
    stored_results = (
        ResultStore(ws).table.read().drop("data") for ws in (workspace, daily_workspace)
    )
    assert_same_rows(*stored_results)
    totals = {
        (row["job"], row["run_at"].day): row["total"]
        for row in rows_of(report_df.dropna())
    }
    scores = run_sql(snapshots[1], scoring_sql.CHANGED_SCORES)
    finding_counts = {
        day: len(run_sql(snapshots[day], hygiene_sql.EMPTINESS_FINDINGS))
        for day in snapshots
    }
    assert totals == {
        ("customer_scoring_job", 1): sum(row["score"] for row in scores),
        ("duplicate_customers_job", 1): sum(
            map(len, plain.find_duplicate_groups(snapshots[1]))
        ),
        **{
            ("emptiness_suggestion_job", day): count
            for day, count in finding_counts.items()
        },
    }
