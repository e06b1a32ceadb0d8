"""Test result store and outbox writes, including crash recovery and idempotency."""

import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from clientloom import plans
from clientloom.operators.results import suggestions
from clientloom.plans import hygiene_sql, results_sql, scoring_sql
from clientloom.sinks.outbox import Envelope, Outbox, pack_messages
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.workspace import TRIAL_TIME, Workspace
from clientloom.sources.collections import read_collection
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


def read_stored_results(workspace: Workspace) -> list[dict]:
    return rows_of(ResultStore(workspace).table.read())


def read_published_messages(workspace: Workspace) -> list[dict]:
    messages = rows_of(Outbox(workspace).table.read())
    assert len({message["key"] for message in messages}) == len(messages)
    return [json.loads(message["value"]) for message in messages]


def test_scoring_saves_one_parent_with_children_and_publishes_them(
    spark, odd, workspace
):
    plans.customer_scoring_job(spark, odd, workspace.folder, timestamp_at_day(3))
    expected = run_sql(odd, scoring_sql.EXPLAINED_CHANGED_SCORES)
    by_parent = plain.group_by(
        read_stored_results(workspace), lambda row: row["parent_id"]
    )
    [parent] = by_parent.pop(None)
    children = by_parent.pop(parent["_id"])

    assert not by_parent
    assert (json.loads(parent["data"]), parent["is_notified"]) == (
        {"count": len(expected)},
        False,
    )
    assert {child["is_notified"] for child in children} == {None}
    for row in parent, *children:
        assert (row["type"], row["created_at"]) == (
            "customerScoring",
            timestamp_at_day(3),
        )
    assert_same_rows((json.loads(child["data"]) for child in children), expected)
    assert {message["jobType"] for message in read_published_messages(workspace)} == {
        "customerScoring"
    }
    assert_same_rows(
        (entry for m in read_published_messages(workspace) for entry in m["scoreMap"]),
        expected,
    )


def test_scoring_messages_respect_max_entries_without_duplicates(
    spark, tables, workspace
):
    for _ in range(2):
        sent = plans.scoring_messages(spark, tables, workspace.folder, max_entries=2)
    assert_same_rows(
        sent.select("_id", "score"), run_sql(tables, scoring_sql.CHANGED_SCORES)
    )
    sizes = Counter(row["message_key"] for row in rows_of(sent))
    assert max(sizes.values()) == 2 and len(read_published_messages(workspace)) == len(
        sizes
    )


def test_pack_messages_emits_final_partial_batch(spark):
    entries = spark.range(5, numPartitions=1).selectExpr(
        "string(id) AS _id", "string(id) AS data"
    )
    messages = pack_messages(
        entries, Envelope("action", "count", "numbers"), max_entries=2
    )
    assert {key: json.loads(value) for key, value in messages.collect()} == {
        "0": {"action": "count", "numbers": [0, 1]},
        "2": {"action": "count", "numbers": [2, 3]},
        "4": {"action": "count", "numbers": [4]},
    }


def test_forwarding_sends_each_message_once(spark, odd, tmp_path, workspace):
    outbox = Outbox(workspace)
    queue = str(tmp_path / "queue")
    for day in 1, 1, 2:
        plans.scoring_messages(spark, odd, workspace.folder, timestamp_at_day(day))
        outbox.forward("json", path=queue)
    assert_same_rows(spark.read.json(queue), outbox.table.read())


def test_only_enrichment_publishes_when_results_are_empty(spark, tmp_path, workspace):
    customers = [
        {"_id": "frozen", "profileScore": 0, "firstName": "Ann"},
        {"_id": "blank"},
    ]
    empty_tables = dict.fromkeys(
        ["conformities", "avatar_files", "companies", "site_pages"], []
    )
    folder = add_rows(tmp_path, customers=customers, **empty_tables)
    jobs = (
        plans.customer_scoring_job,
        plans.duplicate_customers_job,
        plans.company_enrichment_job,
    )
    for job in jobs:
        assert job(spark, folder, workspace.folder).isEmpty()
    plans.company_enrichment_job(spark, folder, workspace.folder)
    assert read_stored_results(workspace) == []
    assert read_published_messages(workspace) == [
        {"action": "fillCompanyInfo", "results": []}
    ]


def test_append_recovers_from_crashes_without_duplicates(spark, odd, workspace):
    folder = workspace.folder
    added = rows_of(
        run_with_crashes(lambda: plans.result_store_append(spark, odd, folder), folder)
    )
    scores = run_sql(odd, scoring_sql.CHANGED_SCORES)
    [parent] = (row for row in added if row["parent_id"] is None)
    children = [row for row in added if row["parent_id"] == parent["_id"]]

    assert (parent["result_count"], parent["score"]) == (len(scores), None)
    assert {row["created_at"] for row in added} == {TRIAL_TIME + timedelta(hours=6)}
    assert_same_rows(
        ({"_id": c["customer_id"], "score": c["score"]} for c in children), scores
    )
    new_ids = {row["_id"] for row in added}
    assert len(new_ids) == len(added) == len(scores) + 1
    existing_rows = (
        row for row in read_stored_results(workspace) if row["_id"] not in new_ids
    )
    assert_same_rows(existing_rows, read_rows(odd, "job_results"))


def test_scheduled_run_recovers_from_a_crash_in_every_write(
    spark, odd, tmp_path, workspace
):
    baseline = Workspace(spark, str(tmp_path / "calm"))
    folder = workspace.folder
    report = rows_of(plans.scheduled_run(spark, odd, baseline.folder))
    resumed = run_with_crashes(lambda: plans.scheduled_run(spark, odd, folder), folder)
    assert_same_rows(resumed, report)
    assert_same_rows(read_stored_results(workspace), read_stored_results(baseline))
    assert_same_rows(
        read_published_messages(workspace), read_published_messages(baseline)
    )

    def get_suggestion_counts(sql: str) -> tuple:
        actions = Counter(row["action"] for row in run_sql(odd, sql))
        return actions.total(), actions["inserted"], actions["reset"]

    def get_append_counts(results: list) -> tuple:
        return len(results), len(results) + 1, 0

    assert {(r["job"], r["run_at"].hour): tuple(r.values())[2:] for r in report} == {
        ("feature_suggestion_job", 0): get_suggestion_counts(
            hygiene_sql.FEATURE_SUGGESTIONS
        ),
        ("emptiness_suggestion_job", 2): get_suggestion_counts(
            hygiene_sql.EMPTINESS_SUGGESTIONS
        ),
        ("company_enrichment_job", 4): get_append_counts(
            plain.compute_successful_enrichments(odd)
        ),
        ("customer_scoring_job", 6): get_append_counts(
            run_sql(odd, scoring_sql.CHANGED_SCORES)
        ),
        ("duplicate_customers_job", 8): get_append_counts(
            plain.find_duplicate_groups(odd)
        ),
    }
    rows_added = sum(row["rows_added"] for row in report)
    assert (
        len(read_stored_results(baseline))
        == len(read_rows(odd, "job_results")) + rows_added
    )


def test_next_day_run_only_resets_daily_suggestions(spark, tmp_path, workspace):
    folder = add_rows(tmp_path, channels=[{"_id": "h"}], brands=[], integrations=[])
    first, second = (
        plans.scheduled_run(
            spark, folder, workspace.folder, date(2026, 3, day)
        ).collect()
        for day in (2, 3)
    )
    assert [row[2:] for row in first] == [(11, 11, 0), (3, 3, 0)]
    assert [row[2:] for row in second] == [(11, 0, 11), (3, 0, 3)]
    assert Counter(row["created_at"].day for row in read_stored_results(workspace)) == {
        2: 14
    }


@pytest.mark.parametrize(
    "job",
    [
        plans.feature_suggestion_job,
        plans.emptiness_suggestion_job,
        plans.suggestion_refresh,
    ],
)
def test_suggestion_jobs_are_idempotent_and_preserve_other_rows(
    spark, odd, workspace, job
):
    result = rows_of(job(spark, odd, workspace.folder))
    stored_rows = read_stored_results(workspace)
    assert_same_rows(job(spark, odd, workspace.folder), result)
    assert_same_rows(read_stored_results(workspace), stored_rows)
    before = read_rows(odd, "job_results")
    changed = [row for row in stored_rows if row not in before]
    assert {(row["type"], row["is_notified"]) for row in changed} == {
        ("suggestion", False)
    }
    assert {row["_id"] for row in before} <= {row["_id"] for row in stored_rows}


def test_large_suggestion_is_stored_untruncated_and_matched_on_rerun(
    spark, tmp_path, workspace
):
    count = (8 << 20) // 100
    channels = spark.range(count).selectExpr("rpad(concat(id, '-'), 100, 'x') AS _id")
    channels.write.parquet(str(tmp_path / "channels.parquet"))
    folder = add_rows(tmp_path, brands=[], integrations=[])
    for day, action in (1, "inserted"), (2, "reset"):
        result = plans.emptiness_suggestion_job(
            spark, folder, workspace.folder, timestamp_at_day(day)
        )
        id_counts = result.filter("found_ids = stored_ids").selectExpr(
            "action", "size(stored_ids)"
        )
        assert sorted(id_counts.collect()) == [
            (action, 0),
            (action, count),
            (action, count),
        ]


@pytest.mark.parametrize("job", [plans.mark_notified, plans.job_detail])
def test_only_requested_rows_are_marked_notified(spark, odd, workspace, job):
    run_with_crashes(lambda: job(spark, odd, workspace.folder), workspace.folder)
    flags = {
        row["_id"]: row["is_notified"]
        for row in run_sql(odd, results_sql.MARKED_RESULTS)
    }
    expected = [
        row | {"is_notified": flags[row["_id"]]}
        for row in read_rows(odd, "job_results")
    ]
    assert_same_rows(read_stored_results(workspace), expected)
    assert plans.mark_notified(spark, odd, workspace.folder).filter("changed").isEmpty()


def test_new_run_is_unread_until_its_detail_is_requested(
    spark, odd, tmp_path, workspace
):
    inputs = {name: read_rows(odd, name) for name in ("customers", "conformities")}
    folders = add_rows(tmp_path, **inputs), workspace.folder

    def log_request(route: str, **args: str) -> None:
        request = {
            "request_id": len(route),
            "requested_at": timestamp_at_day(2),
            "route": route,
            "args": args,
        }
        add_rows(tmp_path, api_requests=[request])

    def count_unread() -> int:
        return dict(plans.job_type_summary(spark, *folders).collect())[
            "customerScoring"
        ]

    score_count = plans.customer_scoring_job(
        spark, *folders, timestamp_at_day(1)
    ).count()
    assert count_unread() == 1
    log_request("/get-jobs", type="customerScoring", isNotified="false")
    [listed] = plans.job_list(spark, *folders).collect()
    log_request("/get-job-detail", _id=listed["_id"])
    [detail] = plans.job_detail(spark, *folders).collect()
    assert len(detail.subs) == score_count
    assert count_unread() == 0 and plans.job_list(spark, *folders).isEmpty()
    [audit_row] = plans.result_store_audit(spark, *folders).collect()
    assert audit_row.state == "complete"


def test_job_detail_respects_max_children(spark, cramped, odd):
    full_details = run_sql(odd, results_sql.JOB_DETAILS)
    expected = [row | {"subs": row["subs"][:3]} for row in full_details]
    assert_same_rows(plans.job_detail(spark, odd, max_children=3), expected)


def test_retention_recovers_from_crashes_without_data_loss_or_duplicates(
    spark, odd, workspace
):
    folder = workspace.folder
    locations = run_with_crashes(
        lambda: plans.result_store_retention(spark, odd, folder), folder
    )
    assert_same_rows(locations, run_sql(odd, results_sql.RETAINED_LOCATIONS))
    assert_same_rows(plans.result_store_retention(spark, odd, folder), locations)
    archived = rows_of(ResultStore(workspace).archive.read())
    assert_same_rows(
        read_stored_results(workspace) + archived, read_rows(odd, "job_results")
    )


def test_retention_skips_write_when_no_rows_are_expired(spark, odd, workspace):
    plans.result_store_retention(spark, odd, workspace.folder)
    files = set(Path(workspace.folder).rglob("*"))
    plans.result_store_retention(spark, odd, workspace.folder)
    assert set(Path(workspace.folder).rglob("*")) == files
    [first_version] = Path(workspace.path("job_results")).iterdir()
    plans.result_store_retention(spark, odd, workspace.folder, timestamp_at_day(999))
    assert ResultStore(workspace).table.superseded() == [str(first_version)]


@pytest.mark.parametrize("padding", [1 << 10, 9 << 20, 21 << 20])
def test_suggestion_parsing_is_independent_of_payload_size(spark, tmp_path, padding):
    # Synthetic suggestions; the last two are deliberately invalid.
    suffixes = {"good": '["b", "a"]}', "numbers": "[1, 2]}", "junk": "[]} x"}
    prefix = f'{{"note": "{"x" * padding}", "message": "m", "channelIds": '
    rows = [
        {"_id": _id, "type": "suggestion", "data": prefix + suffix}
        for _id, suffix in suffixes.items()
    ]
    store = read_collection(spark, add_rows(tmp_path, job_results=rows), "job_results")
    actual = suggestions(store).select("_id", "message", "channelIds").collect()
    assert actual == [
        ("good", "m", ["b", "a"]),
        ("numbers", "m", None),
        ("junk", None, None),
    ]


def test_restart_with_changed_input_publishes_saved_groups(
    spark, odd, tmp_path, workspace
):
    folder = add_rows(
        tmp_path, **{n: read_rows(odd, n) for n in ("customers", "avatar_files")}
    )
    with patch.object(Outbox, "publish", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        plans.duplicate_customers_job(spark, folder, workspace.folder)
    groups = plain.find_duplicate_groups(odd)
    new_customer = {
        "firstName": "New",
        "lastName": "",
        "avatar": groups[0][0]["avatar"],
        "status": "",
    }
    add_rows(folder, customers=[new_customer | {"_id": _id} for _id in ("n1", "n2")])

    members = plans.duplicate_customers_job(spark, folder, workspace.folder)
    [parent] = (
        row for row in read_stored_results(workspace) if row["parent_id"] is None
    )
    assert (
        json.loads(parent["data"])["count"]
        == len(read_stored_results(workspace)) - 1
        == len(groups)
    )
    assert len(read_published_messages(workspace)) == len(
        groups
    ) and members.count() == sum(map(len, groups))


def test_opened_result_is_excluded_from_next_inbox_listing(spark, tables, workspace):
    rows = sorted(
        read_rows(tables, "job_results"), key=lambda r: (r["created_at"], r["_id"])
    )
    criteria = ("customerScoring", None, False)
    first, *rest = (
        r for r in rows if (r["type"], r["parent_id"], r["is_notified"]) == criteria
    )
    child_payloads = [row["data"] for row in rows if row["parent_id"] == first["_id"]][
        :1000
    ]
    assert_same_rows(
        plans.result_inbox_read(spark, tables, workspace.folder, limit=3),
        (
            {
                "call_no": call_no,
                "position": position,
                "_id": row["_id"],
                "data": row["data"],
            }
            | {
                "isNotified": call_no == 2,
                "subs": child_payloads if call_no == 2 else None,
            }
            for call_no, response in enumerate(
                [[first, *rest[:2]], [first], rest[:3]], 1
            )
            for position, row in enumerate(response, 1)
        ),
    )
    first["is_notified"] = True
    assert_same_rows(read_stored_results(workspace), rows)
