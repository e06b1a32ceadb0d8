"""Test customer deduplication, avatar decoding and merges against a plain Python reference."""

import hashlib
import json
import re
import tracemalloc

from clientloom import plans, streaming
from clientloom.functions.pixels import thumbnail
from clientloom.functions.png import open_pngs
from clientloom.plans.scoring_sql import SCORE_OUTCOMES
from clientloom.sinks.outbox import Outbox
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.workspace import Workspace
from clientloom.sources.schemas import SCHEMAS, STRING, schema
from tests.support import plain, png_files
from tests.support.rows import add_rows, assert_same_rows, read_rows, rows_of, run_sql


def get_expected_leaders(data_dir: str) -> dict[str, str]:
    return {
        c["_id"]: group[0]["_id"]
        for group in plain.find_duplicate_groups(data_dir)
        for c in group
    }


def test_job_returns_saves_and_publishes_duplicate_groups(spark, tables, tmp_path):
    groups = plain.find_duplicate_groups(tables)
    results = [
        {"name": " ".join(plain.name_of(g[0])), "avatar": g[0]["avatar"]}
        for g in groups
    ]
    assert groups
    assert_same_rows(
        plans.duplicate_customers_job(spark, tables, str(tmp_path)),
        (
            dict(
                result,
                customer_id=c["_id"],
                leader_id=group[0]["_id"],
                group_size=len(group),
            )
            for group, result in zip(groups, results)
            for c in group
        ),
    )
    workspace = Workspace(spark, str(tmp_path))
    stored = rows_of(
        ResultStore(workspace).table.read().filter("type = 'mergeCustomers'")
    )
    assert_same_rows(
        (json.loads(r["data"]) for r in stored), [{"count": len(groups)}, *results]
    )
    assert_same_rows(
        (
            json.loads(message["value"])
            for message in rows_of(Outbox(workspace).table.read())
        ),
        (
            {"action": "mergeCustomers", "customerIds": [c["_id"] for c in g]}
            for g in groups
        ),
    )


def test_merge_messages_list_group_members_in_order(spark, tables):
    groups = (
        [c["_id"] for c in group] for group in plain.find_duplicate_groups(tables)
    )
    assert_same_rows(
        plans.merge_messages(spark, tables),
        (
            {"leader_id": ids[0], "action": "mergeCustomers", "customerIds": ids}
            for ids in groups
        ),
    )


def test_streaming_duplicate_groups_match_reference(spark, tables):
    assert_same_rows(
        streaming.stream_duplicate_customers(spark, tables),
        (
            {"customer_id": _id, "leader_id": leader_id}
            for _id, leader_id in get_expected_leaders(tables).items()
        ),
    )


def test_avatar_decode_hashes_pixels(spark, tables):
    def build_expected_row(url: str) -> dict:
        image = plain.pictures(tables).get(url)
        values = [None] * 3
        if image is not None:
            values = [*image.shape[:2], hashlib.sha256(image.tobytes()).hexdigest()]
        columns = dict(zip(["height", "width", "pixel_sha256"], values))
        return {"url": url, "decoded": image is not None} | columns

    expected = [
        build_expected_row(file["url"]) for file in read_rows(tables, "avatar_files")
    ]
    assert_same_rows(plans.avatar_decode(spark, tables), expected)


def test_avatar_rejects_report_first_failure_reason(spark, tables):
    reasons = {
        file["url"]: "undecodable" if file["content"] else "no_content"
        for file in read_rows(tables, "avatar_files")
    } | {"": "empty_url"}
    assert_same_rows(
        plans.avatar_rejects(spark, tables),
        (
            {
                "_id": c["_id"],
                "avatar": c["avatar"],
                "reason": reasons.get(c["avatar"], "no_file"),
            }
            for c in plain.find_merge_candidates(tables)
            if c["picture"] is None
        ),
    )


def test_shared_pictures_reports_images_used_under_multiple_names(spark, tables):
    candidates = plain.find_candidates_with_images(tables)
    customers_by_image = plain.group_by(
        candidates, lambda customer: plain.get_image_key(customer["picture"])
    )
    image_stats = [
        {
            "url": min(c["avatar"] for c in group),
            "urls": len({c["avatar"] for c in group}),
            "names": len(set(map(plain.name_of, group))),
            "customers": len(group),
        }
        for group in customers_by_image.values()
    ]
    assert_same_rows(
        plans.shared_pictures(spark, tables),
        (row for row in image_stats if row["names"] > 1),
    )


def test_merge_fills_missing_leader_fields_and_soft_deletes_duplicates(
    spark, tables, tmp_path
):
    customers = {
        customer["_id"]: customer for customer in read_rows(tables, "customers")
    }
    expected = []
    for group in plain.find_duplicate_groups(tables):
        merged_fields = {
            field: next((c[field] for c in group if c[field]), None)
            for field in ("primaryEmail", "primaryPhone")
        }
        entries = (
            item
            for c in group[::-1]
            for item in (c["visitorContactInfo"] or {}).items()
        )
        merged_fields["visitorContactInfo"] = {
            key: value for key, value in entries if value is not None
        }
        leader_id, *duplicate_ids = (c["_id"] for c in group)
        expected.append(
            {"_id": leader_id, "merged_count": len(duplicate_ids)} | merged_fields
        )
        customers[leader_id] |= merged_fields
        for duplicate_id in duplicate_ids:
            customers[duplicate_id]["status"] = "Deleted"

    assert_same_rows(
        plans.merged_customer_records(spark, tables, str(tmp_path)), expected
    )
    workspace = Workspace(spark, str(tmp_path))
    assert_same_rows(
        workspace.table("customers", SCHEMAS["customers"]).read(), customers.values()
    )
    mapping_df = workspace.table(
        "customer_merges", schema(customer_id=STRING, leader_id=STRING)
    ).read()
    assert dict(mapping_df.collect()) == {
        _id: target_id
        for _id, target_id in get_expected_leaders(tables).items()
        if _id != target_id
    }


def test_relink_remaps_both_endpoints(spark, tables, tmp_path):
    leader_by_id = get_expected_leaders(tables)
    original_links = read_rows(tables, "conformities")
    expected_links = [dict(link) for link in original_links]
    for link in expected_links:
        for type_col, id_col in ("mainType", "mainTypeId"), ("relType", "relTypeId"):
            if link[type_col] == "customer":
                link[id_col] = leader_by_id.get(link[id_col], link[id_col])
    changed_links = [
        new for old, new in zip(original_links, expected_links) if old != new
    ]

    assert_same_rows(
        plans.merge_relink(spark, tables, str(tmp_path)),
        (
            {key: value for key, value in link.items() if key != "createdAt"}
            for link in changed_links
        ),
    )
    output_table = Workspace(spark, str(tmp_path)).table(
        "conformities", SCHEMAS["conformities"]
    )
    assert_same_rows(output_table.read(), expected_links)


def test_merged_score_counts_each_field_once_and_sums_links(spark, tables):
    scores_by_id = {row["_id"]: row for row in run_sql(tables, SCORE_OUTCOMES)}
    field_weights = dict(
        visitorContactInfo=1, firstName=5, lastName=5, primaryEmail=5, primaryPhone=5
    )
    link_weights = dict(totalDeals=50, totalTickets=30, totalTasks=20)
    expected = []
    for group in plain.find_duplicate_groups(tables):
        scores = [scores_by_id[customer["_id"]] for customer in group]
        profile_score = sum(
            points
            for field, points in field_weights.items()
            if any(c[field] for c in group)
        )
        link_score = sum(
            points * row[count_col]
            for row in scores
            for count_col, points in link_weights.items()
        )
        expected.append(
            {
                "leader_id": group[0]["_id"],
                "members": len(group),
                "merged_score": profile_score + link_score,
                "leader_score": scores[0]["score"],
                "best_member_score": max(s["score"] for s in scores),
            }
        )
    assert_same_rows(plans.rescoring_after_merge(spark, tables), expected)


def test_merge_conflicts_report_differing_contact_details(spark, tables):
    expected = []
    for group in plain.find_duplicate_groups(tables):
        emails = {
            (customer["primaryEmail"] or "").strip(" ").lower() for customer in group
        }
        phones = {
            re.sub("[^0-9]", "", customer["primaryPhone"] or "") for customer in group
        }
        counts = {
            "emails": sum("@" in email for email in emails),
            "phones": sum(len(digits) >= 7 for digits in phones),
        }
        if max(counts.values()) > 1:
            leader = {
                "leader_id": group[0]["_id"],
                "name": " ".join(plain.name_of(group[0])),
            }
            expected.append(leader | counts | {"group_size": len(group)})
    assert expected
    assert_same_rows(plans.merge_conflicts(spark, tables), expected)


def test_large_image_is_decoded_in_bounded_memory(spark, tmp_path):
    side = 8200
    content = png_files.encode_greyscale_png((b"\0" + b"\7" * side) * side, side, side)
    tracemalloc.start()
    [thumbnail_pixels] = map(thumbnail, open_pngs([content]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (thumbnail_pixels == 7).all() and peak_bytes < 3 * side * side / 2

    base_customer = {
        "firstName": "A",
        "lastName": "B",
        "avatar": "u",
        "status": "Active",
    }
    files = [{"url": "u", "content": content}]
    customers = [base_customer | {"_id": _id} for _id in "ab"]
    data_dir = add_rows(tmp_path, customers=customers, avatar_files=files)
    members = plans.duplicate_customers_job(spark, data_dir).collect()
    assert [member.leader_id for member in members] == ["a", "a"]
