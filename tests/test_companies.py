"""Test company enrichment and page metadata against the standard library's HTML and URL parsers."""

import json
import re
from itertools import groupby
from urllib.parse import urljoin

from clientloom import plans, streaming
from clientloom.sinks.outbox import Outbox
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.workspace import Workspace
from tests.support import plain
from tests.support.rows import assert_same_rows, read_rows, rows_of


def metadata(page: dict) -> dict:
    defaults = dict.fromkeys(["icon_href", "og_description", "og_title"])
    return defaults | plain.parse_page_tags(page["html"])


def get_update_fields(result: dict) -> dict:
    return {
        key: result[key] for key in ("avatar", "description") if result[key] is not None
    }


def test_job_returns_saves_and_publishes_enrichments(spark, tables, tmp_path):
    expected = plain.compute_successful_enrichments(tables)
    assert expected
    assert_same_rows(
        plans.company_enrichment_job(spark, tables, str(tmp_path)), expected
    )

    workspace = Workspace(spark, str(tmp_path))
    entries = [
        dict(_id=r["_id"], website=r["website"], modifier=get_update_fields(r))
        for r in expected
    ]
    stored = rows_of(
        ResultStore(workspace).table.read().filter("type = 'fillCompanyInfo'")
    )
    assert_same_rows(
        (json.loads(r["data"]) for r in stored), [{"count": len(entries)}, *entries]
    )
    messages = [json.loads(m["value"]) for m in rows_of(Outbox(workspace).table.read())]
    assert {message["action"] for message in messages} == {"fillCompanyInfo"}
    assert_same_rows(
        (entry for message in messages for entry in message["results"]), entries
    )


def test_streaming_enrichments_match_reference(spark, tables):
    assert_same_rows(
        streaming.stream_company_enrichment(spark, tables),
        plain.compute_successful_enrichments(tables),
    )


def test_messages_preserve_all_enrichments(spark, tables):
    assert_same_rows(
        plans.company_messages(spark, tables, max_entries=2).drop("message_key"),
        (
            result
            | {
                "action": "fillCompanyInfo",
                "modifier_keys": sorted(get_update_fields(result)),
            }
            for result in plain.compute_successful_enrichments(tables)
        ),
    )


def test_company_rejects_report_first_failure_reason(spark, tables):
    expected = [
        attempt
        for attempt in plain.compute_enrichment_attempts(tables)
        if "reason" in attempt
    ]
    assert_same_rows(plans.company_rejects(spark, tables), expected)


def test_writeback_updates_only_enriched_companies(spark, tables):
    updates_by_id = {
        r["_id"]: get_update_fields(r) | {"enriched": True}
        for r in plain.compute_successful_enrichments(tables)
    }
    defaults = {"description": None, "enriched": False}
    assert_same_rows(
        plans.company_writeback(spark, tables),
        (
            c | defaults | updates_by_id.get(c["_id"], {})
            for c in read_rows(tables, "companies")
        ),
    )


def test_lenient_enrichment_resolves_icon_urls(spark, tables):
    latest_metadata = {
        page["url"]: metadata(page)
        for page in plain.read_distinct_fetches(tables, successful=True)
    }
    expected = []
    for _id, raw_url in plain.read_candidate_websites(tables).items():
        scheme, rest = re.fullmatch(
            r"(?is)(https?://)?(.*)", raw_url.strip(" ")
        ).groups()
        website = (scheme or "http://").lower() + rest
        if (scheme or rest) and any(
            (page := latest_metadata.get(website, {})).values()
        ):
            avatar = urljoin(website, page["icon_href"]) if page["icon_href"] else None
            description = page["og_description"] or page["og_title"] or None
            expected.append(
                {
                    "_id": _id,
                    "website": website,
                    "avatar": avatar,
                    "description": description,
                }
            )
    assert_same_rows(plans.company_enrichment_resolved(spark, tables), expected)


def test_page_metadata_matches_html_parser(spark, tables):
    expected = [
        {"fetch_id": page["fetch_id"]} | metadata(page)
        for page in plain.read_distinct_fetches(tables)
    ]
    assert_same_rows(plans.page_metadata(spark, tables), expected)


def test_history_has_one_row_per_metadata_version(spark, tables):
    expected = []
    pages_by_url = plain.group_by(
        plain.read_distinct_fetches(tables, successful=True), lambda page: page["url"]
    )
    for url, pages in pages_by_url.items():
        versions = [list(fetches) for _, fetches in groupby(pages, metadata)]
        start_times = [fetches[0]["fetched_at"] for fetches in versions] + [None]
        for n, fetches in enumerate(versions):
            validity = {
                "valid_from": start_times[n],
                "valid_to": start_times[n + 1],
                "fetches": len(fetches),
            }
            expected.append(
                {"url": url, "version": n + 1} | metadata(fetches[0]) | validity
            )
    assert_same_rows(plans.page_metadata_history(spark, tables), expected)
