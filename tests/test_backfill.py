"""Check that a backfill computes shared inputs once and keeps each run point-in-time correct."""

import json
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from clientloom import plans
from clientloom.operators import feed, pages, pictures
from clientloom.settings import changed_settings
from clientloom.sources.collections import read_collections
from clientloom.sources.schemas import DOCUMENT_FIELDS, SCHEMAS
from clientloom.sources.scratch import (
    scratch_scope,
    get_or_compute,
    get_checkpoint_dir,
    sharing_scope,
    stage,
)
from tests.support.png_files import encode_greyscale_png
from tests.support.rows import add_rows, assert_same_rows, timestamp_at_day, rows_of


def make_change_feed(*changes: tuple) -> list[dict]:
    """Build numbered feed rows from (days into 2026, collection, operation, document) tuples."""
    return [
        {
            "change_id": change_id,
            "changed_at": None if days is None else timestamp_at_day(365 + days),
            "collection_name": collection,
            "op": op,
            "doc": json.dumps(document),
        }
        for change_id, (days, collection, op, document) in enumerate(changes)
    ]


@pytest.mark.parametrize(
    "ids", [["kept", "kept", "twice", "twice", "back", "odd", "", None], []]
)
def test_version_history_snapshots_match_feed_replay(spark, cramped, tmp_path, ids):
    def make_brand_change(
        days: float | None, op: str | None, _id: str | None, name: object = None
    ) -> tuple:
        return days, "brands", op, {"_id": _id, "name": name}

    changes = make_change_feed(
        make_brand_change(-1, "insert", "early", "before all moments"),
        make_brand_change(1.5, "update", "early", "and changed again"),
        make_brand_change(0, "delete", "back"),
        make_brand_change(1, "insert", "back", "just in time"),
        make_brand_change(2, "delete", "back"),
        make_brand_change(2.5, "insert", "back"),
        make_brand_change(1.5, "update", "twice", "loses the tie"),
        make_brand_change(1.5, "update", "twice", "wins the tie"),
        make_brand_change(1.2, "update", "twice", "arrives late"),
        make_brand_change(0.5, None, "odd"),
        make_brand_change(2.5, "update", "", "empty id"),
        make_brand_change(0.5, "delete", "unknown"),
        make_brand_change(0.5, "update", None, "no id"),
        make_brand_change(0.5, "update", "kept", 7),
        make_brand_change(None, "delete", "kept"),
        make_brand_change(3.5, "delete", "kept"),
        (0.5, "channels", "delete", {"_id": "kept"}),
        (0.5, None, "delete", {"_id": "kept"}),
        *(make_brand_change(n / 100, "update", "busy", str(n)) for n in range(300)),
    )
    brands = [{"_id": _id, "name": f"brand {n}"} for n, _id in enumerate(ids)]
    data_dir = add_rows(tmp_path, brands=brands, document_feed=changes * 2)
    brands_df, feed_df = read_collections(spark, data_dir, "brands", "document_feed")
    changes_df = stage(feed.parse_changes(feed_df, DOCUMENT_FIELDS))
    snapshot_times = [timestamp_at_day(365 + days) for days in range(4)]
    versions_df = stage(
        feed.build_version_history(changes_df, snapshot_times, "brands", brands_df)
    )
    for snapshot_time in snapshot_times:
        replayed_df = feed.as_of(changes_df, snapshot_time, "brands", brands_df)
        assert_same_rows(feed.snapshot_as_of(versions_df, snapshot_time), replayed_df)
    assert versions_df.filter("_id = 'busy'").count() == len(snapshot_times)


def test_backfill_replays_feed_and_reads_pages_and_avatars_once(
    spark, tmp_path, workspace
):
    # The customers, company and web page are synthetic test data.
    customer = {
        "firstName": "A",
        "lastName": "B",
        "avatar": "a.png",
        "status": "Active",
    }
    deal_link = {"mainType": "customer", "mainTypeId": "a", "relType": "deal"}
    site = "https://example.org"
    html = '<meta property="og:description" content="About">'
    tables = dict.fromkeys(SCHEMAS, []) | {
        "customers": [customer | {"_id": "a"}],
        "conformities": [
            deal_link | {"_id": "lost"},
            deal_link | {"_id": "won", "relType": "company"},
        ],
        "companies": [{"_id": "first", "links": {"website": site}}],
        "site_pages": [
            {
                "fetch_id": 1,
                "url": site,
                "fetched_at": timestamp_at_day(0),
                "html": html,
            }
        ],
        "avatar_files": [
            {"url": "a.png", "content": encode_greyscale_png(b"\0\7", 1, 1)},
            {"url": "b.png"},
        ],
        "document_feed": make_change_feed(
            (1, "customers", "insert", customer | {"_id": "b"}),
            (
                1,
                "conformities",
                "update",
                deal_link | {"_id": "lost", "mainType": "company"},
            ),
            (
                2,
                "conformities",
                "update",
                deal_link | {"_id": "won", "relType": "task"},
            ),
            (2, "companies", "insert", {"_id": "second", "links": {"website": site}}),
            (1, "brands", "insert", {"_id": "idle"}),
            (2.5, "integrations", "insert", {"_id": "chat", "brandId": "idle"}),
        ),
    }
    data_dir = add_rows(tmp_path, **tables)
    date_range = (date(2026, 1, 1), date(2026, 1, 4))
    with (
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(feed, "as_of", wraps=feed.as_of) as replay_spy,
        patch.object(
            pages, "latest_fetches", wraps=pages.latest_fetches
        ) as fetches_spy,
        patch.object(pictures, "decoded", wraps=pictures.decoded) as decode_spy,
    ):
        report_df = plans.schedule_backfill_job(
            spark, data_dir, workspace.folder, *date_range
        )
    rows = rows_of(report_df.orderBy("run_at"))

    def get_run_metrics(job: str, column: str) -> list[int]:
        return [row[column] for row in rows if row["job"] == job]

    assert get_run_metrics("feature_suggestion_job", "results") == [12, 11, 11, 10]
    assert get_run_metrics("emptiness_suggestion_job", "total") == [0, 1, 1, 0]
    assert get_run_metrics("company_enrichment_job", "results") == [1, 2]
    assert get_run_metrics("customer_scoring_job", "total") == [60, 40]
    assert get_run_metrics("duplicate_customers_job", "total") == [0, 2]
    assert Counter(call.args[2] for call in replay_spy.call_args_list) == Counter(
        [*DOCUMENT_FIELDS]
    )
    assert fetches_spy.call_count == decode_spy.call_count == 1


def test_shared_dataframe_is_reused_until_sharing_scope_exits(spark):
    def filter_ids_above(df, threshold: int):
        return df.filter(df["id"] > threshold)

    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    with sharing_scope():
        with scratch_scope():
            shared_df = get_or_compute(filter_ids_above, spark.range(5), 1)
        assert (
            get_or_compute(filter_ids_above, spark.range(5), 1) is shared_df
            and shared_df.count() == 3
        )
        assert get_or_compute(filter_ids_above, spark.range(5), 2).count() == 2
        assert get_or_compute(filter_ids_above, spark.range(9), 1).count() == 7
    assert get_or_compute(filter_ids_above, spark.range(5), 1).count() == 3
    assert set(checkpoint_dir.iterdir()) == initial_paths
