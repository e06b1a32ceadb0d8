"""Tests for the tables that jobs write as side outputs, including crash recovery and idempotency."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clientloom import plans
from clientloom.operators.links import find_duplicate_links
from clientloom.operators.scoring import TOTALS
from clientloom.plans import feed_sql
from clientloom.sinks import tables
from clientloom.sources.collections import dataframe_from_columns, read_collection
from clientloom.sources.schemas import DOCUMENT_FIELDS, LONG, SCHEMAS, STRING, schema
from tests.support.rows import (
    add_rows,
    assert_same_rows,
    timestamp_at_day,
    read_rows,
    rows_of,
    run_sql,
)
from tests.support.stops import run_with_crashes

KEY_VALUE_SCHEMA = schema(key=STRING, value=LONG)


def create_key_value_df(spark, **values: int):
    return dataframe_from_columns(spark, key=values, value=values.values())


def test_table_merges_appends_upserts_and_deletes(spark, workspace, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_SNAPSHOT", 2)
    table = workspace.table_starting_as(
        "pairs", create_key_value_df(spark, a=1), ["key"]
    )
    table.append(create_key_value_df(spark, b=2, c=3))
    table.upsert(create_key_value_df(spark, a=0, b=4, d=5), remove=F.col("value") == 0)
    previous_df = table.read()
    table.upsert(create_key_value_df(spark, a=6, d=0), remove=F.col("value") == 0)
    assert dict(table.read().collect()) == {"a": 6, "b": 4, "c": 3}
    table.upsert(create_key_value_df(spark, c=7))
    assert dict(
        workspace.table("pairs", KEY_VALUE_SCHEMA, ["key"]).read().collect()
    ) == dict(a=6, b=4, c=7)
    assert dict(previous_df.collect()) == {"b": 4, "c": 3, "d": 5}


def test_labelled_write_is_idempotent(spark, workspace):
    table = workspace.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.append(create_key_value_df(spark, a=1), "first")
    assert dict(table.append(create_key_value_df(spark, a=2), "first").collect()) == {
        "a": 1
    }
    assert table.read().count() == 1


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("pairs", KEY_VALUE_SCHEMA)
    table.replace(create_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="stopped"):
        failing_col = F.raise_error("stopped").cast(LONG)
        table.replace(
            create_key_value_df(spark, a=2)
            .repartition(2)
            .withColumn("value", failing_col)
        )
    assert dict(table.read().collect()) == {"a": 1}


def test_scoring_after_writeback_finds_no_changes(spark, odd, tmp_path, workspace):
    plans.score_writeback(spark, odd, workspace.folder)
    [snapshot] = Path(workspace.path("customers")).iterdir()
    shutil.copytree(snapshot, tmp_path / "customers.parquet")
    updated_dir = add_rows(tmp_path, conformities=read_rows(odd, "conformities"))
    assert plans.customer_scoring_job(spark, updated_dir).isEmpty()
    before_df, after_df = (
        read_collection(spark, input_dir, "customers")
        for input_dir in (odd, updated_dir)
    )
    assert_same_rows(after_df.drop("profileScore"), before_df.drop("profileScore"))


def test_link_dedup_removes_duplicates(spark, odd, workspace):
    removed_ids = {
        row["_id"] for row in plans.link_dedup(spark, odd, workspace.folder).collect()
    }
    deduplicated_df = workspace.table("conformities", SCHEMAS["conformities"]).read()
    expected_links = (
        link
        for link in read_rows(odd, "conformities")
        if link["_id"] not in removed_ids
    )
    assert_same_rows(deduplicated_df, expected_links)
    assert find_duplicate_links(deduplicated_df).isEmpty()


def test_load_writes_each_change_to_one_table_exactly_once(spark, odd, workspace):
    workspace_dir = workspace.folder
    run_with_crashes(
        lambda: plans.collections_load(spark, odd, workspace_dir), workspace_dir
    )
    rerun_df = plans.collections_load(spark, odd, workspace_dir)
    outcomes = dict(rerun_df.select("change_id", "outcome").collect())
    changes = {
        change["change_id"]: change for change in read_rows(odd, "document_feed")
    }

    quarantine_df = workspace.table(
        "quarantine", schema(change_id=LONG, doc=STRING, reason=STRING)
    ).read()
    rejected = [
        (change_id, changes[change_id]["doc"], reason)
        for change_id, reason in outcomes.items()
        if reason != "loaded"
    ]
    assert sorted(map(tuple, quarantine_df.collect())) == sorted(rejected)
    for name, fields in DOCUMENT_FIELDS.items():
        assert_same_rows(
            workspace.table(f"{name}_changes", schema(change_id=LONG, **fields)).read(),
            (
                {"change_id": change_id}
                | {field: json.loads(change["doc"]).get(field) for field in fields}
                for change_id, change in changes.items()
                if outcomes[change_id] == "loaded" and change["collection_name"] == name
            ),
        )


def test_customers_upsert_is_idempotent(spark, odd, workspace):
    first_run_rows = rows_of(plans.customers_upsert(spark, odd, workspace.folder))
    assert_same_rows(
        plans.customers_upsert(spark, odd, workspace.folder), first_run_rows
    )
    rejected_filter = "collection_name = 'customers' AND outcome <> 'loaded'"
    assert_same_rows(
        workspace.table("quarantine", schema(change_id=LONG)).read(),
        run_sql(
            odd,
            f"SELECT change_id FROM ({feed_sql.LOAD_OUTCOMES}) WHERE {rejected_filter}",
        ),
    )


def test_incremental_rescoring_matches_full_recompute(spark, odd, tmp_path, workspace):
    input_dir = add_rows(
        tmp_path,
        **{name: read_rows(odd, name) for name in ("customers", "conformities")},
    )
    changes = read_rows(odd, "document_feed")

    def rescore(day: int):
        return plans.incremental_rescoring(
            spark, input_dir, workspace.folder, timestamp_at_day(day)
        )

    def make_deal_reassignment(customer_id: str, day: int) -> dict:
        link = {
            "_id": "moving",
            "mainType": "customer",
            "mainTypeId": customer_id,
            "relType": "deal",
        }
        change = {
            "change_id": -day,
            "changed_at": timestamp_at_day(day),
            "op": "update",
        }
        return change | {"collection_name": "conformities", "doc": json.dumps(link)}

    add_rows(
        input_dir, document_feed=[*changes[::2], make_deal_reassignment("c100", 400)]
    )
    run_with_crashes(lambda: rescore(1), workspace.folder)
    add_rows(
        input_dir, document_feed=[*changes[1::2], make_deal_reassignment("c101", 402)]
    )
    score_deltas = {
        row["_id"]: row.new_score - row.old_score for row in rescore(2).collect()
    }
    assert (score_deltas["c100"], score_deltas["c101"]) == (-50, 50)
    add_rows(input_dir, document_feed=[*changes, make_deal_reassignment("c102", 401)])
    assert rescore(3).isEmpty()

    totals_schema = schema(mainTypeId=STRING, **dict.fromkeys(TOTALS, LONG))
    totals_df = workspace.table("link_totals", totals_schema, ["mainTypeId"]).read()
    current_links = run_sql(input_dir, feed_sql.current_state_query("conformities"))
    recomputed_df = plans.link_counts(
        spark, add_rows(tmp_path / "current", conformities=current_links)
    )
    has_links = " + ".join(TOTALS) + " <> 0"
    assert_same_rows(totals_df.filter(has_links), recomputed_df.filter(has_links))


def test_valid_documents_load_regardless_of_size_and_depth(spark, tmp_path):
    # Synthetic documents, each exceeding one of Spark's JSON parser limits.
    long_string = "x" * (21 << 20)
    nested_array = "[" * 1100 + "]" * 1100
    large_number = "1" * 1100
    fields = [
        f'"name": "{long_string}"',
        f'"x": {nested_array}',
        f'"x": {large_number}',
    ]
    change = {
        "changed_at": timestamp_at_day(1),
        "collection_name": "brands",
        "op": "insert",
    }
    feed = [
        change | {"change_id": i, "doc": f'{{"_id": "b", {field}}}'}
        for i, field in enumerate(fields)
    ]
    input_dir = add_rows(tmp_path, document_feed=feed)
    original_conf = spark.conf.getAll
    loaded_df = plans.collections_load(spark, input_dir).select(
        "outcome", "filled_fields"
    )
    assert sorted(loaded_df.collect()) == [("loaded", 1), ("loaded", 1), ("loaded", 2)]
    drift_df = plans.feed_schema_drift(spark, input_dir).filter("field <> '_id'")
    assert {row.json_type for row in drift_df.collect()} == {
        "string",
        "array",
        "number",
    }
    assert spark.conf.getAll == original_conf
