"""Test collection readers, scratch directories and the CLI."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from clientloom import cli, plans, settings
from clientloom.sinks.outbox import Outbox, delivered_messages_table
from clientloom.sinks.result_store import ResultStore
from clientloom.sources.collections import read_collection
from clientloom.sources.schemas import SCHEMAS
from clientloom.sources.scratch import (
    RollingStagedTable,
    create_scratch_dir,
    scratch_scope,
)
from tests.support.rows import (
    add_rows,
    assert_same_rows,
    timestamp_at_day,
    read_rows,
    rows_of,
)


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_read_collection_is_consistent_across_formats(
    spark, odd, tmp_path, file_format
):
    customers = read_collection(spark, odd, "customers")
    customers.write.save(str(tmp_path / f"customers.{file_format}"), file_format)
    assert_same_rows(read_collection(spark, str(tmp_path), "customers"), customers)


def test_read_collection_applies_declared_schema(spark, tmp_path):
    (tmp_path / "brands.json").write_text(json.dumps({"_id": "b", "undeclared": 1}))
    assert rows_of(read_collection(spark, str(tmp_path), "brands")) == [
        {"_id": "b", "name": None}
    ]


def test_missing_ok_allows_missing_collection_but_not_missing_directory(
    spark, tmp_path
):
    brands = read_collection(spark, str(tmp_path), "brands", missing_ok=True)
    assert brands.isEmpty() and brands.schema == SCHEMAS["brands"]
    with pytest.raises(FileNotFoundError):
        read_collection(spark, str(tmp_path), "brands")
    with pytest.raises(FileNotFoundError):
        read_collection(spark, str(tmp_path / "typo"), "brands", missing_ok=True)


def test_collection_counts_supports_standalone_feature_collections(spark, tmp_path):
    (tmp_path / "deals.json").write_text('{"_id": "a", "amount": 5}\n{"_id": "b"}')
    counts = plans.collection_counts(spark, str(tmp_path))
    assert dict(counts.filter("documents > 0").collect()) == {"deals": 2}


def test_mongodb_read_passes_collection_and_schema(spark):
    with patch.object(DataFrameReader, "load") as load:
        read_collection(spark, "mongodb://db.test/crm", "brands")
    options = {"connection.uri": "mongodb://db.test/crm", "collection": "brands"}
    load.assert_called_once_with(format="mongodb", schema=SCHEMAS["brands"], **options)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_dirs(spark):
    outer = Path(create_scratch_dir(spark))
    with scratch_scope():
        inner = Path(create_scratch_dir(spark))
        assert inner.exists()
    assert outer.exists() and not inner.exists()
    assert outer.parent == Path(spark.conf.get(settings.CHECKPOINT_DIR))


def test_rolling_table_keeps_only_latest_version(spark):
    scratch_root = Path(spark.conf.get(settings.CHECKPOINT_DIR))
    table = RollingStagedTable()
    before = set(scratch_root.iterdir())
    with scratch_scope():
        first, _ = table.stage(lambda: spark.range(9), rows=F.count("*"))
        second, counts = table.stage(lambda: first.filter("id > 4"), rows=F.count("*"))
        assert (
            counts["rows"] == second.count() == 4
            and len(set(scratch_root.iterdir()) - before) == 1
        )
    assert set(scratch_root.iterdir()) == before


def test_cli_forwards_messages_once_across_reruns(spark, odd, tmp_path, workspace):
    plans.scoring_messages(spark, odd, workspace.folder)
    dir_args = ["--input-dir", odd, "--output-dir", workspace.folder]
    queue = f"{tmp_path}/queue"
    sink_args = ["--sink", "files", "--sink-options", json.dumps({"path": queue})]
    for _ in range(2):
        cli.main(["scheduled_run", *dir_args, "--day", "2026-01-02", *sink_args])
    delivered = (
        delivered_messages_table(spark, queue).read().toDF("topic", "key", "value")
    )
    assert not delivered.isEmpty()
    assert_same_rows(delivered, Outbox(workspace).table.read())


def test_cli_lists_and_opens_results_without_request_log(
    spark, odd, tmp_path, workspace
):
    folder = add_rows(tmp_path, job_results=read_rows(odd, "job_results"))
    output_paths = (f"{tmp_path}/answer{i}" for i in range(9))

    def run_cli(*args: str) -> list[str]:
        dir_args = ["--input-dir", folder, "--output-dir", workspace.folder]
        cli.main([*args, *dir_args, "--save-as", output_path := next(output_paths)])
        return [row["_id"] for row in spark.read.parquet(output_path).collect()]

    unread_args = "job_list", "--job-type", "retired", "--no-is-notified"
    before, [oldest] = run_cli(*unread_args, "--limit", "0"), run_cli(
        *unread_args, "--limit", "1"
    )
    assert run_cli("job_detail", "--result-id", "unknown") == []
    assert not Path(workspace.folder).exists()
    assert run_cli("job_detail", "--result-id", oldest) == [oldest]
    assert {oldest} == set(before) - set(run_cli(*unread_args))


def test_cli_runs_job(spark, odd, tmp_path, workspace):
    dir_args = ["--input-dir", odd, "--output-dir", workspace.folder]
    report_path = str(tmp_path / "report")
    options = ["--run-at", "2025-01-02T09:00+09", "--save-as", report_path]
    cli.main(["customer_scoring_job", *dir_args, *options])
    saved = rows_of(ResultStore(workspace).table.read())
    assert {row["created_at"] for row in saved} == {timestamp_at_day(1)}
    assert spark.read.parquet(report_path).count() == len(saved) - 1


def test_cli_requires_run_at(capsys):
    with pytest.raises(SystemExit):
        cli.main(["customer_scoring_job", "--input-dir", "in", "--output-dir", "out"])
    assert "--run-at" in capsys.readouterr().err


def test_cli_help_lists_all_jobs():
    assert all(name in cli.build_parser().format_help() for name in cli.JOBS)
