"""Test the physical plan properties that keep jobs efficient on large tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from clientloom import plans
from clientloom.graph import influence
from clientloom.operators.pictures import decoded
from clientloom.operators.scoring import changed_scores
from clientloom.operators.skew import skew_aware_join
from clientloom.plans.scoring import read_scoring_inputs
from clientloom.sinks.tables import Table
from clientloom.sources.schemas import SCHEMAS
from clientloom.sources.scratch import stage


@pytest.fixture
def steps(capsys):
    """Return a helper that extracts the details of plan nodes whose name matches a pattern."""

    def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
        df.explain("formatted")
        details = capsys.readouterr().out.split("\n\n")
        return [
            node for node in details if re.match(rf"\s*\(\d+\) \w*(?:{pattern})", node)
        ]

    return find_plan_nodes


def test_scoring_avoids_python_udfs_pushes_down_filters_and_prunes_columns(
    spark, sample, steps
):
    scores = changed_scores(*read_scoring_inputs(spark, sample))
    customers_scan, links_scan = steps(scores, "Scan parquet")
    assert not steps(scores, "Python|Arrow|Pandas")
    assert "EqualTo(mainType,customer)" in links_scan and "In(relType" in links_scan
    assert "relTypeId" not in links_scan and "avatar" not in customers_scan


def test_links_are_counted_and_profiles_reduced_before_the_shuffle(
    spark, cramped, sample, steps
):
    shuffles = steps(plans.score_outcomes(spark, sample), "Exchange")
    assert len(shuffles) == 2
    assert not any(re.search("relType|firstName", shuffle) for shuffle in shuffles)


def test_empty_brands_query_uses_anti_join(spark, sample, steps):
    [join] = steps(plans.empty_channels_and_brands(spark, sample), "Join")
    assert "LeftAnti" in join


def test_page_html_is_neither_shuffled_nor_sent_to_python(spark, sample, steps):
    for result in plans.company_rejects(spark, sample), plans.page_metadata(
        spark, sample
    ):
        assert len(steps(result, "EvalPython")) == 1
        assert not any("html#" in node for node in steps(result, "Exchange|EvalPython"))


def test_files_of_unknown_size_are_decoded_without_shuffle(spark, steps):
    files = spark.createDataFrame([("url", b"")], SCHEMAS["avatar_files"])
    assert steps(decoded(files), "MapInArrow") and not steps(decoded(files), "Exchange")


def test_json_is_parsed_once(spark, sample, steps):
    plan = "".join(steps(plans.unapplied_scores(spark, sample), ""))
    assert plan.count("parseJson") == 1


def test_lookup_is_broadcast_only_below_size_threshold(spark, sample, steps, request):
    assert steps(plans.dangling_links(spark, sample), "BroadcastExchange")
    request.getfixturevalue("cramped")
    salted_df = plans.dangling_links(spark, sample)
    assert not steps(salted_df, "BroadcastExchange")
    assert all("_salt" in shuffle for shuffle in steps(salted_df, "Exchange"))


def test_large_lookup_with_small_source_files_is_not_broadcast(spark, steps):
    df = spark.range(1000).selectExpr("id", "id % 7 AS key")
    compressible = stage(spark.range(20_000_000).selectExpr("id DIV 10000000 AS key"))
    base_df = stage(spark.range(2000))
    exploded = base_df.selectExpr("explode(sequence(id, id + 9999)) AS key")
    wide = base_df.selectExpr("id AS key", "repeat('x', 10000) AS text")
    for lookup in compressible, exploded, wide:
        assert not steps(
            skew_aware_join(df, lookup, ["key"], "id"), "BroadcastExchange"
        )


def test_persisted_store_reads_use_partition_pruning(spark, odd, workspace, steps):
    folders = odd, workspace.folder
    plans.feature_suggestion_job(spark, *folders)
    with patch.object(
        Table, "upsert", autospec=True, side_effect=Table.upsert
    ) as upsert:
        plans.emptiness_suggestion_job(spark, *folders)
    reads = [
        (plans.job_type_summary(spark, *folders), "= top"),
        (plans.job_list(spark, *folders), "= top"),
        (plans.job_list(spark, *folders, "mergeCustomers"), "= top.*= mergeCustomers"),
        (upsert.call_args.args[1], "= suggestion"),
    ]
    for df, predicate in reads:
        scans = [scan for scan in steps(df, "Scan parquet") if "/job_results/" in scan]
        assert scans and all(
            re.search(f"PartitionFilters: .*{predicate}", scan) for scan in scans
        )


def test_job_detail_pushes_down_id_filter(spark, odd, steps):
    scans = steps(plans.job_detail(spark, odd, result_id="j0"), "Scan parquet")
    assert scans and all(
        re.search(r"EqualTo\((parent)?_id,j0\)", scan) for scan in scans
    )


def test_page_rank_iterations_reuse_edge_shuffle(spark, cramped, odd):
    with patch.object(influence, "stage", side_effect=stage) as stage_spy:
        plans.link_influence(spark, odd)
    ranks_df = stage_spy.call_args.args[0]
    ranks_df.collect()
    plan = ranks_df._jdf.queryExecution().executedPlan().toString()
    final_plan, _, _ = plan.partition("Initial Plan")
    # One scan computes degrees. The ten iterations need two more because their projections differ.
    assert final_plan.count("FileScan") == 3 and final_plan.count("ReusedExchange") >= 8
