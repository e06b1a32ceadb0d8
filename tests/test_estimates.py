"""Check that sketch estimates are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

from clientloom import plans
from clientloom.operators import estimates
from clientloom.plans.scoring_sql import SCORE_OUTCOMES
from tests.support.rows import add_rows, read_rows, rows_of, run_sql

EXACT_REACH_SQL = """
    SELECT mainType, relType, period, count(*) AS links,
        count(DISTINCT mainTypeId) AS main_ids, count(DISTINCT relTypeId) AS rel_ids
    FROM conformities,
        unnest([strftime(make_timestamp(epoch_us(createdAt)), '%Y-%m'), 'all']) periods(period)
    WHERE mainType || relType || period IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


def test_link_reach_approximates_distinct_counts(spark, tables):
    reach_df = plans.approx_link_reach(spark, tables)
    estimated_rows = rows_of(reach_df.sort("mainType", "relType", "period"))
    for estimate, exact in zip(
        estimated_rows, run_sql(tables, EXACT_REACH_SQL), strict=True
    ):
        for column in "main_ids", "rel_ids":
            exact_count = exact.pop(column)
            assert abs(estimate.pop(column) - exact_count) <= max(3, 0.05 * exact_count)
        assert estimate == exact


def test_score_quantiles_are_observed_scores_within_rank_error(spark, tables):
    scores = sorted(row["score"] for row in run_sql(tables, SCORE_OUTCOMES))
    rows = sorted(plans.approx_score_quantiles(spark, tables).collect())
    assert [row.percent for row in rows] == [10, 25, 50, 75, 90, 95, 99]
    for percent, score, num_customers in rows:
        min_rank = bisect_left(scores, score) + 1
        max_rank = bisect_right(scores, score)
        tolerance = num_customers / 1000 + 1
        assert num_customers == len(scores) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= num_customers * percent / 100
            <= max_rank + tolerance
        )


def assert_heavy_hitter_owners(spark, data_dir: str) -> None:
    links = read_rows(data_dir, "conformities")
    exact_counts = Counter(
        link["mainTypeId"] for link in links if link["mainType"] == "customer"
    )
    del exact_counts[None]
    total = exact_counts.total()
    rows = plans.approx_heavy_link_owners(spark, data_dir).collect()
    assert {row.mainTypeId for row in rows} >= {
        o for o, n in exact_counts.items() if n >= total / 1000
    }
    for owner, estimate, total_links in rows:
        assert total_links == total
        assert (
            abs(estimate - exact_counts[owner]) <= total / 2000 <= exact_counts[owner]
        )


def test_reports_all_heavy_hitters(spark, tables):
    assert_heavy_hitter_owners(spark, tables)


def test_reports_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(estimates, "SKETCHES_PER_LANE", 2)
    owners = [f"heavy{n}" for n in range(90, 240) for _ in range(n)]
    owners += [f"light{n}" for n in range(200_000 - len(owners))]
    Random(0).shuffle(owners)
    links = [
        {"_id": str(n), "mainType": "customer", "mainTypeId": o}
        for n, o in enumerate(owners)
    ]
    for part in range(4):
        add_rows(tmp_path, conformities=links[part::4])
    assert_heavy_hitter_owners(spark, str(tmp_path))
