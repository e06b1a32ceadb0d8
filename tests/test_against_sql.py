"""Check that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from clientloom import plans, streaming
from clientloom.plans import (
    companies_sql,
    duplicates_sql,
    feed_sql,
    hygiene_sql,
    results_sql,
    scoring_sql,
    similarity_sql,
)
from clientloom.settings import changed_settings
from clientloom.streaming import final_tables_sql
from tests.support.rows import assert_same_rows, rows_of, run_sql
from tests.support.sessions import CONSTRAINED_CONFIG, run_concurrently

REFERENCE_SQL = {
    plans.customer_scoring_job: scoring_sql.EXPLAINED_CHANGED_SCORES,
    plans.link_counts: scoring_sql.LINK_COUNTS,
    plans.score_outcomes: scoring_sql.SCORE_OUTCOMES,
    plans.score_explanation: scoring_sql.SCORE_FACTORS,
    plans.score_writeback: scoring_sql.WRITTEN_SCORES,
    plans.score_ranking: scoring_sql.SCORE_RANKING,
    plans.company_score_rollup: scoring_sql.COMPANY_SCORES,
    plans.monthly_link_points: scoring_sql.MONTHLY_POINTS,
    plans.name_blocks: duplicates_sql.NAME_BLOCKS,
    plans.avatar_fetch_list: duplicates_sql.AVATARS_TO_FETCH,
    plans.customers_sharing_records: similarity_sql.CUSTOMERS_SHARING_RECORDS,
    plans.website_fetch_list: companies_sql.WEBSITES_TO_FETCH,
    plans.duplicate_companies: companies_sql.SAME_HOST_GROUPS,
    plans.company_link_suggestions: companies_sql.EMPLOYER_SUGGESTIONS,
    plans.collection_counts: hygiene_sql.COLLECTION_COUNTS,
    plans.feature_suggestion_job: hygiene_sql.FEATURE_SUGGESTIONS,
    plans.empty_channels_and_brands: hygiene_sql.EMPTINESS_FINDINGS,
    plans.emptiness_suggestion_job: hygiene_sql.EMPTINESS_SUGGESTIONS,
    plans.suggestion_refresh: hygiene_sql.REFRESHED_SUGGESTIONS,
    plans.channel_health: hygiene_sql.CHANNEL_HEALTH,
    plans.brand_coverage: hygiene_sql.BRAND_COVERAGE,
    plans.dangling_links: hygiene_sql.DANGLING_LINKS,
    plans.unlinked_records: hygiene_sql.UNLINKED_RECORDS,
    plans.link_dedup: hygiene_sql.DUPLICATE_LINKS,
    plans.job_type_summary: results_sql.UNSEEN_COUNTS,
    plans.job_list: results_sql.JOB_LISTS,
    plans.job_detail: results_sql.JOB_DETAILS,
    plans.mark_notified: results_sql.MARKED_RESULTS,
    plans.result_store_audit: results_sql.RUN_AUDIT,
    plans.result_store_retention: results_sql.RETAINED_LOCATIONS,
    plans.score_history: results_sql.SCORE_HISTORY,
    plans.unapplied_scores: results_sql.UNAPPLIED_SCORES,
    plans.result_read_delay: results_sql.READ_DELAYS,
    plans.collections_load: feed_sql.LOAD_OUTCOMES,
    plans.customers_upsert: feed_sql.CURRENT_CUSTOMERS,
    plans.incremental_rescoring: feed_sql.MOVED_SCORES,
    plans.feed_schema_drift: feed_sql.OBSERVED_FIELDS,
    streaming.stream_customer_scoring: scoring_sql.CHANGED_SCORES,
    streaming.stream_daily_links: final_tables_sql.DAILY_LINKS,
    streaming.stream_collection_mirror: final_tables_sql.MIRRORED_DOCUMENTS,
    streaming.stream_feature_usage: hygiene_sql.RECORD_FEATURE_USAGE,
    streaming.stream_emptiness_checks: final_tables_sql.CURRENT_FINDINGS,
    streaming.stream_unread_counts: final_tables_sql.UNREAD_COUNTS,
    streaming.stream_run_completion: final_tables_sql.COMPLETE_RUNS,
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def outcomes(request, spark) -> tuple[str, dict]:
    data_dir = request.getfixturevalue(request.param)
    with changed_settings(spark, CONSTRAINED_CONFIG if request.param == "odd" else {}):
        return data_dir, run_concurrently(
            request, "job", lambda job: rows_of(job(spark, data_dir))
        )


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures = outcomes
    expected = run_sql(data_dir, REFERENCE_SQL[job])
    assert expected
    assert_same_rows(futures[job].result(), expected)
