"""Check that every job handles empty collections, as found in a new account."""

import pytest

from clientloom.cli import JOBS
from clientloom.sources.schemas import SCHEMAS
from tests.support.rows import add_rows
from tests.support.sessions import run_concurrently

# Expected row counts for jobs that report on a fixed set of items even when the input is empty.
FIXED_ROW_COUNTS = {
    "scheduled_run": 5,
    "schedule_backfill_job": 23,
    "collection_counts": 12,
    "feature_suggestion_job": 12,
    "emptiness_suggestion_job": 3,
    "job_type_summary": 4,
    "stream_feature_usage": 9,
    "stream_unread_counts": 4,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict:
    data_dir = add_rows(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
    return run_concurrently(
        request, "name", lambda name: JOBS[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_collections(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
