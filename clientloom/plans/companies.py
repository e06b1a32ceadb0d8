"""Jobs and reports for enriching companies from their websites.

A separate process fetches the URLs listed by :func:`website_fetch_list` into ``site_pages``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.operators import companies, pages
from clientloom.operators.results import ENRICHMENT
from clientloom.sinks.delivery import publish_only, save_and_publish
from clientloom.sinks.outbox import ENTRIES_PER_MESSAGE, Envelope
from clientloom.sinks.workspace import TRIAL_TIME, Workspace
from clientloom.sources.collections import read_collection, read_collections

COMPANY_MESSAGE = Envelope("action", ENRICHMENT, "results", sent_when_empty=True)
_MODIFIER_FIELDS = [
    "modifier['avatar'] AS avatar",
    "modifier['description'] AS description",
]


def _read_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_collections(spark, input_dir, "companies", "site_pages")


def _build_modifiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return enrichments in the CRM's format, with the fields to update in a ``modifier`` map."""
    fields = "map('avatar', avatar, 'description', description)"
    modifier = f"map_filter({fields}, (field, value) -> value IS NOT NULL) AS modifier"
    return companies.extract_enrichments(*_read_inputs(spark, input_dir)).selectExpr(
        "_id", "website", modifier
    )


def company_enrichment_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Extract, save and publish an icon and description for companies without an avatar.

    An invalid page skips only that company. A message is sent to the CRM even with no results.
    """
    results = _build_modifiers(spark, input_dir)
    saved = save_and_publish(
        Workspace(spark, output_dir), run_at, results, COMPANY_MESSAGE
    )
    return saved.selectExpr("_id", "website", *_MODIFIER_FIELDS)


def company_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
    max_entries: int = ENTRIES_PER_MESSAGE,
) -> DataFrame:
    """Publish enrichments in size-limited messages and return each entry with its message key."""
    results = _build_modifiers(spark, input_dir)
    sent = publish_only(
        Workspace(spark, output_dir), run_at, results, COMPANY_MESSAGE, max_entries
    )
    keys_expr = "sort_array(map_keys(modifier)) AS modifier_keys"
    return sent.selectExpr(
        "_id", "action", "website", *_MODIFIER_FIELDS, keys_expr, "message_key"
    )


def company_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the companies skipped by enrichment, with the reason for each."""
    companies_df, pages_df = _read_inputs(spark, input_dir)
    fetches = pages.latest_candidate_fetches(
        companies.enrichment_candidates(companies_df), pages_df
    )
    attempts = companies.enrichment_attempts(companies_df, fetches, "left")
    return attempts.filter(F.isnotnull("reason")).select("_id", "website", "reason")


def company_enrichment_resolved(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich companies leniently, using the latest valid page and resolving icon URLs."""
    return companies.resolve_enrichments(*_read_inputs(spark, input_dir))


def company_writeback(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new version of ``companies`` with the extracted icons and descriptions."""
    companies_df, pages_df = _read_inputs(spark, input_dir)
    enrichments = companies.extract_enrichments(companies_df, pages_df)
    updated = companies.with_enrichments(companies_df, enrichments)
    return Workspace(spark, output_dir).save("companies", updated)


def website_fetch_list(
    spark: SparkSession,
    input_dir: str,
    run_at: datetime = TRIAL_TIME,
    max_age_days: int = 3,
) -> DataFrame:
    """List the URLs needed for enrichment whose response is missing or stale."""
    stale_before = run_at - timedelta(days=max_age_days)
    return companies.websites_to_fetch(*_read_inputs(spark, input_dir), stale_before)


def page_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the icon URL, description and title from every fetched page."""
    fetches = pages.fetch_metadata(read_collection(spark, input_dir, "site_pages"))
    return fetches.select("fetch_id", *pages.METADATA)


def page_metadata_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track when each site's icon, description or title changed between fetches."""
    return pages.metadata_versions(read_collection(spark, input_dir, "site_pages"))


def duplicate_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the companies whose websites are on the same host."""
    return companies.group_by_host(read_collection(spark, input_dir, "companies"))


def company_link_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest customer-company links by matching email domains to website hosts."""
    tables = read_collections(
        spark, input_dir, "customers", "companies", "conformities"
    )
    return companies.suggest_employers(*tables)
