"""Company enrichment from a stream of fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.operators.companies import ENRICHMENT_COLUMNS, enrichment_attempts
from clientloom.operators.pages import latest_fetches
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import read_collection, stream_collection
from clientloom.sources.schemas import STRING, schema
from clientloom.streaming.runner import run_stream

ENRICHMENT_SCHEMA = schema(**dict.fromkeys(ENRICHMENT_COLUMNS, STRING))


def stream_company_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the ``company_enrichments`` table as pages arrive, in any order.

    The streaming state stores the few tags from each site's latest fetch. A newer fetch that
    failed or lacks the required tags deletes the enrichment from an older one.
    """
    workspace = Workspace(spark, output_dir)
    companies = read_collection(spark, input_dir, "companies")
    enrichments = workspace.table("company_enrichments", ENRICHMENT_SCHEMA, ["_id"])

    def process_batch(fetches: DataFrame, label: str) -> None:
        attempts = enrichment_attempts(companies, fetches)
        enrichments.upsert(attempts, label, remove=F.isnotnull("reason"))

    pages = stream_collection(spark, input_dir, "site_pages")
    run_stream(latest_fetches(pages), workspace, "enrichment", process_batch, interval)
    return enrichments.read()
