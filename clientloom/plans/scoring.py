"""Customer scoring jobs and score reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clientloom.operators import score_reports, scoring
from clientloom.operators.results import SCORING
from clientloom.sinks.delivery import publish_only, save_and_publish
from clientloom.sinks.outbox import ENTRIES_PER_MESSAGE, Envelope
from clientloom.sinks.workspace import TRIAL_TIME, Workspace, run_name
from clientloom.sources.collections import read_collection, read_collections

SCORE_MESSAGE = Envelope("jobType", SCORING, "scoreMap")


def read_scoring_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the customers and links used to compute scores."""
    return read_collections(spark, input_dir, "customers", "conformities")


def customer_scoring_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Score the customers, then save and publish the scores that changed.

    Returns those scores with their display name and explanation. If none changed, nothing is
    saved or published.
    """
    results = scoring.changed_scores(*read_scoring_inputs(spark, input_dir))
    return save_and_publish(
        Workspace(spark, output_dir), run_at, results, SCORE_MESSAGE
    )


def scoring_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
    max_entries: int = ENTRIES_PER_MESSAGE,
) -> DataFrame:
    """Publish changed scores in size-limited messages. Returns each score with its message key."""
    results = scoring.changed_scores(*read_scoring_inputs(spark, input_dir))
    sent = publish_only(
        Workspace(spark, output_dir), run_at, results, SCORE_MESSAGE, max_entries
    )
    return sent.select("_id", "score", "jobType", "message_key")


def link_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count linked deals, tickets and tasks per customer id, including orphaned ids."""
    return scoring.link_totals(read_collection(spark, input_dir, "conformities"))


def score_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's link totals, recomputed score and scoring outcome."""
    scored = scoring.with_outcome(
        scoring.with_scores(*read_scoring_inputs(spark, input_dir))
    )
    return scored.select(
        "_id", scoring.profile_score_as_int(), *scoring.TOTALS, "score", "outcome"
    )


def score_explanation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each eligible customer's score into factors that sum to the total."""
    customers, links = read_scoring_inputs(spark, input_dir)
    return scoring.score_factors(
        scoring.with_scores(customers.filter(scoring.is_scored()), links)
    )


def score_writeback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Write a new version of ``customers`` with the changed scores updated and flagged.

    ``profileScore`` is widened to 64 bits, since a catch-all customer's score can overflow 32 bits.
    """
    workspace = Workspace(spark, output_dir)
    run_id = run_name("scores", run_at)
    table = workspace.collection(input_dir, "customers")
    links = workspace.collection(input_dir, "conformities").read()
    written = table.replace(
        scoring.rescore_customers(table.read(before=run_id), links), run_id
    )
    return written.select("_id", "profileScore", "changed")


def score_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all customers by score to prioritize outreach. Ties share a rank."""
    return score_reports.ranked_scores(*read_scoring_inputs(spark, input_dir))


def company_score_rollup(
    spark: SparkSession, input_dir: str, best: int = 3
) -> DataFrame:
    """Sum contact scores per company, and list up to ``best`` top-scoring contacts."""
    companies = read_collection(spark, input_dir, "companies")
    return score_reports.company_scores(
        companies, *read_scoring_inputs(spark, input_dir), best
    )


def monthly_link_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's monthly and cumulative points from deals, tickets and tasks."""
    return score_reports.monthly_points(*read_scoring_inputs(spark, input_dir))
