"""Extract the icon, description and title from fetched web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions.html_tags import extract_candidate_tags, extract_page_metadata
from clientloom.operators.ordered import OrderedGroups
from clientloom.operators.sizes import fits_broadcast, is_small, stage_if_large
from clientloom.sources.scratch import get_or_compute

FETCH_ORDER = ["fetched_at", "fetch_id"]
METADATA = {"icon_href": "icon", "og_description": "description", "og_title": "title"}


def is_successful() -> Column:
    """Return a predicate matching fetches with a 2xx status and non-null HTML."""
    return F.expr("http_status BETWEEN 200 AND 299 AND html IS NOT NULL")


def _extract_tags(pages: DataFrame) -> DataFrame:
    """Replace each fetch's HTML with its candidate metadata ``tags``, null if there is no HTML."""
    return pages.select(
        "url", *FETCH_ORDER, extract_candidate_tags("html").alias("tags")
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the ``tags`` of the latest fetch per ``website``. Supports streaming input."""
    latest_tags = F.max_by("tags", F.struct(*FETCH_ORDER))
    return (
        _extract_tags(pages)
        .groupBy(F.col("url").alias("website"))
        .agg(latest_tags.alias("tags"))
    )


def latest_candidate_fetches(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Return :func:`latest_fetches` restricted to the candidates' ``website`` values.

    If those values can be broadcast, pages are filtered before tag extraction. Otherwise they are
    filtered afterwards, so that the HTML is never shuffled.
    """
    websites = stage_if_large(candidates.select("website").distinct())
    if is_small(websites) and fits_broadcast(websites):
        return latest_fetches(
            pages.join(F.broadcast(websites.toDF("url")), "url", "left_semi")
        )
    return get_or_compute(latest_fetches, pages).join(websites.hint("merge"), "website")


def parse_tags(fetches: DataFrame) -> DataFrame:
    """Replace ``tags`` with ``answered`` and the page's first ``icon``, ``description``, ``title``.

    Each metadata column is null if its tag is missing, and otherwise has a nullable ``value``.
    """
    parsed = fetches.withColumn("page", extract_page_metadata("tags"))
    return parsed.selectExpr("*", "tags IS NOT NULL AS answered", "page.*").drop(
        "tags", "page"
    )


def fetch_metadata(pages: DataFrame) -> DataFrame:
    """Return deduplicated fetches with their URL, timestamp, id and three metadata values."""
    metadata_exprs = (f"{tag}.value AS {name}" for name, tag in METADATA.items())
    fetches = parse_tags(_extract_tags(pages).distinct())
    return fetches.selectExpr("url", *FETCH_ORDER, *metadata_exprs)


def metadata_versions(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each URL's metadata from its successful fetches."""
    fetches = stage_if_large(fetch_metadata(pages.filter(is_successful())))
    history = OrderedGroups(fetches, ["url"], FETCH_ORDER)
    rows = history.previous(history.rows, list(METADATA), "before")
    rows = history.following(rows, ["fetched_at"], "after")
    has_changed = ~F.struct(*METADATA).eqNullSafe(F.col("before"))
    return (
        history.running_sum(rows, has_changed.cast("int"), "version")
        .groupBy("url", "version", *METADATA)
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max_by("after.fetched_at", F.struct(*FETCH_ORDER)).alias("valid_to"),
            F.count("*").alias("fetches"),
        )
    )
