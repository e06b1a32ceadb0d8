"""Company enrichment from fetched web pages, and company matching by website host."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions import urls
from clientloom.functions.contacts import extract_email_domain
from clientloom.functions.times import instant
from clientloom.functions.values import first_matching_label
from clientloom.operators.links import company_contacts
from clientloom.operators.pages import (
    latest_candidate_fetches,
    is_successful,
    parse_tags,
)
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join, salted_join, with_leaders

ENRICHMENT_COLUMNS = ["_id", "website", "avatar", "description"]


def _websites_without_avatar(companies: DataFrame) -> DataFrame:
    """Return companies that have no avatar, with their raw website value as ``entered``."""
    return companies.filter("avatar IS NULL").selectExpr(
        "_id", "links['website'] AS entered"
    )


def enrichment_candidates(companies: DataFrame) -> DataFrame:
    """Return the companies to enrich, with the URL to fetch as ``website``."""
    with_website = _websites_without_avatar(companies).filter("entered <> ''")
    return with_website.withColumn("website", urls.to_fetch_url(F.col("entered")))


def _is_value_missing(tag: str) -> Column:
    return F.isnotnull(tag) & F.isnull(f"{tag}.value")


def enrichment_attempts(
    companies: DataFrame, fetches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return each candidate's enrichment from the latest ``fetches``, or a skip ``reason``.

    With ``how="left"``, candidates without a fetch are included.
    """
    candidates = enrichment_candidates(companies)
    uses_title = (F.col("description.value") == "") & F.isnotnull("title")
    reason = first_matching_label(
        not_fetched=F.isnull("answered"),
        fetch_failed=~F.col("answered"),
        icon_without_href=_is_value_missing("icon"),
        no_description_tag=F.isnull("description"),
        description_without_content=_is_value_missing("description"),
        title_without_content=uses_title & _is_value_missing("title"),
    )
    description = F.when(uses_title, F.col("title.value")).otherwise(
        F.col("description.value")
    )
    return salted_join(candidates, parse_tags(fetches), ["website"], "_id", how).select(
        "_id",
        "website",
        F.concat("entered", "icon.value").alias("avatar"),
        description.alias("description"),
        reason.alias("reason"),
    )


def extract_enrichments(companies: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the icon and description of each candidate whose latest page has all required tags."""
    attempts = enrichment_attempts(
        companies, latest_candidate_fetches(enrichment_candidates(companies), pages)
    )
    return attempts.filter("reason IS NULL").select(ENRICHMENT_COLUMNS)


def resolve_enrichments(companies: DataFrame, pages: DataFrame) -> DataFrame:
    """Return best-effort enrichments from each candidate's latest successful fetch.

    The icon is resolved to an absolute URL, and the description falls back to the title.
    """
    with_website = _websites_without_avatar(companies).filter("trim(entered) <> ''")
    candidates = with_website.select(
        "_id", urls.normalize_url(F.col("entered")).alias("website")
    )
    metadata = parse_tags(
        latest_candidate_fetches(candidates, pages.filter(is_successful()))
    ).selectExpr(
        "website",
        "nullif(icon.value, '') AS href",
        "coalesce(nullif(description.value, ''), nullif(title.value, '')) AS description",
    )
    non_empty = metadata.dropna("all", subset=["href", "description"])
    resolved = urls.with_resolved_link(non_empty, "website", "href", "avatar")
    return salted_join(candidates, resolved, ["website"], "_id").select(
        ENRICHMENT_COLUMNS
    )


def with_enrichments(companies: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Return all companies with any new avatar and description, plus an ``enriched`` flag."""
    updates = enrichments.selectExpr(
        "_id", "avatar AS icon", "description", "true AS enriched"
    )
    return companies.join(updates, "_id", "left").selectExpr(
        "_id",
        "coalesce(avatar, icon) AS avatar",
        "description",
        "links",
        "enriched IS NOT NULL AS enriched",
    )


def websites_to_fetch(
    companies: DataFrame, pages: DataFrame, stale_before: datetime
) -> DataFrame:
    """Return fetch statistics for each candidate website, and whether a new fetch is ``due``."""
    by_website = enrichment_candidates(companies).groupBy("website")
    fetch_stats = pages.groupBy(F.col("url").alias("website")).agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max(F.when(F.isnotnull("html"), F.col("fetched_at"))).alias("last_answer_at"),
    )
    is_stale = F.col("last_answer_at") < instant(stale_before)
    return (
        by_website.agg(F.count("*").alias("companies"))
        .join(fetch_stats, "website", "left")
        .fillna(0, ["attempts"])
        .withColumn("due", F.coalesce(is_stale, F.lit(True)))
    )


def _company_hosts(companies: DataFrame) -> DataFrame:
    return companies.select(
        "_id", urls.extract_host(F.col("links")["website"]).alias("host")
    ).dropna()


def group_by_host(companies: DataFrame) -> DataFrame:
    """Return companies that share a ``host``, with each group's leader and size."""
    groups = with_leaders(_company_hosts(companies), ["host"], "_id")
    return groups.select("_id", "host", "leader_id", "group_size")


def suggest_employers(
    customers: DataFrame, companies: DataFrame, links: DataFrame
) -> DataFrame:
    """Suggest a company for each customer whose email domain matches its website host.

    Customers already linked to a company with that host are excluded.
    """
    hosts = stage_if_large(
        _company_hosts(companies).withColumnRenamed("_id", "company_id")
    )
    host_candidates = hosts.groupBy("host").agg(
        F.min("company_id").alias("company_id"), F.count("*").alias("candidates")
    )
    contacts = stage_if_large(company_contacts(links).distinct())
    linked_hosts = skew_aware_join(contacts, hosts, ["company_id"], "customer_id")
    domain = extract_email_domain(F.col("primaryEmail"))
    customer_domains = customers.select(
        F.col("_id").alias("customer_id"), domain.alias("host")
    ).dropna()
    return (
        skew_aware_join(customer_domains, host_candidates, ["host"], "customer_id")
        .join(
            linked_hosts.drop("company_id").distinct(),
            ["customer_id", "host"],
            "left_anti",
        )
        .select("customer_id", "host", "company_id", "candidates")
    )
