"""Score reports: customer rankings, company rollups and monthly points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientloom.functions.times import utc_day
from clientloom.functions.values import map_lookup
from clientloom.operators.links import company_contacts
from clientloom.operators.ordered import first_values
from clientloom.operators.scoring import LINK_POINTS, scoring_links, with_scores
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.scratch import stage


def ranked_scores(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Return each customer's score, its rank, and the fraction of customers at or below it.

    To avoid sorting customers, ranks come from a histogram of distinct scores. Its cumulative sum
    is partitioned by digit count, which gives at most 19 buckets for a 64-bit score. The histogram
    grows only with the square root of the total points across all customers.
    """
    scores = stage(with_scores(customers, links).select("_id", "score"))
    bucket = F.length(F.col("score").cast("string"))
    bucket_counts = dict(scores.groupBy(bucket).count().collect())
    offsets = [
        sum(n for digits, n in bucket_counts.items() if digits > i) for i in range(20)
    ]
    window = Window.partitionBy(bucket).orderBy(F.desc("score"))
    count_above = F.lit(offsets)[bucket] + F.sum("count").over(window) - F.col("count")
    total_count = sum(bucket_counts.values())
    histogram = scores.groupBy("score").count().withColumn("above", count_above)
    return skew_aware_join(scores, stage_if_large(histogram), ["score"], "_id").select(
        "_id",
        "score",
        (F.col("above") + 1).alias("score_rank"),
        ((total_count - F.col("above")) / total_count).alias("share_at_or_below"),
    )


def company_scores(
    companies: DataFrame, customers: DataFrame, links: DataFrame, top_n: int
) -> DataFrame:
    """Return each company's contact count, total score and ``top_n`` contact ids by score."""
    scores = with_scores(customers, links).selectExpr("_id AS customer_id", "score")
    pairs = stage_if_large(company_contacts(links).distinct())
    contacts = stage(skew_aware_join(pairs, scores, ["customer_id"], "company_id"))
    totals = contacts.groupBy("company_id").agg(
        F.count("*").alias("contacts"), F.sum("score").alias("total_score")
    )
    sortable = contacts.withColumn("negated", -F.col("score"))
    top = first_values(
        sortable, ["company_id"], ["negated", "customer_id"], "customer_id", top_n
    )
    return (
        companies.selectExpr("_id AS company_id")
        .join(totals, "company_id", "left")
        .join(top, "company_id", "left")
        .fillna(0)
        .withColumn("top_customer_ids", F.coalesce("first_values", F.array()))
        .drop("first_values")
    )


def monthly_points(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the points from new links per customer and UTC month, with a running total.

    Links are aggregated first, so the window processes only one row per customer and month.
    """
    month = F.trunc(utc_day("createdAt"), "month").alias("month_start")
    running_window = Window.partitionBy("customer_id").orderBy("month_start")
    return (
        scoring_links(links)
        .filter("createdAt IS NOT NULL")
        .groupBy(F.col("mainTypeId").alias("customer_id"), month)
        .agg(F.sum(map_lookup("relType", LINK_POINTS)).alias("points"))
        .join(customers.selectExpr("_id AS customer_id"), "customer_id", "left_semi")
        .withColumn("running_points", F.sum("points").over(running_window))
    )
