"""Compute customer scores and daily metrics from a stream of links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.functions.times import utc_day
from clientloom.functions.values import map_lookup
from clientloom.operators import scoring
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import read_collection, stream_collection
from clientloom.sources.schemas import DATE, LONG, STRING, schema
from clientloom.sources.scratch import stage
from clientloom.streaming.runner import run_stream

DAILY_LINKS_SCHEMA = schema(
    link_day=DATE, relType=STRING, links=LONG, customers=LONG, points=LONG
)


def stream_customer_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the ``changed_scores`` table as links arrive.

    The table is initialized with profile-only scores. The streaming state holds each customer's
    link totals, and a row is deleted once its score equals the stored ``profileScore``.
    """
    workspace = Workspace(spark, output_dir)
    customers = read_collection(spark, input_dir, "customers").filter(
        scoring.is_scored()
    )
    profiles = scoring.with_profile(customers)
    profiles = stage(
        profiles.selectExpr("_id", "profileScore", "profile_points AS score")
    )
    initial_scores = profiles.filter(scoring.score_changed()).select("_id", "score")
    scores_table = workspace.table_starting_as(
        "changed_scores", initial_scores, ["_id"]
    )
    scores_table.create()

    def upsert_scores(totals: DataFrame, idempotency_key: str) -> None:
        link_points = totals.select("mainTypeId", scoring.link_points()).toDF(
            "_id", "earned"
        )
        scored = profiles.join(link_points, "_id").withColumn(
            "score", F.expr("score + earned")
        )
        scores_table.upsert(scored, idempotency_key, remove=~scoring.score_changed())

    links = scoring.scoring_links(stream_collection(spark, input_dir, "conformities"))
    run_stream(
        scoring.link_totals(links), workspace, "scoring", upsert_scores, interval
    )
    return scores_table.read()


def stream_daily_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert links, distinct customers and points per UTC day and link type into ``daily_links``.

    The streaming state holds the daily aggregates and the customers already counted. This keeps
    the metrics exact for arbitrarily late data, and no batch has to read earlier output.
    """
    workspace = Workspace(spark, output_dir)
    key_columns = ["link_day", "relType"]
    report_table = workspace.table("daily_links", DAILY_LINKS_SCHEMA, key_columns)
    links = scoring.scoring_links(stream_collection(spark, input_dir, "conformities"))
    events = links.select(
        utc_day("createdAt").alias("link_day"), "relType", "mainTypeId"
    ).dropna()
    distinct_customers = events.dropDuplicates().withColumn("is_link", F.lit(False))
    totals = (
        distinct_customers.unionByName(events.withColumn("is_link", F.lit(True)))
        .groupBy(key_columns)
        .agg(
            F.count_if("is_link").alias("links"),
            F.count_if(~F.col("is_link")).alias("customers"),
        )
        .withColumn(
            "points", F.col("links") * map_lookup("relType", scoring.LINK_POINTS)
        )
    )
    run_stream(totals, workspace, "daily-links", report_table.upsert, interval)
    return report_table.read()
