"""Spark session setup for the CLI. Library callers may supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let AQE convert sort-merge joins to shuffled hash joins when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a call site for every column expression would double the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to the deployment."""
    builder = SparkSession.builder.appName("clientloom")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
