"""Graph analytics on the links between customers, companies, deals, tickets and tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.graph.communities import detect_communities
from clientloom.graph.components import connected_components
from clientloom.graph.edges import build_link_edges, node, node_id, node_type
from clientloom.graph.influence import page_rank
from clientloom.graph.paths import find_nearest_sources
from clientloom.operators.skew import with_group_aggregates
from clientloom.sources.collections import read_collection


def _read_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_link_edges(read_collection(spark, input_dir, "conformities"))


def _nodes_to_documents(nodes: DataFrame) -> DataFrame:
    key_cols = node_type("node").alias("node_type"), node_id("node").alias("node_id")
    return nodes.select(*key_cols, "*").drop("node")


def _labels_to_groups(labels: DataFrame, prefix: str, size_col: str) -> DataFrame:
    """Return each document with its group's minimum ``(node_type, node_id)`` and group size."""
    aggregates = {
        "least": F.min(F.struct("node_type", "node_id")),
        size_col: F.count("*"),
    }
    return with_group_aggregates(
        _nodes_to_documents(labels), ["component"], **aggregates
    ).selectExpr(
        "node_type",
        "node_id",
        f"least.node_type {prefix}_type",
        f"least.node_id {prefix}_id",
        size_col,
    )


def _deal_id(nodes: str) -> Column:
    return F.when(node_type(nodes) == "deal", node_id(nodes))


def link_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the link graph's connected components, each identified by its minimum (type, ID)."""
    return _labels_to_groups(
        connected_components(_read_edges(spark, input_dir)), "root", "component_size"
    )


def hops_to_deal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each customer's nearest deal and the hop count to it, with no limit on path length."""
    return (
        read_collection(spark, input_dir, "customers")
        .withColumn("node", node(F.lit("customer"), "_id"))
        .join(
            find_nearest_sources(_read_edges(spark, input_dir), _deal_id),
            "node",
            "left",
        )
        .selectExpr("_id", "hops", "source AS deal_id")
    )


def link_influence(
    spark: SparkSession, input_dir: str, iterations: int = 10
) -> DataFrame:
    """Rank linked documents by PageRank, which also accounts for their neighbours' connectivity."""
    return _nodes_to_documents(page_rank(_read_edges(spark, input_dir), iterations))


def link_communities(spark: SparkSession, input_dir: str, levels: int = 2) -> DataFrame:
    """Partition the link graph, including its giant component, into densely connected communities.

    Returns one row per linked document, with its community's minimum (type, ID) and size. More
    ``levels`` produce fewer, larger communities.
    """
    labels = detect_communities(_read_edges(spark, input_dir), levels)
    return _labels_to_groups(labels, "community", "community_size")
