"""Community detection by merging nodes along the edges with the highest modularity gain.

This is affinity clustering (Bateni et al., 2017) with modularity gain as the affinity. At each
level, every community selects its best neighbour, and the selected edges are contracted to form a
smaller graph. Modularity weighs an edge against its endpoint degrees, so a hub only absorbs nodes
that have no higher-gain alternative. Every community is connected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.graph.components import connected_components
from clientloom.graph.edges import join_endpoint_values, deduplicate_edges, ends
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.scratch import stage, stage_with_metrics


def _find_best_merge_edges(graph: DataFrame, total_degree: int) -> DataFrame:
    """Return each node's edge with the highest positive modularity gain, if it has one."""
    degrees = stage_if_large(ends(graph).groupBy("node").sum("weight"))
    gain = F.expr(f"weight - src_value * (dst_value / {total_degree})")
    # Gains differ by multiples of 1 / total_degree, so this term only breaks ties.
    tie_break = F.col("dst") / (2.0**65 * total_degree)
    return (
        join_endpoint_values(graph.filter("src <> dst"), degrees)
        .withColumn("gain", gain)
        .filter("gain > 0")
        .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "gain")
        .groupBy("src")
        .agg(F.max_by("dst", F.col("gain") + tie_break).alias("dst"))
    )


def _merge_communities(graph: DataFrame, total_degree: int, levels: int) -> DataFrame:
    """Run ``levels`` merge rounds and return each merged ``node`` with its final ``component``."""
    labels = connected_components(_find_best_merge_edges(graph, total_degree))
    if levels <= 1:
        return labels
    src = F.coalesce("src_value", "src")
    dst = F.coalesce("dst_value", "dst")
    grouped = join_endpoint_values(graph, labels, "left").groupBy(
        F.least(src, dst), F.greatest(src, dst)
    )
    coarse_labels = _merge_communities(
        stage(grouped.sum("weight").toDF(*graph.columns)), total_degree, levels - 1
    )
    final_labels = coarse_labels.toDF("component", "final")
    joined = skew_aware_join(labels, final_labels, ["component"], "node", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")


def detect_communities(edges: DataFrame, levels: int) -> DataFrame:
    """Return each ``node`` with its numeric community ID as ``component``.

    The algorithm runs on 64-bit node hashes. At worst, a hash collision merges two communities.
    """
    hashed_edges = deduplicate_edges(
        edges.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
    )
    graph, metrics = stage_with_metrics(
        hashed_edges.withColumn("weight", F.lit(1)), edges=F.count("*")
    )
    labels = _merge_communities(graph, max(2 * metrics["edges"], 1), levels).toDF(
        "hash", "component"
    )
    nodes = ends(edges).select("node").distinct().withColumn("hash", F.xxhash64("node"))
    labelled_nodes = nodes.join(labels, "hash", "left")
    return stage_if_large(
        labelled_nodes.selectExpr("node", "coalesce(component, hash) AS component")
    )
