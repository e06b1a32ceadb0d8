"""PageRank on an undirected graph.

Most documents are leaves with a single link. A leaf's rank can be derived from its neighbour's, so
the iterations run on internal nodes only, with each node's leaves collapsed into a self-loop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.graph.edges import join_endpoint_values, deduplicate_edges, ends
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import HotKeys, skew_aware_join
from clientloom.sources.scratch import stage

DAMPING = 0.85
ITERATIONS_PER_PLAN = 10


def _apply_damping(incoming_rank: Column) -> Column:
    return (1 - DAMPING) + DAMPING * incoming_rank


def _iterate(directed_edges: DataFrame, iterations: int) -> DataFrame:
    """Compute ``degree``, ``influence`` and per-leaf ``leaf_influence`` for each internal node.

    ``directed_edges`` holds both directions of each internal edge, plus self-loops weighted by the
    number of ``leaves``. All iterations reuse one shuffle of it, with hot keys spread across tasks.
    """
    hot_keys = HotKeys.of(directed_edges, ["src"])
    contribution = F.col("influence") / F.col("degree")
    degree = F.sum(F.coalesce("leaves", F.lit(1))).alias("degree")
    updates = {
        "influence": _apply_damping(
            F.sum(F.coalesce(F.col("leaves") * F.col("leaf_influence"), contribution))
        ),
        "leaf_influence": _apply_damping(
            F.max(F.when(F.isnotnull("leaves"), contribution))
        ),
    }
    ranks = (
        directed_edges.groupBy("src")
        .agg(degree)
        .withColumns(dict.fromkeys(updates, F.lit(1.0)))
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            ranks = stage(ranks)
        grouped_by_dst = hot_keys.join(directed_edges, ranks, "dst").groupBy(
            F.col("dst").alias("src")
        )
        ranks = grouped_by_dst.agg(
            degree, *(expr.alias(name) for name, expr in updates.items())
        )
    return stage(ranks.withColumnRenamed("src", "number"))


def page_rank(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``influence`` (PageRank with a mean of 1)."""
    edges = stage_if_large(deduplicate_edges(edges))
    internal_nodes = ends(edges).groupBy("node").count().filter("count > 1")
    internal_nodes = stage(
        internal_nodes.select("node", F.monotonically_increasing_id().alias("number"))
    )
    adjacency = stage(join_endpoint_values(edges, internal_nodes, "left")).selectExpr(
        "stack(2, src, src_value, dst_value, dst, dst_value, src_value) AS (node, own, number)"
    )
    leaves = adjacency.filter("own IS NULL")
    leaf_counts = leaves.filter("number IS NOT NULL").groupBy("number").count()
    internal_edges = adjacency.dropna(subset=["own", "number"]).selectExpr(
        "own", "number", "NULL"
    )
    directed_edges = internal_edges.union(
        leaf_counts.select("number", "number", "count")
    ).toDF("src", "dst", "leaves")
    ranks = _iterate(stage(directed_edges), iterations)
    # Two leaves linked only to each other keep their initial rank of 1.
    leaf_ranks = skew_aware_join(leaves, ranks, ["number"], "node", "left")
    leaf_ranks = leaf_ranks.selectExpr("node", "1", "coalesce(leaf_influence, 1)")
    return (
        internal_nodes.join(ranks, "number")
        .select("node", "degree", "influence")
        .union(leaf_ranks)
    )
