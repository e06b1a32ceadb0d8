"""Multi-source shortest paths: find the nearest source for every node.

Distributed breadth-first search (BFS) costs a few Spark jobs per hop. This is efficient for the
first hops, which visit most nodes, but not for the long tail. The unvisited subgraph is therefore
periodically split into connected components, and any that fit in a task are finished by local BFS.

Only edges with an unvisited endpoint are retained. A frontier edge has that endpoint as ``dst``
and carries the ``source`` from which its ``src`` was reached. Each hop only joins the frontier to
the retained edges, which are rematerialized once half of them have been traversed.
"""

import math
from collections import defaultdict, deque
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom import settings
from clientloom.graph.components import connected_components
from clientloom.graph.edges import join_endpoint_values, deduplicate_edges
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join, with_group_aggregates
from clientloom.sources.collections import empty_dataframe, union_all
from clientloom.sources.schemas import INT, STRING, schema
from clientloom.sources.scratch import RollingStagedTable, stage, stage_with_metrics

HOPS_BEFORE_FIRST_SPLIT = 3


def _materialize_edges(
    staging_table: RollingStagedTable, edges: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    return staging_table.stage(
        lambda: edges, edges=F.count("*"), frontier=F.count("source")
    )


def _expand_frontier(
    unvisited_edges: DataFrame, layers: list[DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the next BFS layer, with counts of new nodes and traversed edge endpoints.

    The graph is undirected, so any previously visited neighbour is in one of the last two layers.
    """
    adjacency = unvisited_edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (origin, node)"
    )
    outgoing_edges = skew_aware_join(
        adjacency, layers[-1].toDF("origin", "source"), ["origin"], "node"
    )
    visited = union_all(layers[-2:]).select("node")
    grouped_by_node = (
        outgoing_edges.drop("origin")
        .unionByName(visited, allowMissingColumns=True)
        .groupBy("node")
    )
    is_new = F.bool_and(F.isnotnull("source")).alias("is_new")
    nodes = grouped_by_node.agg(
        F.min("source").alias("source"), F.count("source").alias("ends"), is_new
    )
    nodes, counts = stage_with_metrics(
        nodes, nodes=F.count_if("is_new"), ends=F.sum("ends")
    )
    return nodes.filter("is_new").select("node", "source"), counts


def _still_open(edges: DataFrame) -> DataFrame:
    """Keep edges with an unvisited endpoint. An endpoint's value is its source, or null if unvisited."""
    return edges.filter("src_value IS NULL OR dst_value IS NULL").selectExpr(
        "if(dst_value IS NULL, src, dst) AS src",
        "if(dst_value IS NULL, dst, src) AS dst",
        "coalesce(src_value, dst_value) AS source",
    )


def _partition_into_subgraphs(edges: DataFrame) -> DataFrame:
    """Label each edge with its ``dst`` component as ``piece``, and drop unreachable components."""
    labels = connected_components(edges.filter("source IS NULL")).toDF(
        "dst", "component"
    )
    labelled_edges = skew_aware_join(edges, labels, ["dst"], "src", "left")
    subgraphs = stage_if_large(
        labelled_edges.selectExpr(*edges.columns, "coalesce(component, dst) AS piece")
    )
    aggregates = {"piece_edges": F.count("*"), "entrances": F.count("source")}
    return with_group_aggregates(subgraphs, ["piece"], **aggregates).filter(
        "entrances > 0"
    )


def _run_local_search(edges: pa.Table) -> pa.Table:
    """Run an in-memory BFS from the frontier. Sorting the queue breaks ties by smallest source."""
    neighbours = defaultdict(list)
    queue = []
    visited = {}
    for src, dst, source in zip(
        *edges.select(["src", "dst", "source"]).to_pydict().values()
    ):
        if source is None:
            neighbours[src].append(dst)
            neighbours[dst].append(src)
        else:
            queue.append((source, dst, 1))
    queue = deque(sorted(queue))
    while queue:
        source, node, hops = queue.popleft()
        if node not in visited:
            visited[node] = {"node": node, "source": source, "hops": hops}
            queue.extend(
                (source, neighbour, hops + 1) for neighbour in neighbours.pop(node, ())
            )
    schema = pa.schema({"node": pa.string(), "source": pa.string(), "hops": pa.int32()})
    return pa.Table.from_pylist(list(visited.values()), schema)


def _search_subgraphs(edges: DataFrame, num_tasks: int, hop_offset: int) -> DataFrame:
    """Hash size-bounded subgraphs into ``num_tasks`` buckets and finish each with a local BFS."""
    return (
        edges.withColumn("lane", F.pmod(F.xxhash64("piece"), F.lit(num_tasks)))
        .groupBy("lane")
        .applyInArrow(_run_local_search, "node string, source string, hops int")
        .withColumn("hops", F.col("hops") + hop_offset)
    )


def find_nearest_sources(
    edges: DataFrame, get_source_name: Callable[[str], Column]
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``get_source_name`` maps a node column to the source name, or null for non-source nodes.
    Ties are broken by smallest source name. Source nodes are excluded from the result.
    """
    source_columns = {
        f"{endpoint}_value": get_source_name(endpoint) for endpoint in ("src", "dst")
    }
    staging_table = RollingStagedTable()
    edges, counts = _materialize_edges(
        staging_table, _still_open(deduplicate_edges(edges).withColumns(source_columns))
    )
    results = [
        empty_dataframe(
            edges.sparkSession, schema(node=STRING, source=STRING, hops=INT)
        )
    ]
    max_task_rows = settings.max_task_rows(edges.sparkSession)
    hops, next_split_hop = 0, HOPS_BEFORE_FIRST_SPLIT
    while counts["frontier"]:
        unvisited_edges = edges.filter("source IS NULL")
        frontier_by_node = edges.filter("source IS NOT NULL").groupBy(
            F.col("dst").alias("node")
        )
        layers = [stage(frontier_by_node.agg(F.min("source").alias("source")))]
        num_remaining = counts["edges"] - counts["frontier"]
        while (
            num_remaining > max(counts["edges"] / 2, max_task_rows)
            and hops + len(layers) < next_split_hop
        ):
            layer, layer_counts = _expand_frontier(unvisited_edges, layers)
            layers.append(layer)
            num_remaining = (
                num_remaining - layer_counts["ends"] / 2 if layer_counts["nodes"] else 0
            )
        for hops, layer in enumerate(layers, hops + 1):
            results.append(layer.withColumn("hops", F.lit(hops)))
        remaining_edges = _still_open(
            join_endpoint_values(unvisited_edges, union_all(layers), "left")
        )
        edges, counts = _materialize_edges(staging_table, remaining_edges)

        num_tasks = math.ceil(counts["edges"] / max_task_rows)
        if num_tasks == 1:
            results.append(
                _search_subgraphs(
                    edges.withColumn("piece", F.lit("rest")), num_tasks, hops
                )
            )
            break
        if counts["frontier"] and hops == next_split_hop:
            next_split_hop *= 2
            subgraphs, _ = staging_table.stage(
                partial(_partition_into_subgraphs, edges), edges=F.count("*")
            )
            fits_in_task = F.col("piece_edges") <= max_task_rows
            results.append(
                stage(
                    _search_subgraphs(subgraphs.filter(fits_in_task), num_tasks, hops)
                )
            )
            edges, counts = _materialize_edges(
                staging_table, subgraphs.filter(~fits_in_task).select(edges.columns)
            )
    return union_all(results)
