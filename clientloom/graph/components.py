"""Connected components by iterative graph contraction.

The state is a table of assignments (claims), each mapping a ``node`` to a candidate ``root``. At
each level, assignments are partitioned by node, and each task merges the roots that share a node.
This settles the node and leaves assignments only for the merged roots, a smaller instance of the
same problem. Root priority is re-randomized at each level, so the number of assignments shrinks
geometrically regardless of the graph's diameter.

Python holds one chunk of edges or assignments at a time, with a size independent of the graph and
its partitioning. A node has at most one assignment per chunk of the previous level, so high-degree
nodes cause no skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom import settings
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.schemas import BOOLEAN, schema
from clientloom.sources.scratch import stage_with_metrics

# Factorizing the nodes uses several times the memory of the rows and runs on all cores at once.
_CHUNK_ROWS = 100_000


def _find_component_roots(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest node index in the component of each of ``count`` nodes."""
    parents = np.arange(count)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents


def _factorize(arrays: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the arrays into distinct values, in order of appearance, and indices."""
    encoded = pa.concat_arrays(arrays).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _build_root_batch(
    nodes: pa.Array, roots: pa.Array, settled: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {"node": nodes, "root": roots, "settled": np.full(len(nodes), settled)}
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Regroup record batches of any size into chunks of at most ``_CHUNK_ROWS`` rows."""
    chunk, remaining_capacity = [], _CHUNK_ROWS
    for batch in batches:
        while len(batch) >= remaining_capacity:
            yield [*chunk, batch.slice(0, remaining_capacity)]
            batch = batch.slice(remaining_capacity)
            chunk = []
            remaining_capacity = _CHUNK_ROWS
        if len(batch):
            chunk.append(batch)
            remaining_capacity -= len(batch)
    if chunk:
        yield chunk


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        nodes, endpoints = _factorize(
            [batch[column] for column in ("src", "dst") for batch in chunk]
        )
        roots = _find_component_roots(*endpoints.reshape(2, -1), len(nodes))
        yield _build_root_batch(nodes, nodes.take(roots), settled=False)


def _settle_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if assignments := list(batches):
        nodes, node_indices = _factorize([batch["node"] for batch in assignments])
        roots, root_indices = _factorize([batch["root"] for batch in assignments])
        root_by_node = np.empty(len(nodes), np.int64)
        root_by_node[node_indices] = root_indices
        new_roots = _find_component_roots(
            root_indices, root_by_node[node_indices], len(roots)
        )
        yield _build_root_batch(
            nodes, roots.take(new_roots[root_by_node]), settled=True
        )
        merged = np.flatnonzero(np.bincount(new_roots)[new_roots] > 1)
        yield _build_root_batch(
            roots.take(merged), roots.take(new_roots[merged]), settled=False
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by an arbitrary member node."""
    spark = edges.sparkSession
    node_type = edges.schema["src"].dataType
    assignment_schema = schema(node=node_type, root=node_type, settled=BOOLEAN)
    unsettled_count = F.count_if(~F.col("settled"))
    contracted = edges.select("src", "dst").mapInArrow(
        _contract_edges, assignment_schema
    )
    assignments, metrics = stage_with_metrics(contracted, open=unsettled_count)
    levels = []
    min_partitions = spark.sparkContext.defaultParallelism
    rows_per_partition = min(settings.max_task_rows(spark), _CHUNK_ROWS)
    while True:
        num_partitions = max(
            min_partitions, math.ceil(metrics["open"] / rows_per_partition)
        )
        partitioned = (
            assignments.filter("NOT settled")
            .select("node", "root")
            .repartition(num_partitions, "node")
        )
        prioritized = partitioned.sortWithinPartitions(
            F.xxhash64("root", F.lit(len(levels)))
        )
        assignments, metrics = stage_with_metrics(
            prioritized.mapInArrow(_settle_claims, assignment_schema),
            open=unsettled_count,
        )
        levels.append(assignments.filter("settled").select("node", "root"))
        if num_partitions == 1 or not metrics["open"]:
            break
        min_partitions = 1

    labels = levels.pop()
    for level in reversed(levels):
        joined = skew_aware_join(
            level, labels.toDF("root", "final"), ["root"], "node", "left"
        )
        labels = stage_if_large(
            joined.selectExpr("node", "coalesce(final, root) AS root")
        )
    return labels.toDF("node", "component")
