"""Check that connected components bounds the rows buffered in Python without dropping edges."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientloom.graph import components


def with_buffer_limit(max_rows: int, step):
    """Wrap `step` so it fails if it reads more than `max_rows` rows without yielding a result."""

    def wrapper(batches):
        buffered_rows = 0

        def track_batches():
            nonlocal buffered_rows
            for batch in batches:
                buffered_rows += len(batch)
                assert buffered_rows <= max_rows
                yield batch

        for result in step(track_batches()):
            buffered_rows = 0
            yield result

    return wrapper


@pytest.mark.parametrize("step", ["_contract_edges", "_settle_claims"])
def test_large_partitions_are_not_fully_buffered(spark, monkeypatch, step):
    monkeypatch.setattr(
        components, step, with_buffer_limit(120_000, getattr(components, step))
    )
    num_partitions = spark.sparkContext.defaultParallelism
    num_hubs = 50
    num_nodes = 150_000 * num_partitions
    edges_df = spark.range(num_hubs, num_nodes, 1, num_partitions).selectExpr(
        "id AS src", f"id % {num_hubs} AS dst"
    )
    labels_df = components.connected_components(edges_df)
    component_sizes = (
        labels_df.groupBy(F.col("node") % num_hubs, "component").count().collect()
    )
    assert sorted(
        (hub, component_id % num_hubs, size)
        for hub, component_id, size in component_sizes
    ) == [(hub, hub, num_nodes // num_hubs) for hub in range(num_hubs)]


@pytest.mark.parametrize("count", [200_000, 200_001])
@pytest.mark.parametrize("batch_rows", [7_000, 1_000_000])
def test_chunking_preserves_edges_for_any_batch_size(count, batch_rows):
    edges = pa.table({"src": np.arange(count), "dst": np.arange(count) + count})
    chunks = list(components._contract_edges(iter(edges.to_batches(batch_rows))))
    assert max(map(len, chunks)) <= 200_000
    node_roots = pa.Table.from_batches(chunks).sort_by("node")
    assert np.array_equal(node_roots["node"], np.arange(2 * count))
    assert np.array_equal(node_roots["root"], np.arange(2 * count) % count)
