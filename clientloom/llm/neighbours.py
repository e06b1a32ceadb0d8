"""Approximate cosine nearest neighbour search using an IVF index with early abandoning.

Vectors are normalised, randomly rotated, and assigned to their nearest centroid's inverted list.
Each list is partitioned into *cells* of bounded size that store their vectors in column blocks, so
a skewed list just has more cells. Queries are likewise partitioned into *tiles* of bounded size.

A search first scans each query's nearest lists to get a distance bound, which then lets
:mod:`clientloom.llm.dimension_scan` prune most candidates in the farther lists early. The number
of probes is calibrated against brute force, since it depends on how clustered the vectors are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientloom.llm.batches import flatten_list_array
from clientloom.llm.centroids import nearest_centroid, spherical_kmeans, normalize_rows
from clientloom.llm.dimension_scan import (
    paired_dot_products,
    rank_within_groups,
    scan_cell,
)
from clientloom.sources.scratch import stage

BLOCK_COLUMNS = 16
# Limits on the centroid training sample: number of vectors and total number of values.
SAMPLE_VECTORS, SAMPLE_VALUES = 65_536, 1 << 23

_SAMPLE_PER_LIST = 16
_QUERY_BATCH_SIZE = 256
_EMPTY_PAIRS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_PAIRS_SCHEMA = "query_id long, vec_id long, score double, probe int"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(is_finite & F.exists(vector, lambda value: value != 0))
    return valid_df.select(F.col("vec_id").cast("long"), vector).dropna()


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaled by powers of two so squaring can't overflow."""
    values = flatten_list_array(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (normalize_rows(vectors) @ rotation).astype(np.float32)


def _split_column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors, range(BLOCK_COLUMNS, vectors.shape[1], BLOCK_COLUMNS), axis=1
    )


def _scan_tile(
    cell: pa.Table, queries: pa.Table, rotation: np.ndarray, k: int, significance: float
) -> Iterator[pa.Table]:
    """Yield each query's top k matches in a cell, scored exactly on the original vectors."""
    ids = flatten_list_array(cell["vec_ids"])
    block_bytes = cell["blocks"][0].as_py()
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1) for block in block_bytes
    ]
    originals = _to_scaled_matrix(cell["originals"][0].values)
    norms = np.linalg.norm(originals, axis=1)
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["query_id"].to_numpy()
        vectors = _to_scaled_matrix(batch["embedding"])
        query_blocks = _split_column_blocks(_normalize_and_rotate(vectors, rotation))
        allowed = query_ids[:, None] != ids
        bounds = batch["bound"].to_numpy()
        pairs = query_idx, vec_idx = scan_cell(
            query_blocks, blocks, allowed, bounds, k, significance
        )
        norm_products = np.linalg.norm(vectors, axis=1)[query_idx] * norms[vec_idx]
        scores = paired_dot_products(vectors, originals, pairs) / norm_products
        columns = {
            "query_id": query_ids[query_idx],
            "vec_id": ids[vec_idx],
            "score": scores,
        }
        table = pa.table(columns | {"probe": batch["probe"].take(query_idx)})
        yield table.filter(
            pa.array(rank_within_groups(query_idx, -scores, ids[vec_idx]) < k)
        )


def _count_partitions_per_list(
    df: DataFrame, target_rows: int, count_col: str
) -> DataFrame:
    """Count each list's partitions of about ``target_rows`` rows. Small enough to broadcast."""
    return F.broadcast(
        df.groupBy("list").agg(F.ceil(F.count("*") / target_rows).alias(count_col))
    )


def _hash_partition_id(key: str, count_col: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(count_col))


def _explode_partition_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(nearest_first)).filter(
        F.col("rank") <= k
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = vectors.filter(F.size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of vector ``cells`` and a broadcast ``model`` (rotation and centroids)."""

    cells: DataFrame
    model: Broadcast
    tile_rows: int

    @property
    def n_lists(self) -> int:
        return len(self.model.value[1])

    def _probes(self, queries: DataFrame, probes: range) -> DataFrame:
        """Pair each query with the lists whose centroid similarity rank is in ``probes``."""
        model = self.model

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rotation, centroids = model.value
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                    similarity = (
                        normalize_rows(_to_scaled_matrix(chunk["embedding"]))
                        @ rotation
                        @ centroids.T
                    )
                    list_ids = np.argsort(-similarity.round(9), axis=1, kind="stable")[
                        :, probes
                    ]
                    rows = chunk.take(np.repeat(np.arange(len(chunk)), len(probes)))
                    rows = rows.append_column(
                        "list", pa.array(list_ids.ravel(), pa.int32())
                    )
                    probe_ranks = pa.array(np.tile(probes, len(chunk)), pa.int32())
                    yield rows.append_column("probe", probe_ranks)

        schema = queries.withColumns(
            {"list": F.lit(0), "probe": F.lit(0)}
        ).schema.toNullable()
        return stage(queries.mapInArrow(route_queries, schema))

    def _scan(
        self, queries: DataFrame, probes: range, k: int, significance: float
    ) -> DataFrame:
        """Return each query's top k per probed cell. Each cogroup pairs one cell with one tile."""
        model, routed = self.model, self._probes(queries, probes)
        tile_counts = _count_partitions_per_list(routed, self.tile_rows, "tiles")
        routed = routed.join(tile_counts, "list").join(
            _count_partitions_per_list(self.cells, 1, "cells"), "list"
        )
        routed = routed.withColumns(
            {
                "cell": _explode_partition_ids("cells"),
                "tile": _hash_partition_id("query_id", "tiles"),
            }
        )
        cells = self.cells.join(tile_counts, "list").withColumn(
            "tile", _explode_partition_ids("tiles")
        )

        def scan_cogroup(cell: pa.Table, tile: pa.Table) -> pa.Table:
            if not len(cell) or not len(tile):
                return _EMPTY_PAIRS.append(pa.field("probe", pa.int32())).empty_table()
            return pa.concat_tables(
                _scan_tile(cell, tile, model.value[0], k, significance)
            )

        # Re-alias the columns to avoid ambiguous references, since both sides share lineage.
        keys = ["list", "cell", "tile"]
        left, right = (df.toDF(*df.columns).groupBy(*keys) for df in (cells, routed))
        return left.cogroup(right).applyInArrow(scan_cogroup, _PAIRS_SCHEMA)

    def _as_queries(self, df: DataFrame) -> DataFrame:
        queries = _deduplicate_vectors(
            filter_valid_vectors(df), len(self.model.value[0])
        )
        return stage(queries.toDF("query_id", "embedding")).withColumn(
            "bound", F.lit(math.inf)
        )

    def _brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        return _select_top_k(self._scan(queries, range(self.n_lists), k, math.inf), k)

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Scan all lists without pruning for the exact top k. Same schema as :meth:`search`."""
        neighbours = self._brute_force(self._as_queries(queries), k)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int
    ) -> int:
        """Estimate from a query sample how many lists must be probed to reach ``recall``."""
        ground_truth = self._brute_force(
            queries.orderBy(F.xxhash64("query_id")).limit(sample_size), k
        )
        return (
            math.ceil(ground_truth.agg(F.percentile("probe", recall)).first()[0] or 0)
            + 1
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_queries: int = 256,
        significance: float = 2.1,
    ) -> DataFrame:
        """Find the approximate top ``k`` for ``vec_id``, ``embedding`` rows, without self-matches.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision
        cosine similarity of the original vectors. Ties go to the smaller id. Queries are validated
        like indexed vectors; invalid queries and those with no candidates produce no rows.

        The number of probes is calibrated to reach ``recall`` against a brute-force search of
        ``sample_queries`` queries. ``significance`` controls the early-abandoning test.
        """
        queries = self._as_queries(queries)
        n_probes = self._probes_for(queries, k, recall, sample_queries)
        n_initial = math.ceil(math.sqrt(n_probes))
        matches = stage(
            _select_top_k(self._scan(queries, range(n_initial), k, significance), k)
        )
        bounds = matches.filter(F.col("rank") == k).selectExpr(
            "query_id", "2 - 2 * score AS bound"
        )
        bounded = queries.drop("bound").join(bounds.hint("merge"), "query_id")
        # Queries with fewer than k candidates in their nearest lists fall back to a full scan.
        unbounded = queries.join(bounds.hint("merge"), "query_id", "left_anti")
        matches = matches.drop("rank")
        for subset, stop in ((bounded, n_probes), (unbounded, self.n_lists)):
            if stop > n_initial and not subset.isEmpty():
                matches = matches.union(
                    self._scan(subset, range(n_initial, stop), k, significance)
                )
        return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame, tile_rows: int = 2048, seed: int = 0
) -> VectorIndex:
    """Index the n valid ``vec_id``, ``embedding`` rows into about sqrt(n) inverted lists.

    Centroids are fitted on a seeded sample limited by ``SAMPLE_VECTORS`` and ``SAMPLE_VALUES``.
    Cell size is limited to twice the average list size or ``tile_rows``, even with many identical
    vectors. Each cell is scanned against about ``tile_rows`` queries at a time.

    - Rows are dropped if the id is null, or the vector is null, zero, not of the most common
      dimension, or contains a null or non-finite value. With no valid rows the index is empty.
    - Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    valid_df = filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("dimensions")).count()
    dimensions, total = dimension_counts.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = _deduplicate_vectors(valid_df, dimensions)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    target_samples = 4 * _SAMPLE_PER_LIST * math.isqrt(total)
    max_samples = min(target_samples, SAMPLE_VECTORS, SAMPLE_VALUES // dimensions)
    sampling_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / 2**53
    sample = (
        valid_df.filter(sampling_key * total < 1.25 * max_samples)
        .orderBy(sampling_key)
        .limit(max_samples)
        .toArrow()
    )
    points = _normalize_and_rotate(
        _to_scaled_matrix(sample["embedding"]) if len(sample) else rotation, rotation
    )
    n_lists = max(1, min(math.isqrt(total), len(sample) // _SAMPLE_PER_LIST))
    model = spark.sparkContext.broadcast(
        (rotation, spherical_kmeans(points, n_lists, seed))
    )

    @F.arrow_udf("int")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        rotated = _normalize_and_rotate(_to_scaled_matrix(embeddings), model.value[0])
        return pa.array(nearest_centroid(rotated, model.value[1]), pa.int32())

    def build_cell(rows: pa.Table) -> pa.Table:
        blocks = _split_column_blocks(
            _normalize_and_rotate(_to_scaled_matrix(rows["embedding"]), model.value[0])
        )
        ids, originals = (
            pa.ListArray.from_arrays([0, len(rows)], rows[name].combine_chunks())
            for name in ("vec_id", "embedding")
        )
        cell = {"list": rows["list"][:1], "cell": rows["cell"][:1], "vec_ids": ids}
        return pa.table(
            cell | {"blocks": [[b.tobytes() for b in blocks]], "originals": originals}
        )

    assigned = stage(valid_df.withColumn("list", assign_list("embedding")))
    cell_rows = min(tile_rows, 2 * total // n_lists + 1)
    joined = assigned.join(
        _count_partitions_per_list(assigned, cell_rows, "cells"), "list"
    )
    by_cell = joined.withColumn("cell", _hash_partition_id("vec_id", "cells")).groupBy(
        "list", "cell"
    )
    vector_type = assigned.schema["embedding"].dataType.simpleString()
    cell_fields = (
        f"vec_ids array<long>, blocks array<binary>, originals array<{vector_type}>"
    )
    cells = by_cell.applyInArrow(build_cell, f"list int, cell long, {cell_fields}")
    return VectorIndex(stage(cells), model, tile_rows)
