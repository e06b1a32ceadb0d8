"""Test nearest-neighbour vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from clientloom.llm import dimension_scan
from clientloom.llm.centroids import normalize_rows
from clientloom.llm.neighbours import build_index
from clientloom.llm.queries import nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support.rows import assert_same_rows, read_rows, rows_of

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_vectors_df(spark, rows: list[tuple]):
    records = [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, VECTOR_SCHEMA))
    )


def cosine_similarity(left: list, right: list) -> float:
    return math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))


def brute_force_knn(vectors: dict, query_ids: range, k: int) -> list[dict]:
    neighbours = []
    for query_id in query_ids:
        candidates = sorted(
            (-cosine_similarity(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1):
            neighbours.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return neighbours


def recall(actual: list[dict], expected: list[dict]) -> float:
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_recall_and_scores_on_sample(spark, large_sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(large_sample, "embeddings")
    }
    expected = brute_force_knn(vectors, range(0, len(vectors), 50), 5)
    actual = rows_of(nearest_neighbours(spark, large_sample))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    exact_scores = [
        cosine_similarity(vectors[row["query_id"]], vectors[row["vec_id"]])
        for row in actual
    ]
    assert [row["score"] for row in actual] == pytest.approx(exact_scores, abs=1e-14)


def test_splits_duplicate_vectors_across_cells_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(12, 40))[rng.integers(12, size=900)]
        + rng.normal(size=(900, 40)) / 3
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_vectors_df(spark, list(vectors.items()))
    index = build_index(df, tile_rows=20)
    queries = df.filter("vec_id % 10 = 0")
    cells = [cell["vec_ids"] for cell in rows_of(index.cells)]
    assert sorted(sum(cells, [])) == list(vectors) and max(map(len, cells)) < 50
    expected = brute_force_knn(vectors, range(0, 900, 10), 5)
    actual = rows_of(index.search(queries, 5))
    assert_same_rows(index.exact_search(queries, 5), expected)
    assert recall(actual, expected) >= 0.9
    assert_same_rows(
        *([r for r in rows if r["query_id"] % 3 == 0] for rows in (actual, expected))
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [3e150, 3e150], 2: [-1.0, 0.0], 3: [0.0, 1e-150]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    edge_case_rows = [
        *enumerate(invalid, 10),
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [5.0, 5.0]),
    ]
    df = create_vectors_df(spark, [*valid.items(), *edge_case_rows])
    assert_same_rows(build_index(df).search(df, 5), brute_force_knn(valid, range(4), 5))


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(create_vectors_df(spark, []))
        .search(create_vectors_df(spark, [(1, [1.0])]), 5)
        .isEmpty()
    )


def test_prunes_distant_candidates_after_first_block(monkeypatch):
    active_pair_counts = []
    original_add_distances = dimension_scan._add_distances

    def add_distances_spy(distances, active_mask, left, right):
        active_pair_counts.append(active_mask.sum())
        original_add_distances(distances, active_mask, left, right)

    monkeypatch.setattr(dimension_scan, "_add_distances", add_distances_spy)
    rng = np.random.default_rng(2)
    cell = normalize_rows(rng.normal(size=(500, 64))).astype(np.float32)
    queries = normalize_rows(cell[:20] + rng.normal(size=(20, 64)) / 40).astype(
        np.float32
    )
    blocks = (np.split(matrix, 4, axis=1) for matrix in (queries, cell))
    candidate_mask = np.ones((20, 500), bool)
    initial_bounds = np.full(20, np.inf)
    query_indices, candidate_indices = dimension_scan.scan_cell(
        *blocks, candidate_mask, initial_bounds, 1, 2.1
    )
    assert query_indices.tolist() == candidate_indices.tolist() == list(range(20))
    assert active_pair_counts[1] < active_pair_counts[0] / 100
