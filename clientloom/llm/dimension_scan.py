"""Scan one cell of vectors using adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the first d of D dimensions account for about d / D of a squared distance.
A partial distance can therefore test the hypothesis that a candidate is within the query's current
bound. Each block of columns is read only for candidates that have not yet been pruned.
"""

from collections.abc import Sequence

import numpy as np

from clientloom.llm.batches import run_starts

# Allowance for float32 rounding error in a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-5
# Above this fraction of live pairs, a dense matrix product is cheaper than gathering the pairs.
_DENSITY_THRESHOLD = 0.05
_MAX_BATCH_VALUES = 1 << 21


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, pairs: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute dot products for the given row pairs. Results do not depend on row position."""
    left_indices, right_indices = pairs
    dot_products = np.zeros(len(left_indices), left.dtype)
    batch_size = _MAX_BATCH_VALUES // left.shape[1] + 1
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            left[left_indices[batch]] * right[right_indices[batch]]
        ).sum(axis=1)
    return dot_products


def _add_distances(
    total: np.ndarray, live: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Add one block's squared distances to ``total`` in place, for at least the ``live`` pairs."""
    left_sq_norms, right_sq_norms = (
        np.einsum("ij,ij->i", block, block) for block in (left, right)
    )
    if np.count_nonzero(live) > _DENSITY_THRESHOLD * live.size:
        total += left_sq_norms[:, None] + right_sq_norms - 2 * left @ right.T
    else:
        pairs = left_indices, right_indices = np.nonzero(live)
        total[pairs] += (
            left_sq_norms[left_indices]
            + right_sq_norms[right_indices]
            - 2 * paired_dot_products(left, right, pairs)
        )


def _initial_distance_bounds(
    queries: Sequence[np.ndarray],
    cell: Sequence[np.ndarray],
    partial_distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's maximum full distance over its top-k candidates by partial distance."""
    top_candidates = np.argpartition(partial_distances, k - 1, axis=1)[:, :k]
    pairs = np.repeat(np.arange(len(partial_distances)), k), top_candidates.ravel()
    distances = 2 - 2 * sum(
        paired_dot_products(*blocks, pairs) for blocks in zip(queries, cell)
    )
    return (
        np.where(np.isinf(partial_distances[pairs]), np.inf, distances)
        .reshape(-1, k)
        .max(axis=1)
    )


def scan_cell(
    queries: Sequence[np.ndarray],
    cell: Sequence[np.ndarray],
    candidate_mask: np.ndarray,
    bounds: np.ndarray,
    k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of each query's top-k unpruned candidates.

    ``queries`` and ``cell`` are rotated unit vectors split into column blocks. ``candidate_mask``
    selects the pairs to evaluate, and ``bounds`` holds upper bounds on squared distance. A larger
    ``significance`` prunes later and improves recall. All ties with the k-th pair are returned.
    """
    live = candidate_mask.copy()
    partial_distances = np.where(candidate_mask, np.float32(0), np.float32(np.inf))
    scanned_dims = 0
    total_dims = sum(block.shape[1] for block in cell)
    for left, right in zip(queries, cell):
        _add_distances(partial_distances, live, left, right)
        if not scanned_dims and len(right) > k and np.isinf(bounds).any():
            bounds = np.minimum(
                bounds, _initial_distance_bounds(queries, cell, partial_distances, k)
            )
        scanned_dims += right.shape[1]
        bound_scale = min(
            scanned_dims / total_dims * (1 + significance / scanned_dims**0.5) ** 2, 1
        )
        live &= (
            partial_distances
            <= (bound_scale * bounds + _ROUNDING_TOLERANCE).astype(np.float32)[:, None]
        )
    query_indices, candidate_indices = np.nonzero(live)
    distances = partial_distances[query_indices, candidate_indices]
    kth_distances = np.full(len(partial_distances), np.inf)
    is_kth = rank_within_groups(query_indices, distances) == k - 1
    kth_distances[query_indices[is_kth]] = distances[is_kth]
    is_top_k = distances <= kth_distances[query_indices] + _ROUNDING_TOLERANCE
    return query_indices[is_top_k], candidate_indices[is_top_k]


def rank_within_groups(groups: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based row number within its group, ordered by ``keys``."""
    order = np.lexsort((*reversed(keys), groups))
    starts = run_starts(groups[order])
    ranks = np.zeros(len(groups), np.int64)
    ranks[order] = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return ranks
