"""Spherical k-means on a bounded sample, for models that represent data with a few centroids."""

import numpy as np

_ITERATIONS = 12
_BATCH_ROWS = 2048


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the centroid with the largest dot product for each row."""
    batch_starts = range(0, max(len(vectors), 1), _BATCH_ROWS)
    batch_scores = (
        vectors[start : start + _BATCH_ROWS] @ centroids.T for start in batch_starts
    )
    return np.concatenate([scores.argmax(axis=1) for scores in batch_scores])


def spherical_kmeans(vectors: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Fit at most ``count`` unit-length centroids to unit vectors, dropping empty clusters."""
    initial_indices = np.random.default_rng(seed).permutation(len(vectors))[:count]
    centroids = vectors[initial_indices]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        for vector, cluster in zip(
            vectors, nearest_centroid(vectors, centroids).tolist()
        ):
            sums[cluster] += vector
        centroids = normalize_rows(sums[sums.any(axis=1)]) if sums.any() else centroids
    return centroids
