"""Compact image feature vectors and functions for comparing them."""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

THUMBNAIL_SIDE = 8
STRIP_PIXELS = 1 << 21
_GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2
_PROFILE_SAMPLES, _PROFILE_SUMS = 32, 31
_PREFILTER_POSITIONS = 8
_MAX_BATCH_VALUES = 1 << 22


def rows_per_strip(width: int) -> int:
    """Return the strip height for an image width, aligned to the eight-row interlacing pattern."""
    return 8 * max(1, STRIP_PIXELS // width // 8)


class Picture(NamedTuple):
    """An image stored as ``strips`` of (rows, width, 3) BGR bytes, to be iterated only once."""

    height: int
    width: int
    strips: Iterable[np.ndarray]

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Create a ``Picture`` from an in-memory pixel array."""
        height, width, _ = values.shape
        step = rows_per_strip(width)
        return cls(
            height, width, [values[top : top + step] for top in range(0, height, step)]
        )

    def placed_strips(self) -> Iterator[tuple[int, np.ndarray]]:
        """Return an iterator of (first row index, strip) pairs."""
        return zip(itertools.count(0, rows_per_strip(self.width)), self.strips)


def _sample_positions(picture: Picture, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and in-row offsets spread across the image, based only on its size."""
    size = 3 * picture.height * picture.width
    stride = next(
        n
        for n in itertools.count(int(size * _GOLDEN_RATIO_CONJUGATE))
        if math.gcd(n, size) == 1
    )
    return np.divmod(np.arange(count) * stride % size, 3 * picture.width)


def _sample_strip(
    values: np.ndarray, positions: tuple, top: int, strip: np.ndarray
) -> None:
    rows, offsets = positions
    in_strip = (rows >= top) & (rows < top + len(strip))
    values[in_strip] = strip.reshape(len(strip), -1)[
        rows[in_strip] - top, offsets[in_strip]
    ]


def scattered(picture: Picture, count: int) -> np.ndarray:
    """Sample ``count`` channel values from across the image."""
    samples = np.zeros(count, np.uint8)
    positions = _sample_positions(picture, count)
    for top, strip in picture.placed_strips():
        _sample_strip(samples, positions, top, strip)
    return samples


def brightness_profile(picture: Picture) -> np.ndarray:
    """Return an int64 feature vector whose elements never decrease when a pixel gets brighter.

    Sampled values distinguish unrelated images, and sums of every 31st value distinguish
    near-duplicates.
    """
    samples = np.zeros(_PROFILE_SAMPLES, np.int64)
    sums = np.zeros(_PROFILE_SUMS, np.int64)
    positions = _sample_positions(picture, _PROFILE_SAMPLES)
    for top, strip in picture.placed_strips():
        _sample_strip(samples, positions, top, strip)
        padded = np.append(strip, np.zeros(-strip.size % _PROFILE_SUMS, np.uint8))
        sums += padded.reshape(-1, _PROFILE_SUMS).sum(axis=0, dtype=np.int64)
    return np.append(samples, sums)


def _downsampling_weights(length: int, positions: np.ndarray) -> np.ndarray:
    """Weight ``positions`` on an axis of ``length`` pixels by overlap with each thumbnail cell."""
    cell_size = length / THUMBNAIL_SIDE
    coverage = (np.arange(THUMBNAIL_SIDE + 1)[:, None] * cell_size - positions).clip(
        0.0, 1.0
    )
    return (coverage[1:] - coverage[:-1]) / cell_size


def thumbnail(picture: Picture) -> np.ndarray:
    """Resize the image to a small square so that images of any size can be compared."""
    column_weights = _downsampling_weights(picture.width, np.arange(picture.width)).T
    scaled = sum(
        _downsampling_weights(picture.height, top + np.arange(len(strip)))
        @ strip.transpose(2, 0, 1)
        @ column_weights
        for top, strip in picture.placed_strips()
    )
    return scaled.round().astype(np.uint8)


def difference_range(one: Picture, other: Picture) -> tuple[int, int]:
    """Return the minimum and maximum of the element-wise ``other - one`` for same-size images."""
    differences = (
        np.subtract(b, a, dtype=np.int16) for a, b in zip(one.strips, other.strips)
    )
    minima, maxima = zip(
        *((int(strip.min()), int(strip.max())) for strip in differences)
    )
    return min(minima), max(maxima)


def to_matrix(vectors: Sequence[bytes]) -> np.ndarray:
    """Stack equal-length byte vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors), np.uint8).reshape(len(vectors), -1)


def standardised(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to zero mean and unit norm to factor out brightness and contrast.

    Constant vectors become zero vectors.
    """
    centred = vectors - vectors.mean(axis=-1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=-1, keepdims=True).clip(1e-9)


def _within_bounds(
    lower: np.ndarray, upper: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """For each row of bounds, return a mask of the ``others`` that are in bounds at every position.

    The first few positions act as a prefilter; after that, only remaining candidates are checked.
    """
    mask = np.ones((len(lower), len(others)), bool)
    for low, high, values in zip(
        lower.T, upper.T, others[:, :_PREFILTER_POSITIONS].T.copy()
    ):
        mask &= (low[:, None] <= values) & (values <= high[:, None])
    (rows, columns), offset = np.nonzero(mask), _PREFILTER_POSITIONS
    while len(rows) and offset < others.shape[1]:
        positions = slice(
            offset, min(2 * offset, offset + _MAX_BATCH_VALUES // len(rows) + 1)
        )
        values = others[columns, positions]
        in_bounds = (
            (lower[rows, positions] <= values) & (values <= upper[rows, positions])
        ).all(axis=1)
        mask[rows, columns] = in_bounds
        rows = rows[in_bounds]
        columns = columns[in_bounds]
        offset = positions.stop
    return mask


def no_brighter(profiles: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each brightness profile, return a mask of the ``others`` with no greater element."""
    upper = profiles.view(np.int64)
    return _within_bounds(np.zeros_like(upper), upper, others.view(np.int64))


def close(vectors: np.ndarray, others: np.ndarray, tolerance: int) -> np.ndarray:
    """For each vector, return a mask of the ``others`` within ``tolerance`` at every position."""
    bounds = (
        (vectors.astype(int) + shift).clip(0, 255) for shift in (-tolerance, tolerance)
    )
    return _within_bounds(*(bound.astype(np.uint8) for bound in bounds), others)


def correlations(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise correlations of ``vectors`` and ``others``, both already standardised."""
    return vectors @ others.T
