"""Pairwise comparison of byte vectors within blocks, without materializing all pairs as rows.

A block that is too large for one task is split into tiles, and each tile pair is compared
independently. Only matching pairs are emitted.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom import settings
from clientloom.functions import pixels
from clientloom.operators.skew import with_group_aggregates

_PAIRS_PER_CHUNK = 1 << 21
_MATCHES_PER_BATCH = 10_000
_TILE_PAIR_KEY = ["block", "low", "high"]

# Takes two matrices of vectors and returns a score or a boolean for each pair of rows.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]
# A tile's keys in ascending order, and the corresponding vectors.
Tile = tuple[np.ndarray, np.ndarray]


def drop_singleton_blocks(entries: DataFrame) -> DataFrame:
    """Add ``block_size`` and drop every ``block`` that has only one entry."""
    return with_group_aggregates(entries, ["block"], block_size=F.count("*")).filter(
        "block_size > 1"
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (pair key, tile, keys, vectors) per run of rows with the same pair key and tile."""
    for batch in filter(len, batches):
        *group_cols, keys, vectors = (
            col.to_numpy(zero_copy_only=False) for col in batch.columns
        )
        is_boundary = np.logical_or.reduce([col[1:] != col[:-1] for col in group_cols])
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            *pair_key, tile = (col[start] for col in group_cols)
            yield pair_key, tile, keys[start:end], vectors[start:end]


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], prepare: Callable
) -> Iterator[list[Tile]]:
    for (_, low, high), pair_runs in groupby(_runs(batches), itemgetter(0)):
        tiles = []
        for _, tile_runs in groupby(pair_runs, itemgetter(1)):
            keys, vectors = map(np.concatenate, list(zip(*tile_runs))[2:])
            tiles.append((keys, prepare(pixels.to_matrix(vectors))))
        yield from [tiles * 2] if low == high else permutations(tiles, 2)


def _match_tiles(
    tile: Tile, other_tile: Tile, measure: Measure, threshold: float, first_only: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    (keys, vectors), (other_keys, other_vectors) = tile, other_tile
    bounds = np.searchsorted(other_keys, keys)
    step = _PAIRS_PER_CHUNK // len(other_vectors) + 1
    for start in range(np.searchsorted(bounds, 1), len(keys), step):
        chunk_bounds = bounds[start : start + step]
        scores = measure(
            vectors[start : start + step], other_vectors[: chunk_bounds[-1]]
        )
        matches = (scores >= threshold) & (
            np.arange(chunk_bounds[-1]) < chunk_bounds[:, None]
        )
        if first_only:
            rows = np.flatnonzero(matches.any(axis=1))
            columns = matches.argmax(axis=1)[rows]
        else:
            rows, columns = np.nonzero(matches)
        if len(rows):
            yield other_keys[columns], keys[start + rows], scores[rows, columns].astype(
                float
            )


def _to_record_batch(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(np.concatenate, zip(*chunks))), ["earlier", "later", "measure"]
    )


def match_within_blocks(
    entries: DataFrame,
    measure: Measure,
    threshold: float = 1,
    first_only: bool = False,
    prepare: Callable = np.asarray,
) -> DataFrame:
    """Return the pairs within each block whose measure is true or at least ``threshold``.

    Entries have a ``block``, its ``block_size``, a string ``key`` and a short ``vector`` whose
    length is constant within a block. Matches have an ``earlier`` key, a ``later`` key and their
    ``measure``, computed with the later vector as the first argument. ``first_only`` keeps only a
    later key's first match in each tile. ``prepare`` preprocesses each tile's matrix of vectors.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for tiles in _tile_pairs(batches, prepare):
            for matches in _match_tiles(*tiles, measure, threshold, first_only):
                buffer.append(matches)
                if (count := count + len(matches[0])) >= _MATCHES_PER_BATCH:
                    yield _to_record_batch(buffer)
                    buffer, count = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    spark = entries.sparkSession
    return (
        entries.withColumn(
            "tiles", F.ceil(F.col("block_size") / settings.tile_rows(spark))
        )
        .withColumn("tile", F.pmod(F.xxhash64("key"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(*_TILE_PAIR_KEY, "tile", "key", "vector")
        .repartition(settings.shuffle_partitions(spark), *_TILE_PAIR_KEY)
        .sortWithinPartitions(*_TILE_PAIR_KEY, "tile", "key")
        .mapInArrow(match_partition, "earlier string, later string, measure double")
    )
