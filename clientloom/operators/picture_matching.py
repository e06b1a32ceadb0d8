"""Pixel-wise matching of same-size images: brightness dominance and near-duplicate detection.

Compact signatures generate candidate pairs with no false negatives. Only those are compared in full.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom import settings
from clientloom.functions import pixels
from clientloom.functions.values import fingerprint
from clientloom.operators.duplicates import (
    NAME_COLUMNS,
    same_name_candidates_with_images,
)
from clientloom.operators.pictures import IMAGE_KEY, decoded, with_differences
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join, with_group_aggregates
from clientloom.operators.tiles import drop_singleton_blocks, match_within_blocks
from clientloom.sources.collections import union_all
from clientloom.sources.scratch import stage, stage_with_metrics

# Near-duplicate grid: number of channel values used as axes, and cell width in units of tolerance.
GRID_DIMENSIONS = 24
CELL_WIDTH = 16
# Number of values sampled per image, and the dimensions used to split oversized cells in each round.
SAMPLE_DIMENSIONS = 256
SPLIT_DIMENSIONS = [
    range(start, start + 4) for start in range(GRID_DIMENSIONS, 3 * GRID_DIMENSIONS, 4)
]


def _check_dominance(
    candidates: DataFrame, distinct_images: DataFrame, files: DataFrame
) -> DataFrame:
    """Return key pairs with their ``block`` and ``is_darker``: no ``earlier`` pixel is brighter."""
    pairs = stage(candidates.select("earlier", "later"))
    earlier_urls = distinct_images.selectExpr("key AS earlier", "url AS url_a")
    later_urls = distinct_images.selectExpr("key AS later", "url AS url_b", "block")
    url_pairs = skew_aware_join(pairs, earlier_urls, ["earlier"], "later").join(
        later_urls.hint("merge"), "later"
    )
    differences = with_differences(url_pairs, files)
    return stage(
        differences.selectExpr("earlier", "later", "block", "least >= 0 AS is_darker")
    )


def _find_first_darker(distinct_images: DataFrame, files: DataFrame) -> DataFrame:
    """Map each ``key`` to ``taken_by``, the smallest earlier key in its block with no brighter pixel.

    An image's first candidate almost always matches, so the rest are only compared if it fails.
    """
    candidates = match_within_blocks(
        distinct_images, pixels.no_brighter, first_only=True
    )
    first_candidates = candidates.groupBy("later").agg(
        F.min("earlier").alias("earlier")
    )
    checked_pairs = _check_dominance(first_candidates, distinct_images, files)
    if not (false_positives := checked_pairs.filter("NOT is_darker")).isEmpty():
        retry_blocks = false_positives.select("block").distinct()
        retry_images = skew_aware_join(
            distinct_images, retry_blocks, ["block"], "key", "left_semi"
        )
        retry_pairs = match_within_blocks(retry_images, pixels.no_brighter).join(
            false_positives, "later", "left_semi"
        )
        checked_pairs = checked_pairs.union(
            _check_dominance(retry_pairs, distinct_images, files)
        )
    matches_by_key = checked_pairs.filter("is_darker").groupBy(
        F.col("later").alias("key")
    )
    return matches_by_key.agg(F.min("earlier").alias("taken_by"))


def dominance_groups(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Greedily group each candidate, by ascending id, with later ones whose image is no darker.

    The relation is transitive, so no iteration is needed: a customer's leader is the smallest id
    with the same name and image size whose image has no brighter pixel. Identical images are
    compared only once.
    """
    members = stage(
        same_name_candidates_with_images(customers, files, pixels.brightness_profile)
    )
    block_key = fingerprint(*NAME_COLUMNS, "height", "width").alias("block")
    distinct_images = members.filter("_id = key").select(
        block_key, "key", "url", "vector"
    )
    darker_matches = _find_first_darker(
        stage_if_large(drop_singleton_blocks(distinct_images)), files
    )
    with_leaders = skew_aware_join(
        members.select("_id", "key"), darker_matches, ["key"], "_id", "left"
    ).selectExpr(
        "_id AS customer_id",
        "coalesce(taken_by, key) AS leader_id",
        "taken_by IS NULL AS identical",
    )
    with_group_sizes = with_group_aggregates(
        stage_if_large(with_leaders), ["leader_id"], size=F.count("*")
    )
    return with_group_sizes.filter("size > 1").select(with_leaders.columns)


def _grid_cells(samples: pa.Array, tolerance: int, seed: int) -> pa.Array:
    """Hash every grid cell each sample can reach if its values increase by up to ``tolerance``."""
    cell_width = CELL_WIDTH * max(tolerance, 1)
    rng = np.random.default_rng(seed)
    shifts = rng.integers(cell_width, size=GRID_DIMENSIONS)
    hash_weights = rng.integers(2**56, size=GRID_DIMENSIONS)
    values = pixels.to_matrix(samples.to_pylist())[:, :GRID_DIMENSIONS] + shifts
    sample_ids = np.arange(len(values))
    cells = values // cell_width @ hash_weights
    for crosses_boundary, weight in zip(
        (values % cell_width + tolerance >= cell_width).T, hash_weights
    ):
        copy_mask = crosses_boundary[sample_ids]
        sample_ids = np.r_[sample_ids, sample_ids[copy_mask]]
        cells = np.r_[cells, cells[copy_mask] + weight]
    offsets = np.r_[0, np.bincount(sample_ids).cumsum()]
    return pa.ListArray.from_arrays(offsets, cells[sample_ids.argsort()])


def _split_blocks(entries: DataFrame, dimensions: range, tolerance: int) -> DataFrame:
    """Split each block around its mean along each of ``dimensions`` that has enough variance.

    As in the grid, a value within ``tolerance`` below a split point is replicated to both sides.
    """
    values = {
        dim: F.conv(F.hex(F.substring("vector", dim + 1, 1)), 16, 10).cast("int")
        for dim in dimensions
    }
    means = {f"mean_{dim}": F.avg(value) for dim, value in values.items()}
    stddevs = {f"spread_{dim}": F.stddev_pop(value) for dim, value in values.items()}
    split_entries = with_group_aggregates(entries, ["block"], **means, **stddevs)
    for dim, value in values.items():
        is_splittable = F.col(f"spread_{dim}") > 0.8 * tolerance
        split_point = F.when(
            is_splittable, F.col(f"mean_{dim}") + tolerance / 2
        ).otherwise(0)
        sides = F.sequence(
            (value >= split_point).cast("int"),
            (value + tolerance >= split_point).cast("int"),
        )
        split_entries = split_entries.withColumn(f"side_{dim}", F.explode(sides))
    block_key = fingerprint("block", *(f"side_{dim}" for dim in dimensions)).alias(
        "block"
    )
    return stage(split_entries.select(block_key, "key", "vector"))


def split_oversized_blocks(entries: DataFrame, tolerance: int) -> DataFrame:
    """Drop singleton blocks and split oversized ones until they fit or the dimensions run out.

    Pale or low-contrast images cluster in a few cells of a fixed grid, so splits are data-driven.
    """
    is_oversized = F.col("block_size") > 4 * math.isqrt(
        settings.max_slice_rows(entries.sparkSession)
    )
    finished_blocks = []
    for dimensions in [*SPLIT_DIMENSIONS, None]:
        entries, metrics = stage_with_metrics(
            drop_singleton_blocks(entries), crowded=F.count_if(is_oversized)
        )
        if not metrics["crowded"] or dimensions is None:
            break
        finished_blocks.append(entries.filter(~is_oversized))
        entries = _split_blocks(entries.filter(is_oversized), dimensions, tolerance)
    return union_all([*finished_blocks, entries])


def find_near_duplicate_images(files: DataFrame, tolerance: int) -> DataFrame:
    """Return all pairs of distinct, same-size images whose pixels differ by at most ``tolerance``.

    Images are bucketed into a grid by a few sampled values, and those near a cell's upper boundary
    are replicated to the next cell. Two near-duplicates therefore always share the cell of their
    element-wise maximum, at a cost of about four cells per image. The grid offset is seeded by a
    hash of all images, so that no image can be crafted to lie on many boundaries.
    """
    distinct_images, metrics = stage_with_metrics(
        decoded(files, partial(pixels.scattered, count=SAMPLE_DIMENSIONS))
        .filter("digest IS NOT NULL")
        .groupBy(*IMAGE_KEY, "vector")
        .agg(F.min("url").alias("url")),
        seed=F.bit_xor(F.crc32("digest")),
    )
    grid_cells_udf = F.arrow_udf(
        lambda v: _grid_cells(v, tolerance, metrics["seed"]), "array<bigint>"
    )
    bucketed = distinct_images.withColumn("cell", F.explode(grid_cells_udf("vector")))
    block_key = (
        F.concat_ws(" ", "cell", "height", "width").cast("binary").alias("block")
    )
    entries = stage_if_large(
        bucketed.select(block_key, F.col("url").alias("key"), "vector")
    )
    is_close = partial(pixels.close, tolerance=tolerance)
    sample_matches = match_within_blocks(
        split_oversized_blocks(entries, tolerance), is_close
    )
    candidates = sample_matches.selectExpr(
        "earlier AS url_a", "later AS url_b"
    ).distinct()
    return (
        with_differences(candidates, files)
        .selectExpr("url_a", "url_b", "greatest(-least, most) AS max_difference")
        .filter(F.col("max_difference") <= tolerance)
    )
