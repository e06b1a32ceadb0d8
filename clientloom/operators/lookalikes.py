"""Find same-name customers whose avatars are the same image at a different size or brightness.

Images are resized to thumbnails and compared by correlation, which is invariant to brightness
and contrast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.functions import pixels
from clientloom.functions.values import fingerprint
from clientloom.graph.components import connected_components
from clientloom.operators.duplicates import (
    NAME_COLUMNS,
    same_name_candidates_with_images,
)
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import skew_aware_join, with_group_aggregates
from clientloom.operators.tiles import drop_singleton_blocks, match_within_blocks
from clientloom.sources.scratch import stage

# Locality-sensitive hashing (LSH): thumbnails are compared if they share a bucket in any band.
# The collision probability is ``RECALL`` at the similarity threshold, and higher above it.
BANDS = 32
RECALL = 0.999
_MAX_BITS_PER_BAND = 32


def bits_per_band(min_similarity: float) -> int:
    """Return the maximum number of random hyperplanes per band that still meets ``RECALL``."""
    bit_match_prob = 1 - math.acos(min_similarity) / math.pi
    min_band_prob = 1 - (1 - RECALL) ** (1 / BANDS)
    return max(
        num_bits
        for num_bits in range(_MAX_BITS_PER_BAND + 1)
        if bit_match_prob**num_bits >= min_band_prob
    )


def _lsh_buckets(thumbnails: pa.Array, num_bits: int) -> pa.Array:
    """Hash each thumbnail to one bucket per band using fixed random hyperplanes."""
    vectors = pixels.standardised(pixels.to_matrix(thumbnails.to_pylist()))
    hyperplanes = np.random.default_rng(0).normal(
        size=(BANDS, vectors.shape[1], num_bits)
    )
    buckets = np.column_stack(
        [(vectors @ band > 0) @ (1 << np.arange(num_bits)) for band in hyperplanes]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * BANDS, buckets.ravel()
    )


def _build_lsh_blocks(distinct_images: DataFrame, min_similarity: float) -> DataFrame:
    """Assign distinct images to comparison blocks by customer name, LSH band and bucket.

    An image's buckets depend only on that image, so other images never affect whether a pair matches.
    """
    candidates = stage(
        drop_singleton_blocks(
            distinct_images.select(
                fingerprint(*NAME_COLUMNS).alias("block"), "key", "vector"
            )
        )
    )
    num_bits = bits_per_band(min_similarity)
    buckets = F.arrow_udf(
        lambda vectors: _lsh_buckets(vectors, num_bits), "array<bigint>"
    )("vector")
    bucketed = candidates.select(
        "block", "key", F.posexplode(buckets).alias("band", "bucket")
    )
    block_key = F.concat(
        "block", F.concat_ws(" ", "band", "bucket").cast("binary")
    ).alias("block")
    collisions = drop_singleton_blocks(
        stage_if_large(bucketed.select(block_key, "key"))
    )
    return collisions.join(candidates.select("key", "vector").hint("merge"), "key")


def find_similar_image_groups(
    customers: DataFrame, files: DataFrame, min_similarity: float
) -> DataFrame:
    """Return one row per customer in each same-name group with multiple similar images.

    Each image joins the group of its first earlier match, and ``similarity`` is the correlation
    with that match. It is null for customers whose image is identical to the leader's.
    """
    members = stage(
        same_name_candidates_with_images(customers, files, pixels.thumbnail)
    )
    blocks = _build_lsh_blocks(members.filter("_id = key"), min_similarity)
    matches = match_within_blocks(
        blocks,
        pixels.correlations,
        min_similarity,
        first_only=True,
        prepare=pixels.standardised,
    )
    first_matches = stage(
        matches.groupBy(F.col("later").alias("src")).agg(
            F.min("earlier").alias("dst"),
            F.min_by("measure", "earlier").alias("similarity"),
        )
    )
    with_leaders = with_group_aggregates(
        connected_components(first_matches), ["component"], leader_id=F.min("node")
    )
    image_groups = with_leaders.join(
        first_matches, F.col("node") == F.col("src"), "left"
    )
    image_groups = image_groups.selectExpr(
        "node AS key", "leader_id", "round(similarity, 6) AS similarity"
    )
    return skew_aware_join(members, image_groups, ["key"], "_id").selectExpr(
        "_id AS customer_id",
        "leader_id",
        "concat(firstName, ' ', lastName) AS name",
        "url AS avatar",
        "similarity",
    )
