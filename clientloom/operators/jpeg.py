"""Decode JPEG avatars with Spark's ``image`` source and match them against JPEGs and PNGs.

The source reads files, not columns, so each distinct JPEG is first written to the shared scratch
directory. Batching bounds both the number of scratch files and the file listing held during
query planning.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions import pixels, png
from clientloom.functions.values import fingerprint, first_matching_label
from clientloom.graph.components import connected_components
from clientloom.operators.duplicates import NAME_COLUMNS, merge_candidates
from clientloom.operators.pictures import (
    IMAGE_KEY,
    Vectorizer,
    decoded,
    extract_image_features,
)
from clientloom.operators.skew import (
    skew_aware_join,
    with_group_aggregates,
    with_leaders,
)
from clientloom.operators.tiles import drop_singleton_blocks, match_within_blocks
from clientloom.sources.collections import union_all
from clientloom.sources.scratch import (
    create_scratch_dir,
    stage,
    stage_with_metrics,
    stage_result,
)

FILES_PER_WAVE = 100_000

# JPEG markers: start of image (SOI), start of scan (SOS) and end of image (EOI).
_START = b"\xff\xd8\xff"
_SCAN = "\xff\xda"
_END = "\xff\xd9"


def file_format(content: str) -> Column:
    """Detect ``png`` or ``jpeg`` from magic bytes, ignoring the file name; null otherwise."""
    signatures = {"png": png.SIGNATURE, "jpeg": _START}
    conditions = {
        name: F.substring(content, 1, len(magic)) == magic
        for name, magic in signatures.items()
    }
    return first_matching_label(**conditions)


def _is_complete_jpeg(content: str) -> Column:
    """Check for an EOI marker after the last scan. The decoder pads truncated images with grey."""
    return F.substring_index(F.decode(content, "ISO-8859-1"), _SCAN, -1).contains(_END)


def _open_images(batch: pa.RecordBatch) -> Iterator[pixels.Picture]:
    """Yield a three-channel image per row. The source provides greyscale, BGR or BGRA data."""
    sizes = zip(batch["height"].to_pylist(), batch["width"].to_pylist())
    for size, data in zip(sizes, batch["data"]):
        pixel_array = np.frombuffer(data.as_buffer(), np.uint8).reshape(*size, -1)
        yield pixels.Picture.of(pixel_array.take([0, 1, 2], axis=2, mode="clip"))


def _decode_file_batch(files: DataFrame, vector: Vectorizer) -> DataFrame:
    spark = files.sparkSession
    scratch_dir = f"{create_scratch_dir(spark)}/files"
    # The text format writes bytes unchanged, and decoders ignore the trailing newline it adds.
    distinct_files = files.dropDuplicates(["file"]).select(
        "file", F.col("content").cast("string")
    )
    distinct_files.write.partitionBy("file").text(scratch_dir)
    images = spark.read.format("image").load(
        scratch_dir, dropInvalid=True, recursiveFileLookup=True
    )
    file_hash = F.regexp_extract("image.origin", r"/file=(\w+)/[^/]*$", 1).alias("url")
    image_data = images.select(file_hash, "image.height", "image.width", "image.data")
    return extract_image_features(image_data, _open_images, vector).withColumnRenamed(
        "url", "file"
    )


def decode_all_images(files: DataFrame, vector: Vectorizer) -> DataFrame:
    """Decode complete PNG and JPEG files into ``url``, ``format``, image columns and ``vector``."""
    is_png, is_jpeg = (file_format("content") == name for name in ("png", "jpeg"))
    png_images = (
        decoded(files.filter(is_png), vector)
        .dropna()
        .withColumn("format", F.lit("png"))
    )
    jpegs = files.filter(is_jpeg & _is_complete_jpeg("content")).withColumn(
        "file", F.sha2("content", 256)
    )
    jpegs, metrics = stage_with_metrics(
        jpegs.sortWithinPartitions("file"), files=F.count("*")
    )
    if not (num_batches := math.ceil(metrics["files"] / FILES_PER_WAVE)):
        return png_images
    hash_boundaries = [
        f"{i * 16**8 // num_batches:08x}" for i in range(num_batches)
    ] + ["f" * 64]
    batches = (
        jpegs.filter(F.col("file").between(*bounds))
        for bounds in pairwise(hash_boundaries)
    )
    jpeg_features = union_all(
        stage_result(files.sparkSession, partial(_decode_file_batch, batch, vector))
        for batch in batches
        if not batch.isEmpty()
    )
    jpeg_images = skew_aware_join(
        jpegs.select("file", "url"), jpeg_features, ["file"], "url"
    ).drop("file")
    return png_images.unionByName(jpeg_images.withColumn("format", F.lit("jpeg")))


def _is_recompressed_copy(
    vectors: np.ndarray, others: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return whether each pair of thumbnails is within tolerance and at least one is lossy.

    The first byte of each vector is the lossy flag.
    """
    is_lossy = (vectors[:, :1] | others[:, 0]) > 0
    return is_lossy & pixels.close(vectors[:, 1:], others[:, 1:], tolerance)


def find_cross_format_duplicates(
    customers: DataFrame, files: DataFrame, tolerance: int
) -> DataFrame:
    """Return each merge candidate with its avatar's ``format`` and size, and its ``leader_id``.

    Same-name candidates match if their pixels are identical. Because JPEG is lossy, a JPEG also
    matches an image with the same dimensions and a thumbnail within ``tolerance``. Matches are
    grouped transitively.
    """
    images = stage(decode_all_images(files, pixels.thumbnail))
    candidates = stage(
        skew_aware_join(merge_candidates(customers), images, ["url"], "_id", "left")
    )
    aggregates = {"key": F.min("_id"), "is_lossy": F.bool_or(F.col("format") == "jpeg")}
    with_image = candidates.filter("digest IS NOT NULL")
    members = stage(
        with_group_aggregates(with_image, [*IMAGE_KEY, *NAME_COLUMNS], **aggregates)
    )
    representatives = members.filter("_id = key").select(
        fingerprint(*NAME_COLUMNS, "height", "width").alias("block"),
        "key",
        F.concat(F.when(F.col("is_lossy"), b"\1").otherwise(b"\0"), "vector").alias(
            "vector"
        ),
    )
    matches = match_within_blocks(
        drop_singleton_blocks(representatives),
        partial(_is_recompressed_copy, tolerance=tolerance),
    )
    components = connected_components(
        matches.selectExpr("earlier AS src", "later AS dst")
    )
    with_component = skew_aware_join(
        members, components.toDF("key", "component"), ["key"], "_id", "left"
    )
    membership = stage(
        with_component.selectExpr("_id", "coalesce(component, key) AS component")
    )
    leaders = with_leaders(membership, ["component"], "_id")
    return candidates.join(leaders, "_id", "left").selectExpr(
        "_id AS customer_id", "url AS avatar", "format", "height", "width", "leader_id"
    )
