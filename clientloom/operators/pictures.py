"""Decode avatar files into image dimensions, pixel digests and feature vectors."""

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clientloom.functions.pixels import Picture, difference_range
from clientloom.functions.png import DECODE_ERRORS, open_pngs
from clientloom.operators.sizes import is_small, ensure_parallelism
from clientloom.operators.skew import HotKeys
from clientloom.sources.scratch import get_or_compute, stage

# Two files contain the same image if and only if these columns match.
IMAGE_KEY = ["digest", "height", "width"]

Vectorizer = Callable[[Picture], np.ndarray]
ImageOpener = Callable[[pa.RecordBatch], Iterable[Picture | None]]

_IMAGE_FEATURES_TYPE = pa.struct(
    {
        "height": pa.int32(),
        "width": pa.int32(),
        "digest": pa.binary(),
        "vector": pa.binary(),
    }
)


def _compute_image_features(
    picture: Picture | None, vector: Vectorizer | None
) -> tuple | None:
    """Hash and vectorize an image's strips in a single pass. Return None if the file is corrupt."""
    if picture is None:
        return None
    hasher = hashlib.sha256()

    def hash_strip(strip: np.ndarray) -> np.ndarray:
        hasher.update(strip.tobytes())
        return strip

    strips = map(hash_strip, picture.strips)
    try:
        vector_bytes = vector and vector(picture._replace(strips=strips)).tobytes()
        deque(strips, maxlen=0)
    except DECODE_ERRORS:
        return None
    return picture.height, picture.width, hasher.digest(), vector_bytes


def extract_image_features(
    files: DataFrame, opener: ImageOpener, vector: Vectorizer | None = None
) -> DataFrame:
    """Open each row's image with ``opener`` and return its ``url`` and feature columns."""
    schema = pa.schema([pa.field("url", pa.string()), *_IMAGE_FEATURES_TYPE])

    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(
                [_compute_image_features(image, vector) for image in opener(batch)],
                _IMAGE_FEATURES_TYPE,
            )
            yield pa.record_batch([batch["url"], *features.flatten()], schema)

    images = files.mapInArrow(extract_batch_features, from_arrow_schema(schema))
    return images if vector else images.drop("vector")


def _open_contents(contents: pa.Array) -> Iterator[Picture | None]:
    return open_pngs(content.as_py() for content in contents)


def decoded(files: DataFrame, vector: Vectorizer | None = None) -> DataFrame:
    """Return each file's ``url`` and image features, which are null for invalid or truncated PNGs.

    ``vector`` computes a compact feature vector for the column of that name. Pixel data never
    leaves the task that decodes it, and images of any size are read in strips.
    """
    partitioned = ensure_parallelism(files.select("url", "content"), "url")
    return extract_image_features(
        partitioned, lambda batch: _open_contents(batch["content"]), vector
    )


def with_differences(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``least`` and ``most``, the min and max pixel difference of ``url_b`` minus ``url_a``.

    Both images must be valid and the same size. They are shuffled encoded and decoded after the join.
    """

    @F.arrow_udf("struct<least: int, most: int>")
    def compute_differences(contents_a: pa.Array, contents_b: pa.Array) -> pa.Array:
        ranges = map(
            difference_range, _open_contents(contents_a), _open_contents(contents_b)
        )
        return pa.array(ranges, pa.struct({"least": pa.int32(), "most": pa.int32()}))

    pairs = with_contents = stage(pairs)
    for url_col, other_url_col in permutations(["url_a", "url_b"]):
        contents = files.selectExpr(
            f"url AS {url_col}", f"content AS {url_col}_content"
        ).hint("merge")
        with_contents = HotKeys.of(pairs, [url_col]).join(
            with_contents, contents, other_url_col
        )
    differences = compute_differences("url_a_content", "url_b_content")
    return with_contents.select(*pairs.columns, F.inline(F.array(differences)))


def decode_images_for_urls(
    urls: DataFrame, files: DataFrame, vector: Vectorizer | None = None
) -> DataFrame:
    """Decode each image referenced by ``urls`` once. The result may include other images too.

    Files are filtered first when that is cheaper: if the URLs can be broadcast, or are so few
    that shuffling the files costs less than decoding all of them without a shuffle.
    """
    if not is_small(files):
        distinct_urls = stage(urls.select("url").distinct())
        if is_small(distinct_urls) or 2 * distinct_urls.count() < files.count():
            matched_files = files.join(distinct_urls, "url", "left_semi")
            return decoded(matched_files, vector).where("digest IS NOT NULL")
    return get_or_compute(decoded, files, vector).where("digest IS NOT NULL")
