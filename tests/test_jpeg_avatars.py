"""Test JPEG avatar decoding and matching alongside PNGs. All images and corrupt files are synthetic."""

import numpy as np
import pytest

from clientloom import plans
from clientloom.operators import jpeg
from tests.support import plain, png_files
from tests.support.rows import add_rows, rows_of


def encode_jpeg(spark, samples: np.ndarray) -> bytes:
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = java.io.ByteArrayOutputStream()
    image = image_io.read(java.io.ByteArrayInputStream(png_files.encode(samples)))
    image_io.write(image, "jpg", output_stream)
    return bytes(output_stream.toByteArray())


@pytest.mark.parametrize("files_per_wave", [2, 1000])
def test_jpegs_match_their_copies_and_originals(
    spark, tmp_path, monkeypatch, files_per_wave
):
    monkeypatch.setattr(jpeg, "FILES_PER_WAVE", files_per_wave)
    y, x = np.indices((24, 32))
    image = np.dstack([8 * y, 6 * x, 200 - 3 * (y + x)])
    flipped_jpeg = encode_jpeg(spark, image[::-1])
    greyscale = image[:, :, :1]
    cases = {
        "a.jpg": (png_files.encode(image), "png", "a.jpg"),
        "b.png": (encode_jpeg(spark, image), "jpeg", "a.jpg"),
        "c": (flipped_jpeg, "jpeg", "c"),
        "d": (flipped_jpeg, "jpeg", "c"),
        "e": (flipped_jpeg + b"trailing bytes", "jpeg", "c"),
        "grey": (encode_jpeg(spark, greyscale), "jpeg", "grey"),
        "grey.png": (png_files.encode(greyscale), "png", "grey"),
        "mirrored": (png_files.encode(image[:, ::-1]), "png", None),
        "mirrored, lighter": (png_files.encode(image[:, ::-1] + 1), "png", None),
        "smaller": (encode_jpeg(spark, image[:20]), "jpeg", None),
        "truncated": (flipped_jpeg[:-30], None, None),
        "junk": (flipped_jpeg[:3] + b"junk" + flipped_jpeg[-2:], None, None),
        "missing": (None, None, None),
    }
    base_customer = {"firstName": "Ann", "lastName": "Lee", "status": "Active"}
    data_dir = add_rows(
        tmp_path,
        customers=[base_customer | {"_id": url, "avatar": url} for url in cases],
        avatar_files=[{"url": url, "content": case[0]} for url, case in cases.items()],
    )
    actual = rows_of(plans.mixed_format_avatars(spark, data_dir))
    expected = {url: case[1:] for url, case in cases.items()}
    assert {
        row["avatar"]: (row["format"], row["leader_id"]) for row in actual
    } == expected
    assert {row["width"] for row in actual if row["format"]} == {32}


def test_groups_match_exact_duplicates_without_jpegs(spark, tables):
    actual = rows_of(plans.mixed_format_avatars(spark, tables))
    groups = plain.find_duplicate_groups(tables)
    leader_by_id = {
        member["_id"]: group[0]["_id"] for group in groups for member in group
    }
    expected = {
        c["_id"]: leader_by_id.get(c["_id"])
        for c in plain.find_merge_candidates(tables)
    }
    assert {row["customer_id"]: row["leader_id"] for row in actual} == expected
