"""Test edge cases of the row-level helpers. All corrupt files and malformed text are synthetic."""

import json
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientloom.functions import json_values, large_json, pixels, urls
from clientloom.functions.html_tags import extract_candidate_tags, extract_page_metadata
from clientloom.functions.png import DECODE_ERRORS, open_pngs
from clientloom.graph.edges import node, node_id, node_type
from clientloom.sources.collections import dataframe_from_columns
from clientloom.sources.schemas import INT, STRING, STRING_ARRAY, STRING_MAP
from tests.support import png_files


def whole(picture: pixels.Picture | None) -> np.ndarray | None:
    try:
        return picture and np.concatenate(list(picture.strips))
    except DECODE_ERRORS:
        return None


def decode(*contents: bytes | None) -> list[np.ndarray | None]:
    return list(map(whole, open_pngs(contents)))


@pytest.fixture(
    scope="module", params=[1, pixels.STRIP_PIXELS], ids=["in strips", "at once"]
)
def strips(request):
    with patch.object(pixels, "STRIP_PIXELS", request.param):
        yield


@pytest.mark.usefixtures("strips")
@settings(deadline=None, database=None, derandomize=True)
@given(
    size=st.tuples(st.integers(1, 27), st.integers(1, 11)),
    form=st.sampled_from([(1, 1), (1, 2), (1, 4), *product((1, 2, 3, 4), (8, 16))]),
    interlaced=st.booleans(),
    use_palette=st.booleans(),
    seed=st.integers(0, 99),
)
def test_all_png_formats_decode_to_expected_pixels(
    size, form, interlaced, use_palette, seed
):
    (num_channels, bit_depth), rng = form, np.random.default_rng(seed)
    samples, palette = rng.integers(2**bit_depth, size=(*size, num_channels)), None
    if use_palette and num_channels == 1 and bit_depth <= 8:
        palette = rng.integers(256, size=(2**bit_depth, 3))
        expected_rgb = palette[samples[:, :, 0]]
    else:
        scaled = (
            samples >> 8 if bit_depth == 16 else samples * (255 // (2**bit_depth - 1))
        )
        expected_rgb = (
            scaled[:, :, :3] if num_channels >= 3 else scaled[:, :, [0, 0, 0]]
        )
    files = [
        png_files.encode(samples, bit_depth, palette, interlaced, first_filter)
        for first_filter in range(5)
    ]
    assert all(
        np.array_equal(image, expected_rgb[:, :, ::-1]) for image in decode(*files)
    )


@pytest.mark.usefixtures("strips")
def test_rejects_truncated_or_corrupted_png():
    valid_png = png_files.encode(np.arange(36).reshape(3, 4, 3))
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    corrupted = [
        valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :]
        for i in range(len(valid_png))
    ]
    *invalid_images, valid_image = decode(None, *truncated, *corrupted, valid_png)
    assert all(image is None for image in invalid_images) and valid_image is not None


def test_rejects_png_with_oversized_header_dimensions():
    assert decode(png_files.encode_greyscale_png(bytes(99), 2**30, 2**30)) == [None]


@pytest.mark.usefixtures("strips")
@pytest.mark.parametrize("claimed_rows", [19, 21])
def test_detects_height_mismatch_in_last_strip(claimed_rows):
    assert decode(png_files.encode_greyscale_png(bytes(20 * 5), claimed_rows, 4)) == [
        None
    ]


@pytest.mark.usefixtures("strips")
@pytest.mark.parametrize("size", [(1, 1), (5, 13), (16, 24)])
def test_upscaling_preserves_thumbnail(size):
    image = np.random.default_rng(0).integers(256, size=(*size, 3), dtype=np.uint8)
    upscaled = image.repeat(3, axis=0).repeat(2, axis=1)
    small, large = map(pixels.Picture.of, (image, upscaled))
    assert abs(pixels.thumbnail(small).astype(int) - pixels.thumbnail(large)).max() <= 1
    assert sorted(pixels.scattered(small, image.size)) == sorted(image.ravel())


def test_description_extraction_follows_html_parsing_rules(spark):
    tag = '<meta property="og:description" content="{}">'.format
    cases = {
        tag(
            "&amp;lt; &#65;&#x42; &nosuch; &copy &copy=1"
        ): "&lt; AB &nosuch; © &copy=1",
        tag("&#99999999999999999999;"): "\N{REPLACEMENT CHARACTER}",
        "<META content='a>b' content=c PROPERTY=og&#58;description>": "a>b",
        "<meta property=og:description content>": "",
        '<meta property="OG:description" content="x">': None,
        f"<!-- {tag(1)} --><!-->{tag(2)}": "2",
        f"<SCRIPT>a<b; '</scripts>{tag(1)}'</script >{tag(2)}": "2",
        f"<textarea>{tag(1)}</textarea><a title='{tag(2)}'>{tag(3)}": "3",
        f"<script>{tag(1)}": None,
        f"<!--{tag(1)}": None,
        "<p>" * 300_000 + "< " * 300_000 + tag("last"): "last",
        "<meta a='b' " * 50_000: None,
        "<meta content='" + "<meta " * 50_000: None,
    }
    pages_df = dataframe_from_columns(spark, html=cases).withColumn(
        "tags", extract_candidate_tags("html")
    )
    actual = pages_df.select(extract_page_metadata("tags").description.value).collect()
    assert [value for (value,) in actual] == list(cases.values())


# Examples adapted from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q.
RESOLVED_LINKS = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
    "http://x/g/../h": "http://x/h",
}


def test_link_resolution_follows_rfc_3986(spark):
    base_url = F.lit("http://a/b/c/d;p?q")
    links_df = dataframe_from_columns(spark, link=RESOLVED_LINKS).withColumn(
        "base", base_url
    )
    resolved_df = urls.with_resolved_link(links_df, "base", "link", "target")
    assert dict(resolved_df.select("link", "target").collect()) == RESOLVED_LINKS


@pytest.mark.parametrize(
    ("kind", "fitting", "misfitting"),
    [
        (
            STRING,
            {'"7"': "7", '""': "", '1, "f": "last"': "last"},
            ["7", "true", "{}", '"a"} {'],
        ),
        (
            INT,
            {"-0": 0, "2147483647": 2**31 - 1},
            ["2147483648", "7.0", "7e0", '"7"', "9" * 30],
        ),
        (
            STRING_ARRAY,
            {"[]": [], '[null, "a"]': [None, "a"]},
            ['["a", 1]', '[["a"]]', '"a"', "{}"],
        ),
        (
            STRING_MAP,
            {"{}": {}, '{"a": null}': {"a": None}},
            ['{"a": 1}', '{"a": {}}', "[]", '"{}"'],
        ),
    ],
)
@pytest.mark.parametrize("other", ["1", "1" * 1100], ids=["parsed", "read again"])
def test_json_fields_are_strictly_typed(spark, kind, fitting, misfitting, other):
    documents = [f'{{"F": {other}, "f": {value}}}' for value in [*fitting, *misfitting]]
    raw_df = dataframe_from_columns(spark, text=documents)
    parsed_df = json_values.with_json_object(raw_df, "text", "document")
    typed_df = parsed_df.select(json_values.get_strict_field("document", "f", kind))
    values = [value for (value,) in typed_df.collect()]
    assert values == [*fitting.values(), *[None] * len(misfitting)]


@pytest.mark.parametrize(
    "core", ["1", '{"a": "]"}', "1,", "NaN", "[}", '"]', "]", "01"]
)
def test_json_is_validated_at_any_nesting_depth(core):
    shallow, deep = (
        f'{{"f": ["x"], "g": {"[" * n}{core}{"]" * n}}}' for n in (2, 50_000)
    )
    assert large_json.parse_object_fields(deep) == large_json.parse_object_fields(
        shallow
    )
    assert (large_json.parse_object_fields(deep) is not None) == (
        core in ("1", json.dumps({"a": "]"}))
    )


def test_node_key_round_trips_type_and_id(spark):
    values = ["a", "a b", " ", "a+b", "%20", "é\0"]
    documents = [(doc_type, _id) for doc_type in values for _id in values]
    documents_df = spark.createDataFrame(documents, "kind string, id string")
    nodes_df = documents_df.select(node("kind", "id").alias("node"))
    assert nodes_df.select(node_type("node"), node_id("node")).collect() == documents
