"""Test similarity searches against brute-force pairwise comparisons."""

import re
import unicodedata
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from clientloom import plans
from clientloom.functions.pixels import Picture, brightness_profile
from clientloom.operators import picture_matching
from clientloom.operators.similar_names import deletion_variant_pairs
from clientloom.plans.similarity_sql import CUSTOMERS_SHARING_RECORDS
from clientloom.settings import changed_settings
from clientloom.sources.collections import dataframe_from_columns
from tests.support import plain, png_files
from tests.support.rows import (
    add_rows,
    assert_same_rows,
    max_partition_rows,
    rows_of,
    run_sql,
)


def test_dominance_groups_match_greedy_reference(spark, tables):
    expected = []
    candidates = plain.find_candidates_with_images(tables)
    blocks = plain.group_by(
        candidates, lambda c: (plain.name_of(c), c["picture"].shape)
    )
    for unassigned in blocks.values():
        while unassigned:
            leader = unassigned[0]
            members = {
                c["_id"]: c
                for c in unassigned
                if (leader["picture"] <= c["picture"]).all()
            }
            unassigned = [c for c in unassigned if c["_id"] not in members]
            expected += [
                {
                    "customer_id": c["_id"],
                    "leader_id": leader["_id"],
                    "identical": np.array_equal(c["picture"], leader["picture"]),
                }
                for c in members.values()
                if len(members) > 1
            ]
    assert not all(row["identical"] for row in expected)
    assert_same_rows(plans.duplicate_groups_dominance(spark, tables), expected)


def brute_force_similar_image_pairs(folder: str, tolerance: int) -> list[dict]:
    images = plain.pictures(folder)
    urls = map(
        min,
        plain.group_by(images, lambda url: plain.get_image_key(images[url])).values(),
    )
    return [
        {"url_a": a, "url_b": b, "max_difference": difference}
        for same_shape_urls in plain.group_by(
            sorted(urls), lambda url: images[url].shape
        ).values()
        for a, b in combinations(same_shape_urls, 2)
        if (difference := int(abs(images[a].astype(int) - images[b]).max()))
        <= tolerance
    ]


def test_finds_all_near_identical_images(spark, tables):
    expected = brute_force_similar_image_pairs(tables, 8)
    assert expected
    assert_same_rows(plans.near_identical_pictures(spark, tables), expected)


@pytest.mark.parametrize("tolerance", [0, 3, 40])
def test_finds_all_pairs_with_noise_at_tolerance_limit(spark, tmp_path, tolerance):
    rng, files = np.random.default_rng(tolerance), []
    for i in range(150):
        image = rng.integers(45, 210, (1 + i % 3, 1 + i % 5, 3))
        noise = rng.choice([-tolerance, tolerance], image.shape)
        for prefix, variant in (
            ("a", image),
            ("b", image + noise),
            ("c", image + noise + 1),
        ):
            files.append({"url": f"{prefix}{i}", "content": png_files.encode(variant)})
    folder = add_rows(tmp_path, avatar_files=files)
    actual = plans.near_identical_pictures(spark, folder, tolerance)
    assert_same_rows(actual, brute_force_similar_image_pairs(folder, tolerance))


def write_near_duplicate_customers(folder, num_originals: int, num_names: int) -> str:
    """Write synthetic customers in triples with original, transformed and unrelated avatars."""
    rng = np.random.default_rng(3)
    customers = []
    files = []
    transforms = [
        lambda p: p.repeat(2, axis=0).repeat(3, axis=1),
        lambda p: p + 30,
        lambda p: (0.7 * p).repeat(3, axis=0).repeat(3, axis=1),
    ]
    for i in range(num_originals):
        original, unrelated = rng.integers(0, 220, (2, 4, 4, 3))
        for prefix, image in zip(
            "abc", [original, transforms[i % 3](original), unrelated]
        ):
            _id = f"{prefix}{i}"
            files.append({"url": _id, "content": png_files.encode(image)})
            name = {"firstName": "Guest", "lastName": str(i % num_names)}
            customers.append({"_id": _id, "avatar": _id, "status": "Active"} | name)
    return add_rows(folder, customers=customers, avatar_files=files)


@pytest.mark.parametrize("names", [1, 50], ids=["one crowded name", "ordinary names"])
def test_resized_and_brightened_copies_match_without_false_positives(
    spark, tmp_path, names
):
    num_originals = 384
    matches = plans.resized_avatar_matches(
        spark, write_near_duplicate_customers(tmp_path, num_originals, names)
    )
    actual = {row["customer_id"]: row["leader_id"] for row in rows_of(matches)}
    assert actual == {
        f"{prefix}{n}": f"a{n}" for n in range(num_originals) for prefix in "ab"
    }


def is_upscaled_copy(image_a: np.ndarray, image_b: np.ndarray) -> bool:
    small, large = sorted((image_a, image_b), key=np.size)
    return small.std() > 0 and np.array_equal(
        small.repeat(2, axis=0).repeat(2, axis=1), large
    )


def test_avatar_matches_share_a_name_and_include_all_upscaled_copies(spark, tables):
    customers = {c["_id"]: c for c in plain.find_candidates_with_images(tables)}
    rows = rows_of(plans.resized_avatar_matches(spark, tables))
    leader_by_id = {row["customer_id"]: row["leader_id"] for row in rows}
    assert len(leader_by_id) == len(rows)
    for leader, ids in plain.group_by(leader_by_id, leader_by_id.get).items():
        assert leader == min(ids)
        assert len({plain.name_of(customers[_id]) for _id in ids}) == 1
        assert len({plain.get_image_key(customers[_id]["picture"]) for _id in ids}) > 1

    upscaled_pairs = [
        (a["_id"], b["_id"])
        for name_group in plain.group_by(customers.values(), plain.name_of).values()
        for a, b in combinations(name_group, 2)
        if is_upscaled_copy(a["picture"], b["picture"])
    ]
    assert upscaled_pairs and all(
        leader_by_id[a] == leader_by_id[b] for a, b in upscaled_pairs
    )


def is_within_one_edit(a: str, b: str) -> bool:
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def assert_similar_names(spark, folder: str) -> None:
    names = [
        plain.name_of(c)
        for c in plain.read_active_customers(folder)
        if None not in plain.name_of(c)
    ]
    normalized = (
        unicodedata.normalize("NFKC", " ".join(name)).lower() for name in names
    )
    counts = Counter(
        filter(None, (re.sub(r"[ \t\r\n]+", " ", n).strip(" ") for n in normalized))
    )
    expected = [
        {"name_a": a, "name_b": b, "customers_a": counts[a], "customers_b": counts[b]}
        for a, b in combinations(sorted(counts), 2)
        if abs(len(a) - len(b)) <= 1 and is_within_one_edit(a, b)
    ]
    assert expected
    assert_same_rows(plans.similar_name_pairs(spark, folder), expected)


def test_similar_names_returns_all_pairs_at_edit_distance_one(spark, tables):
    assert_similar_names(spark, tables)


def test_similar_names_handles_repeated_characters_and_long_names(spark, tmp_path):
    # Synthetic names: all short strings over a three-character alphabet, plus a very long name
    # with single-edit variants.
    names = [
        "".join(word) for n in range(6) for word in product("ab\U0001f600", repeat=n)
    ]
    long_name = "x" * 50_000 + "yz" * 25_000
    names += [
        long_name,
        long_name[1:],
        long_name[:-1] + "q",
        long_name[:70_000] + "q" + long_name[70_000:],
    ]
    defaults = {"lastName": "", "status": "Active"}
    customers = [
        defaults | {"_id": str(n), "firstName": name} for n, name in enumerate(names)
    ]
    assert_similar_names(spark, add_rows(tmp_path, customers=customers))


def extract_identifiers(customer: dict) -> list[tuple]:
    visitor = customer["visitorContactInfo"] or {}
    emails = (customer["primaryEmail"], visitor.get("email"))
    raw_phones = (customer["primaryPhone"], visitor.get("phone"))
    phones = (re.sub("[^0-9]", "", phone or "") for phone in raw_phones)
    name_avatar_key = (*plain.name_of(customer), customer["avatar"])
    return [
        ("itself", customer["_id"]),
        *(
            ("email", email.strip(" ").lower())
            for email in emails
            if email and "@" in email
        ),
        *(("phone", digits) for digits in phones if len(digits) >= 7),
        *([("look", name_avatar_key)] if all(name_avatar_key) else []),
    ]


def test_identity_clusters_include_transitive_matches(spark, tables):
    edges = (
        (c["_id"], key)
        for c in plain.read_active_customers(tables)
        for key in extract_identifiers(c)
    )
    clusters = [
        [node for node in component if isinstance(node, str)]
        for component in plain.find_connected_components(
            plain.build_adjacency_sets(edges)
        )
    ]
    assert_same_rows(
        plans.identity_clusters(spark, tables),
        (
            dict(_id=i, cluster_id=min(ids), cluster_size=len(ids))
            for ids in clusters
            for i in ids
        ),
    )


def write_same_name_customers(folder, images: dict[str, np.ndarray]) -> str:
    """Write one synthetic customer per image, all with the same name."""
    defaults = {"firstName": "Guest", "lastName": "0", "status": "Active"}
    files = [
        {"url": _id, "content": png_files.encode(pixels)}
        for _id, pixels in images.items()
    ]
    customers = [defaults | {"_id": _id, "avatar": _id} for _id in images]
    return add_rows(folder, customers=customers, avatar_files=files)


def test_unrelated_images_in_name_block_do_not_affect_matches(spark, tmp_path):
    rng = np.random.default_rng(4)
    originals = rng.integers(60, 195, (150, 8, 8, 3))
    noisy = originals + rng.integers(-32, 33, originals.shape)
    folder = write_same_name_customers(
        tmp_path, {f"p{n}": p for n, p in enumerate([*originals, *noisy])}
    )
    before = rows_of(plans.resized_avatar_matches(spark, folder, 0.9))
    write_same_name_customers(
        folder, {f"a{n}": rng.integers(0, 255, (8, 8, 3)) for n in range(800)}
    )
    assert 50 < len(before) < 300
    assert_same_rows(plans.resized_avatar_matches(spark, folder, 0.9), before)


def test_dominance_prunes_comparisons_and_handles_profile_collision(
    spark, tmp_path, monkeypatch
):
    pair_counts = []
    with_differences = picture_matching.with_differences

    def with_differences_spy(pairs, files):
        pair_counts.append(pairs.count())
        return with_differences(pairs, files)

    monkeypatch.setattr(picture_matching, "with_differences", with_differences_spy)
    rng = np.random.default_rng(5)
    flat = np.full((16, 16, 3), 100)
    # Opposite changes to two values 31 pixels apart cancel out in the brightness profile sums.
    colliding = flat + np.bincount([3, 96], [1, -1], flat.size).reshape(flat.shape)
    profiles = (brightness_profile(Picture.of(np.uint8(p))) for p in (flat, colliding))
    assert np.array_equal(*profiles)
    images = {"a": colliding, "a0": flat - 1, "b": flat}
    images |= {f"c{n:03}": flat + 1 + n for n in range(100)}
    images |= {f"r{n}": rng.integers(0, 255, flat.shape) for n in range(100)}
    groups = plans.duplicate_groups_dominance(
        spark, write_same_name_customers(tmp_path, images)
    )
    leaders = {"a": "a", "a0": "a0", "b": "a0"} | {f"c{n:03}": "a" for n in range(100)}
    assert dict(groups.select("customer_id", "leader_id").collect()) == leaders
    assert pair_counts == [101, 2]


def test_block_splitting_limits_comparisons_of_unrelated_bright_images(spark):
    count = 16_000
    samples = np.random.default_rng(6).integers(224, 256, (count, 256), np.uint8)
    keys = map(str, range(count))
    vectors = map(bytes, samples)
    entries = dataframe_from_columns(
        spark, block=[b"cell"] * count, key=keys, vector=vectors
    )
    blocks = picture_matching.split_oversized_blocks(entries, 8)
    assert blocks.selectExpr("sum(block_size)").first()[0] < count**2 / 5


@pytest.mark.usefixtures("cramped")
def test_pairs_sharing_a_deletion_variant_are_spread_across_partitions(spark):
    names = [f"guest {chr(0x4E00 + i)}" for i in range(300)]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs = deletion_variant_pairs(
            dataframe_from_columns(spark, id=range(300), name=names)
        )
        assert max_partition_rows(pairs) < pairs.count() / 3


@pytest.mark.usefixtures("cramped")
def test_pairs_all_customers_with_identical_record_sets(spark, tmp_path):
    record_sets = (
        [[1, 2, 3]] * 20 + [[1, 2, 3, 4]] * 5 + [[1, 2, 10 + n] for n in range(5)]
    )
    record_sets += [[5, 6, 20 + n, 30 + n] for n in range(3)] + [[5, 6]]
    link = {"mainType": "customer", "relType": "deal"}
    links = [
        link | {"_id": f"{n}-{record}", "mainTypeId": f"c{n}", "relTypeId": str(record)}
        for n, records in enumerate(record_sets)
        for record in records
    ]
    customers = [{"_id": f"c{n}"} for n in range(len(record_sets))]
    folder = add_rows(tmp_path, customers=customers, conformities=links)
    expected = run_sql(folder, CUSTOMERS_SHARING_RECORDS)
    assert_same_rows(plans.customers_sharing_records(spark, folder), expected)
