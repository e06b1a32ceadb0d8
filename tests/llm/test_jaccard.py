"""Test the prefix join's near-duplicate components against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clientloom.llm import jaccard
from clientloom.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_classes,
    overlap_reaches,
)
from clientloom.llm.shingles import shingle_sets
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_texts,
    prose,
    split_words,
)
from tests.support.rows import assert_same_rows, rows_of


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def brute_force_components(texts: list, width: int, threshold: Fraction) -> list[dict]:
    sets, labels = [shingles_of(text, width) for text in texts], list(range(len(texts)))
    for a, b in brute_force_similar_pairs(sets, threshold):
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": label,
            "n_rows": 1,
        }
        for doc_id, (shingles, label) in enumerate(zip(sets, labels))
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"]
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = make_edge_case_texts()
    for seed, length in enumerate([6, 12, 30, 60, 100, 200, 400]):
        original = prose(length, seed)
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + length // 30), rng)
            for _ in range(25)
        ]
    words = [f"w{i}" for i in range(300)]
    # Add a transitive chain with disjoint endpoints, and pairs at and just below the threshold.
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    for prefix, lengths in {"at": (12, 14), "under": (83, 104)}.items():
        texts += [
            " ".join(prefix + word for word in words[:length]) for length in lengths
        ]
    texts += [
        f"{prose(60, seed=50)} {prose(length, seed=length)}" for length in range(1, 40)
    ]
    texts += [
        "Two Words",
        "two\t\nwords ",
        "É",
        "é",
        None,
        "",
        apply_random_edits(texts[7], 20, rng),
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    actual = near_duplicate_classes(documents(spark, list(enumerate(texts))))
    assert_same_rows(actual, brute_force_components(texts, 5, Fraction(4, 5)))


def test_edges_between_distinct_sets_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    sets = list(map(shingles_of, texts))
    canonical_ids = {
        n: sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    }
    edges, members = jaccard.jaccard_links(documents(spark, list(enumerate(texts))))
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, Fraction(4, 5))
        if {*pair} <= {*canonical_ids.values()}
    ]
    assert (
        sorted(edges.collect()) == expected and dict(members.collect()) == canonical_ids
    )


@pytest.mark.usefixtures("cramped")
def test_components_match_brute_force_with_hot_shingles_and_custom_parameters(spark):
    texts = [text for text in make_near_duplicate_texts() if len(text or "") < 500]
    actual = near_duplicate_classes(documents(spark, list(enumerate(texts))), 3, 0.6)
    assert_same_rows(actual, brute_force_components(texts, 3, Fraction(3, 5)))


@pytest.fixture
def verified(monkeypatch) -> list[tuple[int, int]]:
    """Record the candidate pairs whose shingle sets are compared."""
    pairs = []
    original_labels = jaccard._PrefixJoin.labels

    def labels_spy(join):
        result = original_labels(join)
        pairs.extend((row["src"], row["dst"]) for row in rows_of(join._verified))
        return result

    monkeypatch.setattr(jaccard._PrefixJoin, "labels", labels_spy)
    return pairs


def test_large_component_needs_linear_comparisons_without_repeats(spark, verified):
    rng = random.Random(2)
    original = prose(200, seed=1)
    texts = [
        original,
        *(apply_random_edits(original, rng.randint(1, 3), rng) for _ in range(1500)),
    ]
    actual = rows_of(near_duplicate_classes(documents(spark, list(enumerate(texts)))))
    assert {row["component_id"] for row in actual} == {0}
    assert len(set(verified)) == len(verified) < 4 * len(texts)


def test_anchor_tie_breaking_is_independent_of_row_order(spark, verified):
    words = prose(200, seed=1).split()
    rows = list(
        enumerate(
            " ".join(words[offset:] + words[:offset]) for offset in range(0, 200, 2)
        )
    )
    near_duplicate_classes(documents(spark, rows))
    first_run_pairs = sorted(verified)
    verified.clear()
    near_duplicate_classes(documents(spark, rows[::-1]))
    assert first_run_pairs and sorted(verified) == first_run_pairs


def test_handles_duplicate_and_null_ids(spark):
    text = prose(20, seed=1)
    rows = [
        (4, text),
        (4, text),
        (9, text),
        (2, text),
        (2, "other"),
        (None, text),
        (-1, None),
    ]
    expected = [
        (4, 16, 4, 2),
        (9, 16, 4, 1),
        (2, 16, 2, 2),
        (None, 16, None, 1),
        (-1, 0, -1, 1),
    ]
    docs = documents(spark, rows)
    actual = near_duplicate_classes(docs)
    assert_same_rows(actual, (dict(zip(actual.columns, row)) for row in expected))
    assert_same_rows(drop_near_duplicates(docs), documents(spark, [rows[0], *rows[3:]]))


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


@given(st.lists(st.none() | st.text("aAb é\n\t\x1c", max_size=30)), st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashes, sizes = shingle_sets(pa.array(["skipped", *texts], pa.string())[1:], width)
    actual = [set(part.tolist()) for part in np.split(hashes, sizes.cumsum())[:-1]]
    expected = [shingles_of(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    overlaps = (
        [len(a & b) for a, b in combinations(sets, 2)] for sets in (actual, expected)
    )
    assert next(overlaps) == next(overlaps)


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 12))
def test_suffix_filter_matches_exact_overlap_check(left, right, min_overlap):
    sorted_arrays = (np.array(sorted(values), np.int64) for values in (left, right))
    assert overlap_reaches(*sorted_arrays, min_overlap) == (
        len(left & right) >= min_overlap
    )
