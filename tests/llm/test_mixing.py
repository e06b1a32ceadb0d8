"""Test that source mixing meets reference water-filling targets, up to document granularity."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from clientloom.llm.mixing import plan_mix
from clientloom.llm.queries import plan_production_mix
from tests.llm.corpora import documents, make_edge_case_texts, prose, split_words
from tests.support.rows import assert_same_rows, rows_of


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["big"] * 300
        + ["Z"] * 5
        + ["a"] * 60
        + ["é"] * 90
        + ["😀"] * 30
        + [None] * 200
        + [""]
    )
    rows = [
        (n, prose(rng.randint(1, 80), n), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-n, text, None, "odd") for n, text in enumerate(make_edge_case_texts(), 1)
    ]
    return [*rows, rows[0], (None, "no id", None, "a"), (1000, None, None, "wordless")]


def water_filling(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: Fraction
) -> dict:
    targets, active = dict.fromkeys(sizes, 0), {s for s in sizes if weights.get(s)}
    while active:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in active
        )
        capped = {
            source
            for source in active
            if level * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            s: min(level * weights[s], max_epochs * sizes[s]) for s in capped or active
        }
        active -= capped or active
    return targets


def assert_valid_mix(
    actual: list[dict],
    rows: list[tuple],
    weights: dict,
    budget_share: float,
    max_epochs: float,
):
    sizes, sampled_sizes = Counter(), Counter()
    for row in actual:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source"]) for row in actual)
        == expected
    )
    targets = water_filling(
        sizes, weights, Fraction(budget_share) * sizes.total(), Fraction(max_epochs)
    )
    for row in actual:
        size, target = sizes[row["source"]], targets[row["source"]]
        assert (row["source_size"], row["target"]) == (
            size,
            pytest.approx(float(target)),
        )
        assert row["taken"] == row["copies"] * row["size"]
        assert abs(row["copies"] - target / (size or 1)) < 1
    for source, target in targets.items():
        max_size = max(
            size * count for (_, size, s), count in expected.items() if s == source
        )
        assert abs(sampled_sizes[source] - target) <= max_size / 2


@pytest.mark.usefixtures("cramped")
def test_production_mix_meets_targets_and_resamples_documents(spark):
    rows = make_corpus()
    sources = [*sorted({row[3] for row in rows} - {None}), None]
    docs = documents(spark, rows)
    mix = plan_production_mix(docs)
    actual = rows_of(mix.repetitions())
    assert_valid_mix(actual, rows, dict(zip(sources, cycle([5, 2, 1]))), 1.5, 2)
    copy_counts = {row["doc_id"]: row["copies"] for row in actual}
    expected_docs = [
        row for row in rows_of(docs) for _ in range(copy_counts[row["doc_id"]])
    ]
    assert_same_rows(mix.documents(), expected_docs)
    assert mix.documents().columns == docs.columns


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = make_corpus()
    weights = {"big": 1, "a": 3, None: 2, "absent": 9}
    docs = documents(spark, rows)
    baseline, repartitioned, reseeded = (
        rows_of(plan_mix(df, weights, 0.4, 2.5, seed).repetitions())
        for df, seed in [(docs, 1), (docs.repartition(5), 1), (docs, 2)]
    )
    assert_valid_mix(baseline, rows, weights, 0.4, 2.5)
    assert_same_rows(baseline, repartitioned)
    with pytest.raises(AssertionError):
        assert_same_rows(baseline, reseeded)


def test_excess_budget_upsamples_all_documents_to_max_epochs(spark):
    mix = plan_mix(
        documents(spark, make_corpus()[:400]), [1, 7], budget_share=10, max_epochs=3
    )
    assert {row["copies"] for row in rows_of(mix.repetitions())} == {3}


def test_empty_input_returns_empty_mix(spark):
    assert plan_production_mix(documents(spark, [])).repetitions().isEmpty()
