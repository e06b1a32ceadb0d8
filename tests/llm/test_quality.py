"""Tests for text quality metrics and host filtering based on smoothed failure rates."""

import random
from collections import Counter

import numpy as np
import pytest

from clientloom.llm.quality import (
    apply_quality_rules,
    fit_beta_prior,
    compute_text_metrics,
)
from clientloom.sources.collections import dataframe_from_columns
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    prose,
    with_edge_case_rows,
    split_words,
)
from tests.support.rows import assert_same_rows, read_rows, rows_of


def reference_quality_metrics(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_quality_metrics_match_reference(spark, sample):
    rng = random.Random(1)
    passage = " ".join(f"p{n}" for n in range(15))
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\r\n"], k=length))
        for length in range(120)
    ]
    texts += [f"{passage} {' '.join(map(str, range(n)))} {passage}" for n in (69, 70)]
    texts += ["a " * n for n in (7, 8, 9)] + [
        row["text"] for row in read_rows(sample, "documents")
    ]
    rows = with_edge_case_rows(texts)
    expected = [reference_quality_metrics(*row) for row in rows]
    assert_same_rows(
        apply_quality_rules(documents(spark, rows)).select(*expected[0]), expected
    )


@pytest.mark.usefixtures("cramped")
def test_blocks_high_failure_rate_host_only_with_enough_documents(spark):
    counts_by_host = {"spam": (10, 90), "unlucky": (1, 2), None: (5, 0)}
    counts_by_host |= {f"host{n}": (20, n % 3) for n in range(60)}
    rows = [
        (text, None, host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for text in [prose(40, seed=1)] * n_passing + ["too short"] * n_failing
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    actual = rows_of(apply_quality_rules(docs_df))
    expected_counts = {
        host: n_passing
        for host, (n_passing, _) in counts_by_host.items()
        if host != "spam"
    }
    assert Counter(row["host"] for row in actual if row["kept"]) == expected_counts
    rates = {row["host"]: row["host_rate"] for row in actual}
    assert 0 < rates[None] < rates["unlucky"] < 0.5 < rates["spam"] < 0.9


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    mean, strength = fit_beta_prior(
        dataframe_from_columns(
            spark, host_docs=doc_counts, host_failures=failure_counts
        )
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.1)


def test_quality_metrics_handle_empty_input_and_avoid_python_udfs(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
    plan = get_executed_plan(
        compute_text_metrics(documents(spark, [(1, "a")]), "source")
    )
    assert "Python" not in plan and "InArrow" not in plan
