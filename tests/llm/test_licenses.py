"""Test diagonal-voting license detection against a naive search and on reworded notices."""

import random
import re
from unittest.mock import patch

import pytest

from clientloom.llm import licenses
from clientloom.llm.license_templates import NOTICES, TEMPLATES, Template
from clientloom.llm.licenses import scan_licenses
from clientloom.llm.queries import license_findings
from tests.llm.corpora import ascii_lower, documents, prose, with_edge_case_rows
from tests.support.rows import assert_same_rows, read_rows, rows_of

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
}
BASE_LICENSE_PHRASES["cc by nc"] = "cc-by-nc"


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_license_search(doc_id: int | None, text: str | None) -> dict:
    words = words_in(text)
    ngrams = (
        (pos, " ".join(words[pos : pos + n]))
        for pos in range(len(words))
        for n in (3, 4)
    )
    labels_by_pos = {
        pos: BASE_LICENSE_PHRASES[ngram]
        for pos, ngram in ngrams
        if ngram in BASE_LICENSE_PHRASES
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(labels_by_pos),
        "first_word": min(labels_by_pos, default=None),
        "last_word": max(labels_by_pos, default=None),
        "base_labels": ",".join(sorted(set(labels_by_pos.values()))),
    }


def test_finds_base_phrases_at_any_position(spark, sample, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Under the",
        "the MIT",
        "MIT License",
        "Apache License",
        "version 2.0",
        "CC",
        "by-NC",
    ]
    texts = [
        "cc by nc " * 500,
        "under the mit é license",
        "under the mİt license",
        "cc by",
    ]
    texts += [" ".join(rng.choices(fragments, k=40)) for _ in range(60)]
    texts += [f"{prose(30_000, seed=1)} under_the\nMIT-license"]
    rows = with_edge_case_rows(
        texts + [row["text"] for row in read_rows(sample, "documents")]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows_of(license_findings(spark, tmp_path))
    expected = [reference_license_search(*r) for r in rows]
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in actual), expected
    )
    for row in actual:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])


def test_distinguishes_notices_and_tolerates_rewording(spark):
    words = words_in(NOTICES[0].text)
    reworded = [
        *words[:10],
        "two",
        "more",
        *words[10:25],
        *words[26:35],
        "other",
        *words[36:],
    ]
    texts = [notice.text for notice in NOTICES] + [" ".join(reworded)]
    edge_cases = [
        " ".join(words[:20]),
        " ".join(words[25:] + words[:25]),
        " ".join(words * 2),
    ]
    padded = [
        f"{prose(50, seed=1)} {text} {prose(50, seed=2)}" for text in texts + edge_cases
    ]
    scanned = rows_of(
        scan_licenses(documents(spark, list(enumerate(padded)))).orderBy("doc_id")
    )
    fuzzy_matches = [
        [m for m in row["matches"] if not TEMPLATES[m["template"]].exact]
        for row in scanned
    ]
    for text, label, (match,) in zip(
        texts, [*(n.label for n in NOTICES), "mit"], fuzzy_matches
    ):
        assert (match["label"], match["start"]) == (label, 50)
        assert match["end"] == 50 + len(words_in(text))
    assert fuzzy_matches[len(NOTICES)][0]["score"] == (len(words) - 2) / len(reworded)
    assert [len(matches) for matches in fuzzy_matches[len(texts) :]] == [0, 0, 2]


def test_accepts_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [Template("gpl", "GPL")])


def test_builds_ngrams_only_from_template_vocabulary(spark):
    text = f"{'unknown to the ' * 1000} unknown CC BY-NC {'of other words ' * 1000}"
    with patch.object(licenses, "_grams", wraps=licenses._grams) as grams_spy:
        (row,) = rows_of(scan_licenses(documents(spark, [(1, text)])))
    assert (row["n_words"], [match["start"] for match in row["matches"]]) == (
        6004,
        [3001],
    )
    (call,) = (
        call for call in grams_spy.call_args_list if "doc_id" in call.args[0].columns
    )
    ngrams = licenses._grams(*call.args).select("place", "gram").orderBy("place")
    assert ngrams.collect() == [(0, None), (3001, "cc by nc"), (3002, "by nc of")]


@pytest.mark.parametrize("k", [1, 3, 4])
def test_finds_phrases_at_every_offset_with_ascii_only_case_folding(spark, k):
    # The phrases and their misspellings are synthetic test data.
    phrases = ["Keep the Émile terms", "ΟΡΟΣ für İda 2"]
    variants = [
        *phrases,
        "KEEP THE ÉMILE TERMS",
        "keep the émile terms",
        "ορος für İda 2",
    ]
    variants += [
        "\N{KELVIN SIGN}eep the Émile terms",
        "ΟΡΟΣ FÜR İda 2",
        "ΟΡΟΣ FüR İDA 2",
    ]
    texts = [
        f"{'x ' * n}{text}{' y' * m}"
        for text in variants
        for n in range(5)
        for m in (0, 1)
    ]
    texts += [chr(code).join(["", *phrases[0].split(), ""]) for code in range(0xA1)]
    rows, expected = with_edge_case_rows(texts), []
    for doc_id, text in rows:
        words, tokenized_phrases = words_in(text), list(map(words_in, phrases))
        starts = [
            pos
            for pos in range(len(words))
            if words[pos : pos + 4] in tokenized_phrases
        ]
        expected.append({"doc_id": doc_id, "n_words": len(words), "start": starts})
    templates = [Template("own", phrase, exact=True) for phrase in phrases]
    scanned = scan_licenses(documents(spark, rows), templates, k)
    assert_same_rows(scanned.select("doc_id", "n_words", "matches.start"), expected)


def test_matching_is_independent_of_locale(spark):
    # The phrase is synthetic test data. In the Turkish locale, "I" does not lowercase to "i".
    templates = [Template("own", "Keep this Émile notice", exact=True)]
    docs = documents(
        spark, [(1, "KEEP THIS ÉMILE NOTICE"), (2, "KEEP THİS ÉMILE NOTICE")]
    )
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        scanned = rows_of(
            scan_licenses(docs, templates).select("doc_id", "matches.start")
        )
    finally:
        locale_class.setDefault(original_locale)
    assert_same_rows(scanned, [{"doc_id": 1, "start": [0]}, {"doc_id": 2, "start": []}])
