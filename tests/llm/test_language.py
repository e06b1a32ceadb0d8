"""Test held-out language identification accuracy and rejection of unknown languages."""

import zlib
from collections import Counter

import numpy as np
import pytest

from clientloom.llm.language import identify_languages, train_language_model
from clientloom.llm.queries import language_predictions
from tests.llm.corpora import documents, prose, with_edge_case_rows
from tests.support.rows import read_rows, rows_of


def make_labelled_rows() -> list[tuple]:
    """Build training rows for two languages, the second of which uses two scripts."""
    lang_scripts = [("en", "en"), ("two", "de"), ("two", "ru")] * 60
    rows = [
        (n, prose(20 + n, n, script), lang)
        for n, (lang, script) in enumerate(lang_scripts)
    ]
    invalid_rows = [(-1, None, "xx"), (-2, "123", "yy"), (-3, "ñ", None)]
    return [*rows, rows[0], (None, "the", "en"), *invalid_rows]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, make_labelled_rows()), sample_per_language=50
    )


def test_held_out_accuracy_on_sample(spark, sample):
    true_langs = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    actual = rows_of(language_predictions(spark, sample))
    assert Counter(row["doc_id"] for row in actual) == Counter(list(true_langs))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in actual
    )
    held_out = [row for row in actual if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out])
        >= 0.97
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.02


def test_centroids_cover_multiple_scripts_and_reject_unknown_languages(spark, model):
    known_cases = [
        (script, n_words) for script in ("en", "de", "ru") for n_words in (3, 30, 3000)
    ]
    texts = [prose(n_words, 500, script) for script, n_words in known_cases]
    texts += [prose(100, 1, "es"), "日本語の文章です", "qxj kqz vvvv jjkq " * 20]
    actual = identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    predictions = [
        None if row["rejected"] else row["lang_pred"] for row in rows_of(actual)
    ]
    assert predictions == ["en"] * 3 + ["two"] * 6 + [None] * 3
    assert Counter(model.languages) == {"en": 4, "two": 4}


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows(["語", "½ ² _"])
    actual = rows_of(identify_languages(documents(spark, rows), model))
    texts = dict(rows)
    assert Counter(row["doc_id"] for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        if any(map(str.isalpha, texts[row["doc_id"]] or "")):
            assert row["lang_pred"] in ("en", "two") and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_training_is_independent_of_partitioning(spark, model):
    docs = documents(spark, make_labelled_rows()[::-1]).repartition(3)
    assert (
        train_language_model(docs, sample_per_language=50).centroids == model.centroids
    ).all()


def test_ties_are_broken_by_language_name(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    actual = rows_of(identify_languages(docs, train_language_model(docs)))
    assert [(row["lang_pred"], row["rejected"]) for row in actual] == [("a", False)] * 2


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    assert (
        identify_languages(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
