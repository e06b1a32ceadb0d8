"""Test that each stage's output feeds the next and that an interrupted pipeline resumes."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_texts, prose
from tests.support.rows import assert_same_rows, rows_of


def test_pipeline_handles_bad_records_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    languages = ["en", "de"] * 30
    clean = [
        (n, prose(150, n, lang), lang, "abc"[n % 3]) for n, lang in enumerate(languages)
    ]
    # The password is a dummy value for this test.
    secret_row = (70, f"{prose(80, 70)} password=hunter22 {prose(9, 71)}", None, None)
    retained = [
        *clean,
        secret_row,
        (71, make_edge_case_texts()[-1], "en", "a"),
        (None, prose(50, 72), "en", "a"),
    ]
    duplicates = [
        clean[0],
        (80, clean[2][1].upper(), "en", "a"),
        (81, f"{clean[4][1]} the", "en", "b"),
    ]
    unknown_lang_rows = [
        (90, prose(99, 1, "ru"), None, "a"),
        (91, None, "en", "a"),
        (92, "", "en", "a"),
    ]
    docs = documents(spark, retained + duplicates + unknown_lang_rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    output_dir = f"{tmp_path}/output"
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    Path(output_dir, "secret_scan", "1", "_temporary").mkdir(parents=True)
    packed = rows_of(corpus_pipeline.run(spark, tmp_path, output_dir))
    stage_dfs = [
        corpus_pipeline.read_completed_stage(spark, output_dir, name)
        for name in stage_names
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, masked, mixed = map(rows_of, stage_dfs[:-1])
    assert_same_rows(filtered, documents(spark, retained + duplicates))
    assert_same_rows(deduplicated, documents(spark, retained))
    expected_texts = {
        row[0]: row[1].replace("password=hunter22", "[REDACTED]") for row in retained
    }
    assert {row["doc_id"]: row["text"] for row in masked} == expected_texts
    assert all(row["n_chars"] == len(row["text"]) and row in masked for row in mixed)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts.values()) == {1, 2}
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == copy_counts

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in stage_names]
    )
    assert_same_rows(corpus_pipeline.run(spark, tmp_path, output_dir), packed)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()
