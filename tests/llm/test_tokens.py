"""Tests for encoding, token attribution and packing against the tokenizer's full-text output."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientloom.llm import encoding
from clientloom.llm.encoding import DEFAULT_TOKENIZER, Encoder
from clientloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split_documents,
    pack_pieces,
)
from clientloom.llm.queries import packed_pieces, build_packing_manifest, section_tokens
from clientloom.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    field_sections,
    line_sections,
)
from tests.llm.corpora import documents, prose, with_edge_case_rows
from tests.support.rows import assert_same_rows, read_rows, rows_of

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85 　aé1'.😀語",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "\n\n",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    max_size=6,
)


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_TOKENS", 300)
    encoder = Encoder(read_tokenizer_definition(name))
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))

    @given(TEXTS_STRATEGY)
    @settings(max_examples=400, deadline=None)
    def assert_matches_reference(texts):
        column = pa.array(["skipped", *texts], pa.string())[1:]
        tokens = encoder.tokens(column)
        spans = encoder.spans(column)
        for text, text_offset, (start, end) in zip(
            texts, spans.text_offsets, pairwise(tokens.offsets)
        ):
            expected = reference_tokenizer.encode(text or "", add_special_tokens=False)
            span_starts = spans.starts[start:end] - text_offset
            span_ends = spans.ends[start:end] - text_offset
            assert tokens.ids[start:end].tolist() == expected.ids
            assert list(zip(span_starts, span_ends)) == expected.offsets

    assert_matches_reference()


def reference_token_allocation(
    tokenizer: Tokenizer, sections: list[str], rule: str
) -> list[tuple]:
    section_spans = list(pairwise(accumulate(map(len, sections), initial=0)))
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in tokenizer.encode("".join(sections)).offsets:
        overlaps = {
            n: min(end, b) - max(start, a) for n, (a, b) in enumerate(section_spans)
        }
        overlapping = [n for n, overlap in overlaps.items() if overlap > 0]
        section_by_rule = dict(
            first=overlapping[0],
            last=overlapping[-1],
            majority=max(overlapping, key=overlaps.get),
        )
        token_counts[section_by_rule[rule]] += 1
        crossing_counts[section_by_rule[rule]] += len(overlapping) > 1
    return [
        (*span, token_counts[n], crossing_counts[n])
        for n, span in enumerate(section_spans)
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_fields_follow_attribution_rule(spark, tokenizer, rule):
    rng = random.Random(1)
    rows = [(*row, "tion", None) for row in with_edge_case_rows(["informa"])]
    for doc_id in range(100, 300):
        text = "".join(rng.choices([" information", " the", "😀", "\n\n", "é"], k=5))
        first_split, second_split = sorted(rng.choices(range(len(text)), k=2))
        rows.append(
            (
                doc_id,
                text[:first_split],
                text[first_split:second_split],
                text[second_split:],
            )
        )
    sections = field_sections(["text", "lang", "source"], separator="")
    actual = rows_of(count_tokens(documents(spark, rows), sections, rule))
    fields_by_id = {
        doc_id: [field or "" for field in fields] for doc_id, *fields in rows
    }
    assert Counter(row["doc_id"] for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        expected = reference_token_allocation(
            tokenizer, fields_by_id[row["doc_id"]], rule
        )
        assert [tuple(section.values())[1:] for section in row["sections"]] == expected
        assert row["n_tokens"] == sum(
            section["n_tokens"] for section in row["sections"]
        )
    assert (
        sum(section["n_crossing"] for row in actual for section in row["sections"])
        > 100
    )


def test_line_sections_cover_text_and_token_counts_sum_to_total(
    spark, tokenizer, sample, tmp_path
):
    rows = with_edge_case_rows([row["text"] for row in read_rows(sample, "documents")])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows_of(section_tokens(spark, tmp_path))
    text_by_id = dict(rows)
    assert len(actual) == len(rows)
    for row in actual:
        text = text_by_id[row["doc_id"]] or ""
        assert (
            row["n_tokens"] == sum(row["section_tokens"]) == len(tokenizer.encode(text))
        )
        assert row["lead_tokens"] + row["body_tokens"] == row["n_tokens"]
        n_nonblank_lines = sum(bool(line.strip()) for line in text.split("\n"))
        assert len(row["section_starts"]) == max(n_nonblank_lines, 1)


def test_handles_null_sections_and_empty_input(spark):
    null_sections = F.lit(None).cast("array<struct<name string, text string>>")
    counts_df = count_tokens(documents(spark, [(1, "text")]), null_sections)
    assert rows_of(counts_df) == [{"doc_id": 1, "n_tokens": 0, "sections": []}]
    assert count_tokens(documents(spark, []), line_sections("text")).isEmpty()
    assert build_packing_manifest(documents(spark, [])).isEmpty()


def reference_pieces(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[dict]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            metadata = {
                "doc_id": doc_id,
                "piece": piece_index,
                "start": start,
                "length": end - start,
            }
            pieces.append(metadata | {"ids": ids[start:end].tobytes()})
    return pieces


def validate_and_group_sequences(
    pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID, asserting they are contiguous from offset 0 and fit capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequence = sequences[piece["sequence_id"]]
        assert (
            sum(p["length"] for p in sequence)
            == piece["offset"]
            <= capacity - piece["length"]
        )
        sequence.append(piece)
    return sequences


def test_packs_every_token_exactly_once_across_shards(spark, tokenizer):
    rows = with_edge_case_rows(
        [prose(seed % 45, seed) for seed in range(500)] + [" the" * 63]
    )
    packed_df = pack_pieces(
        tokenize_and_split_documents(documents(spark, rows), 64, 2),
        64,
        shard_pieces=100,
    )
    expected = reference_pieces(tokenizer, rows, 64)
    assert_same_rows(packed_df.select(*expected[0]), expected)
    sequences = validate_and_group_sequences(rows_of(packed_df), 64)
    expected_ids = {
        sequence_id: b"".join(p["ids"] for p in pieces)
        for sequence_id, pieces in sequences.items()
    }
    assert {
        row["sequence_id"]: row["ids"] for row in rows_of(assemble_sequences(packed_df))
    } == expected_ids


def test_sample_packs_within_half_percent_of_lower_bound(spark, tokenizer, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = reference_pieces(tokenizer, rows, 1024)
    actual = rows_of(packed_pieces(spark, sample))
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in actual), expected
    )
    assert (
        len(validate_and_group_sequences(actual, 1024))
        <= 1.005 * sum(p["length"] for p in actual) / 1024
    )


def test_best_two_fit_replaces_smallest_item_with_pair_to_fill_bin():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [
        [lengths[index] for index in indices] for indices in best_two_fit(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 3, 3]]


@given(st.lists(st.integers(1, 20)))
def test_every_item_is_packed_once(lengths):
    bins = list(best_two_fit(lengths, 20))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(sum(lengths[index] for index in indices) <= 20 for indices in bins)


def test_raises_when_piece_does_not_fit_any_sequence(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(6).toDF("length"), 4)
