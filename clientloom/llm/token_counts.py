"""Count tokens per section or field so that the counts sum to the document total.

Encoding sections separately produces different tokens from those a model sees. Each document is
therefore encoded once, and its token spans are joined to its section intervals. Both are sorted
and stored in the same row, so the interval join is a task-local merge with no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_chunks,
)
from clientloom.llm.columns import null_to_empty
from clientloom.llm.encoding import Encoder, Spans, broadcast_tokenizer
from clientloom.operators.sizes import ensure_parallelism

# How to attribute a token that spans several sections: to the one with the largest character
# overlap (ties go to the earliest), to the first, or to the last.
ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTION_SCHEMA = "name string, start long, end long, n_tokens long, n_crossing long"


def _section_struct(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), text.alias("text"))


def line_sections(text: Column | str) -> Column:
    """Split text into a ``lead`` line and ``body`` lines, each with its trailing whitespace."""
    lines = F.regexp_extract_all(
        null_to_empty(text), F.lit(r"(?s)\A\z|(?=.)\s*+[^\n]*+\s*+"), 0
    )
    return F.transform(
        lines,
        lambda line, index: _section_struct(
            F.when(index == 0, "lead").otherwise("body"), line
        ),
    )


def field_sections(fields: Sequence[str], separator: str = "\n") -> Column:
    """Build one document section per column. Each separator belongs to the preceding field."""
    suffixes = [separator] * (len(fields) - 1) + [""]
    texts = (
        F.concat(null_to_empty(field), F.lit(suffix))
        for field, suffix in zip(fields, suffixes)
    )
    return F.array(*map(_section_struct, map(F.lit, fields), texts))


def _assign_tokens_to_sections(
    tokens: Spans, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that cross a boundary."""
    first = np.searchsorted(boundaries, tokens.starts, "right") - 1
    last = np.maximum(np.searchsorted(boundaries, tokens.ends, "left") - 1, first)
    crossing = np.flatnonzero(last > first)
    if rule != "majority":
        return first if rule == "first" else last, crossing
    n_spanned = last[crossing] - first[crossing] + 1
    token_idx = np.repeat(crossing, n_spanned)
    section_idx = concat_ranges(first[crossing], n_spanned)
    starts = np.maximum(tokens.starts[token_idx], boundaries[section_idx])
    overlap = np.minimum(tokens.ends[token_idx], boundaries[section_idx + 1]) - starts
    first[crossing] = section_idx[
        np.lexsort((section_idx, -overlap, token_idx))[run_starts(token_idx)]
    ]
    return first, crossing


def _count_section_tokens(
    chunk: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    tokens = encoder.spans(chunk["text"])
    names, lengths = chunk["sections"].flatten().flatten()
    boundaries = lengths_to_offsets(lengths.to_numpy())
    section_idx, crossing = _assign_tokens_to_sections(tokens, boundaries, rule)
    sections_per_doc = pc.list_value_length(chunk["sections"]).fill_null(0).to_numpy()
    doc_starts = np.repeat(tokens.text_offsets[:-1], sections_per_doc)
    sections = {
        "name": names,
        "start": boundaries[:-1] - doc_starts,
        "end": boundaries[1:] - doc_starts,
        "n_tokens": np.bincount(section_idx, minlength=len(names)),
        "n_crossing": np.bincount(section_idx[crossing], minlength=len(names)),
    }
    section_lists = to_list_array(
        pa.record_batch(sections).to_struct_array(),
        lengths_to_offsets(sections_per_doc),
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(tokens.offsets),
            "sections": section_lists,
        }
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, total ``n_tokens`` and per-section counts in ``sections``.

    ``sections`` is an array of ``name`` and ``text`` structs, as built by :func:`line_sections` or
    :func:`field_sections`; the document is their concatenated text. Each output section has its
    ``name``, ``start`` and ``end`` in code points, ``n_tokens``, and ``n_crossing``: how many of
    its tokens cross a section boundary and were assigned by ``rule``, one of ``ATTRIBUTION_RULES``.

    - A null or empty section gets no tokens, and a null array is a document without sections.
    - Long documents are not truncated. Section counts always sum to the document total.
    - Each input row produces one output row, including duplicates and rows with a null ID.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in text_chunks(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            yield _count_section_tokens(chunk, encoder, rule)

    def to_name_and_length(section: Column) -> Column:
        return F.struct(
            section["name"], F.length(null_to_empty(section["text"])).alias("length")
        )

    sections_df = ensure_parallelism(docs, "doc_id").select(
        "doc_id", sections.alias("sections")
    )
    full_text = F.array_join(F.col("sections")["text"], "").alias("text")
    input_df = sections_df.select(
        "doc_id",
        full_text,
        F.transform("sections", to_name_and_length).alias("sections"),
    )
    id_type = input_df.schema["doc_id"].dataType.simpleString()
    output_schema = (
        f"doc_id {id_type}, n_tokens long, sections array<struct<{_SECTION_SCHEMA}>>"
    )
    return input_df.mapInArrow(count_partition_tokens, output_schema)
