"""Encode documents into token ids and character spans using a ``tokenizers`` JSON file.

Byte-level BPE never merges across word boundaries, so each task encodes every distinct word once
and assembles documents from the cached results. The output matches encoding each document in one
call, at a fraction of the cost. Other tokenizers fall back to encoding whole texts.
"""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain, pairwise, repeat
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from clientloom.llm.batches import lengths_to_offsets, concat_ranges, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_TOKENS = 2_500_000
_SEGMENTS_PER_CALL, _WORDS_PER_CALL = 512, 32
# UTF-8 leading bytes that never start whitespace: visible ASCII and most multi-byte sequences.
_WORD_START_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_PUNCTUATION = b""".,;:!?)"#$%&*"""
# Latin, Greek or Cyrillic letters after an optional space, which the pre-tokenizer never splits.
_PLAIN_WORD = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"
# Byte-level vocabularies map visible bytes to themselves and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))
_NUL = chr(_BYTE_TO_UNICODE[0])

# Concatenated token ids, their segment-relative spans, and the token count per segment.
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's contents (a few megabytes) so each executor receives them once.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE that never merges the NUL byte."""
    pre_tokenizer_config = tokenizer.pre_tokenizer and json.loads(
        tokenizer.pre_tokenizer.__getstate__()
    )
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        required_config.items() <= (pre_tokenizer_config or {}).items()
        and tokenizer.normalizer is None
        and isinstance(model, BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(t.content.split() == [t.content] for t in added_tokens)
        and not any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
        and [token for token in tokenizer.get_vocab() if _NUL in token] == [_NUL]
    )


def _find_safe_boundaries(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of guaranteed token boundaries before and between each pair of bytes."""
    split_before, split_between = np.zeros((2, 256, 256), bool)
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    start_bytes = list(
        set(_WORD_START_BYTES) - {content[0] for content in added_tokens}
    )
    split_before[np.ix_(list(b" \n"), start_bytes)] = split_between[
        ord("\n"), start_bytes
    ] = True
    split_between[
        np.ix_(
            list(ascii_letters.encode()),
            list(set(_PUNCTUATION).difference(*added_tokens)),
        )
    ] = True
    return split_before.ravel(), split_between.ravel()


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with ``offsets`` delimiting each text."""

    ids: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Token spans and text boundaries within a batch of concatenated texts, in code points."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray


class Encoder:
    """Encodes texts without adding special tokens, using a bounded word cache."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._cuts = (
            _find_safe_boundaries(self._tokenizer)
            if _supports_wordwise_encoding(self._tokenizer)
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._firsts, self._counts = np.zeros((2, 0), np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._spans = np.zeros((2, 0), np.int32)

    def _encode_any(self, segments: pa.Array) -> Iterator[_Encoded]:
        for batch in batched(segments.to_pylist(), _SEGMENTS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            spans = np.fromiter(chain(*encoded.offsets), np.int32).reshape(-1, 2).T
            counts = np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            yield np.array(encoded.ids, np.uint32), spans, counts

    def _encode_plain(self, words: pa.Array) -> _Encoded:
        """Encode batches of NUL-terminated words directly with the BPE model."""
        data, offsets = text_bytes(
            pc.binary_join_element_wise(words.cast(pa.string()), "", "\0")
        )
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        model = self._tokenizer.model
        batch_ranges = pairwise([*offsets[:-1:_WORDS_PER_CALL].tolist(), len(data)])
        ids = np.array(
            [
                t.id
                for start, end in batch_ranges
                for t in model.tokenize(byte_level_text[start:end])
            ],
            np.uint32,
        )
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        is_nul = ids == model.token_to_id(_NUL)
        counts = np.diff(np.flatnonzero(is_nul), prepend=-1) - 1
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        spans = np.stack(
            [char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]]
        )
        spans = spans[:, ~is_nul] - np.repeat(char_offsets[offsets[:-1]], counts)
        return ids[~is_nul], spans.astype(np.int32), counts

    def _learn(self, segments: pa.Array) -> None:
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & bool(self._cuts)
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        encoded_batches = self._encode_plain(
            segments.take(plain_indices)
        ), *self._encode_any(segments.take(other_indices))
        ids, spans, counts = (np.hstack(column) for column in zip(*encoded_batches))
        inverse_order = np.argsort(
            np.append(plain_indices, other_indices), kind="stable"
        )
        self._firsts = np.append(
            self._firsts, len(self._ids) + lengths_to_offsets(counts)[inverse_order]
        )
        self._counts = np.append(self._counts, counts[inverse_order])
        self._ids, self._spans = np.append(self._ids, ids), np.hstack(
            [self._spans, spans]
        )

    def _segment(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe token boundaries. Return the segments and per-text segment offsets."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts:
            byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
            byte_pairs[
                text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
            ] = 0
            is_boundary[:-2] = self._cuts[0][byte_pairs]
            is_boundary[1:-1] |= self._cuts[1][byte_pairs]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return segments, np.searchsorted(boundaries, text_offsets)

    def _look_up(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's cache index and each segment's token count, encoding cache misses."""
        if len(self._ids) > _REMEMBERED_TOKENS:
            self._forget()
        dictionary_array = segments.dictionary_encode()
        unique_segments = dictionary_array.dictionary.to_numpy(zero_copy_only=False)
        segment_ids = np.fromiter(
            map(self._numbers.get, unique_segments, repeat(-1)),
            np.int64,
            len(unique_segments),
        )
        cache_misses = np.flatnonzero(segment_ids < 0)
        segment_ids[cache_misses] = len(self._numbers) + np.arange(len(cache_misses))
        self._numbers.update(
            zip(unique_segments[cache_misses], segment_ids[cache_misses].tolist())
        )
        self._learn(dictionary_array.dictionary.take(cache_misses))
        dictionary_indices = dictionary_array.indices.to_numpy()
        counts = self._counts[segment_ids].take(dictionary_indices)
        return (
            concat_ranges(self._firsts[segment_ids].take(dictionary_indices), counts),
            counts,
        )

    def tokens(self, texts: pa.Array) -> Tokens:
        """Return the token ids of the texts. Null texts produce no tokens."""
        segments, segment_offsets = self._segment(texts)
        cache_indices, counts = self._look_up(segments)
        return Tokens(
            self._ids[cache_indices], lengths_to_offsets(counts)[segment_offsets]
        )

    def spans(self, texts: pa.Array) -> Spans:
        """Return each token's span. A character split across tokens is included in each span."""
        segments, segment_offsets = self._segment(texts)
        cache_indices, counts = self._look_up(segments)
        char_offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        base_offsets = np.repeat(char_offsets[:-1], counts)
        starts, ends = (
            positions[cache_indices] + base_offsets for positions in self._spans
        )
        return Spans(
            starts,
            ends,
            lengths_to_offsets(counts)[segment_offsets],
            char_offsets[segment_offsets],
        )
