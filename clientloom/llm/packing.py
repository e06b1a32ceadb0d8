"""Pack documents into fixed-length training sequences using best-two-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of
bounded size, each packed by one task. A shard has the same length distribution as the corpus, so
it packs about as efficiently: the only overhead is its last, partially filled sequence.
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.llm.batches import lengths_to_offsets, concat_ranges, text_chunks
from clientloom.llm.encoding import Encoder, broadcast_tokenizer
from clientloom.operators.sizes import ensure_parallelism
from clientloom.sources.scratch import stage_with_metrics

TOKEN_DTYPE = np.dtype("<u4")

_KEY = "_packing_key"


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self._lengths = sorted(self._items)

    def longest(self, capacity: int) -> int | None:
        """Return the largest item length that fits in ``capacity``, or None."""
        index = bisect_right(self._lengths, capacity)
        return self._lengths[index - 1] if index else None

    def best_two(self, capacity: int, threshold: int) -> tuple[int, ...]:
        """Return the lengths of the best-fitting item pair, both above ``threshold``, if any."""
        best_pair, best_total = (), 0
        low = bisect_right(self._lengths, threshold)
        high = bisect_right(self._lengths, capacity) - 1
        while low <= high and best_total < capacity:
            short = self._lengths[low]
            long = self._lengths[high]
            if short + long > capacity:
                high -= 1
                continue
            if short + long > best_total and (
                low < high or len(self._items[short]) > 1
            ):
                best_pair = (long, short)
                best_total = short + long
            low += 1
        return best_pair

    def take(self, length: int) -> int:
        item = self._items[length].pop()
        if not self._items[length]:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        return item

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self._lengths, length)
        self._items[length].append(item)


def best_two_fit(
    lengths: Sequence[int], capacity: int, threshold: int = 0
) -> Iterator[list[int]]:
    """Pack items with lengths from 1 to ``capacity`` into bins (Friesen and Langston, 1991).

    Each bin is filled greedily with the longest item that fits. Its smallest item is then swapped
    for two unpacked items if they leave less free space. Only items longer than ``threshold`` are
    swapped in. Yields each bin's item indices.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.longest(capacity):
        items, remaining = [], capacity
        while length := unpacked.longest(remaining):
            items.append(unpacked.take(length))
            remaining -= length
        smallest = lengths[items[-1]]
        if (
            remaining
            and sum(pair := unpacked.best_two(remaining + smallest, threshold))
            > smallest
        ):
            replaced, items[-1:] = items[-1], map(unpacked.take, pair)
            unpacked.put_back(replaced, smallest)
        yield items


def _pack_fewest_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Try several swap thresholds, since early bins can use up short items that later ones need."""
    thresholds = 0, capacity // 6, capacity // 4
    return min(
        (list(best_two_fit(lengths, capacity, threshold)) for threshold in thresholds),
        key=len,
    )


def tokenize_and_split_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` rows, append ``end_id``, and split them to fit ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length``, and ``ids`` as
    little-endian uint32 values. Only a document's first piece can be shorter than ``capacity``.
    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are kept.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in text_chunks(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            tokens = encoder.tokens(chunk["text"])
            ids = np.insert(tokens.ids, tokens.offsets[1:], end_id).astype(
                TOKEN_DTYPE, copy=False
            )
            doc_lengths = np.diff(tokens.offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            byte_offsets = (lengths_to_offsets(length) * TOKEN_DTYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                }
            )

    df = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    id_type = df.schema["doc_id"].dataType.simpleString()
    return df.mapInArrow(
        tokenize_and_split,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are contiguous and never exceed ``capacity``. A full-length piece is its own sequence.
    For the rest, only the lengths are sent to the packing tasks, about ``shard_pieces`` per task.

    - Duplicate rows are each packed. Ties in length are broken by row order.
    - A null length, or one outside 1 to ``capacity``, is an error. Empty input returns no rows.
    """
    length = F.col("length")
    keyed, metrics = stage_with_metrics(
        pieces.drop("sequence_id", "offset").withColumn(
            _KEY, F.monotonically_increasing_id()
        ),
        short=F.count_if(length < capacity),
        unfit=F.count("*") - F.count_if(length.between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_KEY)
        keys = shard[_KEY].to_pylist()
        lengths = shard["length"].to_pylist()
        sequence_ids = [0] * len(keys)
        offsets = [0] * len(keys)
        for items in _pack_fewest_bins(lengths, capacity):
            offset = 0
            for item in items:
                sequence_ids[item], offsets[item] = keys[items[0]], offset
                offset += lengths[item]
        return pa.table({_KEY: keys, "sequence_id": sequence_ids, "offset": offsets})

    n_shards = max(1, math.ceil(metrics["short"] / shard_pieces))
    shard_id = F.pmod(F.hash(_KEY), F.lit(n_shards)).alias("shard")
    short_df = keyed.filter(length < capacity)
    shards = (
        short_df.select(_KEY, length, shard_id)
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
    )
    assignments = shards.applyInArrow(
        pack_shard, f"{_KEY} long, sequence_id long, offset long"
    )
    full_piece_cols = {"sequence_id": F.col(_KEY), "offset": F.lit(0).cast("long")}
    full_df = keyed.filter(length == capacity).withColumns(full_piece_cols)
    return full_df.unionByName(short_df.join(assignments.hint("merge"), _KEY)).drop(
        _KEY
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
