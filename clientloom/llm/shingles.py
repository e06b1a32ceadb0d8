"""Convert documents to sets of word shingles, sorted in a global order with rare shingles first.

Each shingle is identified by a 64-bit hash, truncated to 55 bits when ranked. Text is read twice
and never shuffled. Only one hash per shingle is shuffled, packed into arrays by target bucket.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clientloom import settings
from clientloom.llm.batches import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    text_chunks,
)
from clientloom.sources.scratch import stage, stage_with_metrics

DIGEST_COLUMNS = ["n_shingles", "digest_high", "digest_low"]
PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]

_POSTINGS_PER_BUCKET = 1 << 20
_TASKS_PER_PARTITION = 8
_MAX_HOT_SHINGLES = 1 << 18
_HOT_SHINGLE_SAMPLES = 20
_HASH_BITS = 55
_TOP_LEVEL = 255
_LEVELS_PER_DOUBLING = 8


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lower-cased word and the index of the text it belongs to."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], text_indices


def _deduplicate_segments(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment in place and return the deduplicated values and new segment lengths."""
    offsets = lengths_to_offsets(lengths)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], np.diff(lengths_to_offsets(is_first[:-1])[offsets])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    word_hashes, text_indices = _hash_words(texts)
    counts = np.bincount(text_indices, minlength=len(texts))
    # Zero padding separates the texts and completes the single shingle of a short text.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * text_indices] = word_hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded[offset : offset - width])
    n_windows = np.maximum(counts - width + 1, counts > 0)
    return _deduplicate_segments(
        shingles[concat_ranges(lengths_to_offsets(counts + width)[:-1], n_windows)],
        n_windows,
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values.view(np.int64))[offsets])


def _doc_partition_hash(doc_ids: np.ndarray) -> np.ndarray:
    """Return a uniform, non-negative hash for partitioning shingles by document."""
    return mix64(doc_ids) >> 1


def _pack_postings(
    partition_keys: np.ndarray, n_buckets: int, docs: np.ndarray, shingles: np.ndarray
) -> pa.Table:
    """Pack postings into one row per non-empty bucket, with parallel document and shingle arrays."""
    bucket_ids = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    return pa.table(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "docs": to_list_array(docs[order], offsets),
            "shingles": to_list_array(shingles.view(np.int64)[order], offsets),
        }
    )


def _parity_bitmaps(shingles: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """Build a parity bitmap for each set, in which every shingle flips one bit."""
    bitmaps = np.zeros((len(PARITY_COLUMNS), len(lengths)), np.int64)
    set_indices = np.repeat(np.arange(len(lengths)), lengths)
    np.bitwise_xor.at(
        bitmaps,
        ((shingles >> 6) % len(PARITY_COLUMNS), set_indices),
        1 << (shingles & 63),
    )
    return dict(zip(PARITY_COLUMNS, bitmaps))


class ShingledCorpus:
    """The ``width``-word shingles of a DataFrame with ``doc_id`` and ``text`` columns.

    ``digests`` has one row per input row, with its ``doc_id`` and the ``DIGEST_COLUMNS``.
    Identical shingle sets have identical digests.
    """

    def __init__(self, docs: DataFrame, width: int):
        self._docs, self._width = docs, width
        max_slice_rows = settings.max_slice_rows(docs.sparkSession)
        self._samples_when_hot = min(_HOT_SHINGLE_SAMPLES, max_slice_rows)
        sample_interval = max_slice_rows // self._samples_when_hot

        def summarize_docs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                shingles, sizes = shingle_sets(chunk["text"], width)
                offsets = lengths_to_offsets(sizes)
                doc_hashes = _doc_partition_hash(
                    chunk["doc_id"].fill_null(0).to_numpy()
                )
                is_sampled = (
                    mix64(shingles + np.repeat(doc_hashes, sizes)) % sample_interval
                    == 0
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "home": doc_hashes.view(np.int64),
                        "n_shingles": sizes,
                        "digest_high": _segment_sums(shingles, offsets),
                        "digest_low": _segment_sums(mix64(shingles), offsets),
                        "sample": to_list_array(
                            shingles[is_sampled].view(np.int64),
                            lengths_to_offsets(is_sampled)[offsets],
                        ),
                    }
                )

        long_fields = ", ".join(
            f"{name} long" for name in ["doc_id", "home", *DIGEST_COLUMNS]
        )
        summaries = docs.mapInArrow(
            summarize_docs, f"{long_fields}, sample array<long>"
        )
        self._described, metrics = stage_with_metrics(
            summaries, postings=F.sum("n_shingles")
        )
        self._postings = metrics["postings"]
        self.digests = self._described.drop("sample")

    def _hot_shingles(self) -> np.ndarray:
        """Estimate from a sample which shingles occur in too many documents for a single task.

        These hot keys only affect ordering and partitioning. The result is capped, since any
        shingle beyond the cap accounts for a negligible fraction of all postings.
        """
        counts = (
            self._described.select(F.explode("sample").alias("hash"))
            .groupBy("hash")
            .count()
        )
        hot_keys = counts.filter(F.col("count") > self._samples_when_hot).orderBy(
            F.desc("count"), "hash"
        )
        return hot_keys.limit(_MAX_HOT_SHINGLES).toArrow()["hash"].to_numpy()

    def ranked_sets(
        self, selected_digests: DataFrame, threshold: Fraction
    ) -> DataFrame:
        """Build frequency-ordered sets for the given ``digests`` rows that could have a match.

        Document frequencies are computed over the whole corpus. Shingles unique to one document
        sort first and cannot match, so only their count is kept. Documents with too many unique
        shingles to reach ``threshold`` are pruned.

        Returns ``doc_id``, ``size``, the ascending array ``shared`` and its bitmap in
        ``PARITY_COLUMNS``. Each element of ``shared`` packs a shingle's log-scaled frequency into
        the high bits and its hash into the low bits.
        """
        spark = self._docs.sparkSession
        width = self._width
        hot_keys = spark.sparkContext.broadcast(self._hot_shingles())
        min_buckets = math.ceil(self._postings / _POSTINGS_PER_BUCKET)
        n_buckets = max(min_buckets, settings.shuffle_partitions(spark))

        def is_hot(shingles: np.ndarray) -> np.ndarray:
            mask = pc.is_in(
                shingles.view(np.int64), pa.array(hot_keys.value, pa.int64())
            )
            return mask.to_numpy(zero_copy_only=False)

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                shingles, sizes = shingle_sets(chunk["text"], width)
                doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
                partition_keys = np.where(
                    is_hot(shingles), _doc_partition_hash(doc_ids), shingles
                )
                yield from _pack_postings(
                    partition_keys, n_buckets, doc_ids, shingles
                ).to_batches()

        def rank_shingles(bucket: pa.Table) -> pa.Table:
            doc_ids = flatten_list_array(bucket["docs"])
            shingles = flatten_list_array(bucket["shingles"]).view(np.uint64)
            distinct, inverse, counts = np.unique(
                shingles, return_inverse=True, return_counts=True
            )
            levels = np.minimum(_LEVELS_PER_DOUBLING * np.log2(counts), _TOP_LEVEL)
            levels = np.where(is_hot(distinct), _TOP_LEVEL, levels).astype(np.uint64)
            ranked = levels << _HASH_BITS | distinct >> (64 - _HASH_BITS)
            shared = np.flatnonzero((levels > 0)[inverse])
            return _pack_postings(
                _doc_partition_hash(doc_ids[shared]),
                n_buckets,
                doc_ids[shared],
                ranked[inverse[shared]],
            )

        def build_sets(postings: pa.Table, selected_docs: pa.Table) -> pa.Table:
            doc_ids = flatten_list_array(postings["docs"])
            selected_ids = selected_docs["doc_id"].to_numpy()
            order = np.argsort(doc_ids)
            starts, ends = (
                np.searchsorted(doc_ids[order], selected_ids, side)
                for side in ("left", "right")
            )
            shingles = flatten_list_array(postings["shingles"])[
                order[concat_ranges(starts, ends - starts)]
            ]
            shared, lengths = _deduplicate_segments(shingles, ends - starts)
            sizes = selected_docs["n_shingles"].to_numpy()
            columns = {
                "doc_id": selected_ids,
                "size": sizes,
                "shared": to_list_array(shared, lengths_to_offsets(lengths)),
            }
            can_match = lengths * threshold.denominator >= sizes * threshold.numerator
            return pa.table(columns | _parity_bitmaps(shared, lengths)).filter(
                pa.array(can_match)
            )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            """Distribute buckets evenly across tasks, each of which loads one bucket at a time."""
            n_tasks = min(
                n_buckets, _TASKS_PER_PARTITION * settings.shuffle_partitions(spark)
            )
            return df.repartitionById(n_tasks, "bucket").groupBy("bucket")

        postings_schema = "bucket int, docs array<long>, shingles array<long>"
        parity_fields = ", ".join(f"{name} long" for name in PARITY_COLUMNS)
        postings = self._docs.filter("doc_id IS NOT NULL").mapInArrow(
            emit_postings, postings_schema
        )
        ranked_postings = group_by_bucket(postings).applyInArrow(
            rank_shingles, postings_schema
        )
        doc_buckets = selected_digests.selectExpr(
            f"int(home % {n_buckets}) AS bucket", "doc_id", "n_shingles"
        )
        cogrouped = group_by_bucket(ranked_postings).cogroup(
            group_by_bucket(doc_buckets)
        )
        output_schema = f"doc_id long, size long, shared array<long>, {parity_fields}"
        return stage(cogrouped.applyInArrow(build_sets, output_schema))
