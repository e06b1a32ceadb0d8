"""Find names at edit distance one with an equi-join on single-character deletion variants.

Two names differ by a substitution if deleting the same position from both gives the same string,
and by an insertion if deleting one character from the longer gives the shorter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.functions.contacts import normalize_full_name
from clientloom.operators.duplicates import NAME_COLUMNS, active_customers
from clientloom.operators.sizes import ensure_parallelism
from clientloom.operators.skew import bucket_join
from clientloom.sources.scratch import stage

# An odd base for polynomial hashes modulo 2**64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash_deletion_variants(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each deletion variant's hash and the positions ``first`` to ``last`` that produce it.

    The unmodified name is also emitted, covering all positions. Hashes are computed from prefix
    sums over the batch's code points, so the cost is linear even for very long names.
    """
    for batch in batches:
        names = batch["name"].to_pylist()
        # Append a zero-valued sentinel to each name. Deleting it gives the unmodified name.
        lengths = np.array([len(name) + 1 for name in names])
        ends = lengths.cumsum() - 1
        encoded = "".join(f"{name} " for name in names).encode("utf-32-le")
        codes = np.frombuffer(encoded, "<u4").astype(np.uint64) + 1
        codes[ends] = 0
        end = np.repeat(ends, lengths)
        start = end - np.repeat(lengths - 1, lengths)
        positions = np.arange(len(codes)) - start

        # Multiply the prefix by the base so the powers stay consecutive across the deletion.
        terms = codes * np.full(lengths.max(), _HASH_BASE).cumprod()[positions]
        sums = terms.cumsum() - terms
        hashes = (sums - sums[start]) * _HASH_BASE + sums[end] - sums - terms

        last = np.flatnonzero((codes != np.roll(codes, -1)) | (codes == 0))
        first = np.where(codes[last] == 0, 0, positions[np.r_[0, last[:-1] + 1]])
        ids = np.repeat(batch["id"].to_numpy(), lengths)
        columns = [ids[last], hashes[last].view(np.int64), first, positions[last]]
        yield pa.record_batch(columns, ["id", "remainder", "first", "last"])


def deletion_variant_pairs(names: DataFrame) -> DataFrame:
    """Return the ``id`` pairs of names that share a deletion variant at position ``place``.

    Many names can differ at just one position, e.g. numbered guests. Such hot buckets are salted.
    """
    schema = "id bigint, remainder bigint, first bigint, last bigint"
    partitioned = ensure_parallelism(names.select("id", "name"), "id")
    variants = stage(partitioned.mapInArrow(_hash_deletion_variants, schema))
    other_variants = variants.toDF("other", "remainder", "other_first", "other_last")
    return (
        bucket_join(variants, other_variants, ["remainder"], "id")
        .filter("id < other AND first <= other_last AND other_first <= last")
        .selectExpr("id AS one", "other", "int(greatest(first, other_first)) AS place")
    )


def names_one_edit_apart(customers: DataFrame) -> DataFrame:
    """Find pairs of active customers' names that differ by one inserted or substituted code point.

    Names are deduplicated first, and candidates are at most two edits apart. The candidate join
    shuffles ids and hashes; the final string comparison only guards against hash collisions.
    """
    normalized = (
        active_customers(customers)
        .dropna(subset=NAME_COLUMNS)
        .select(normalize_full_name().alias("name"))
    )
    counts = (
        normalized.filter("name <> ''")
        .groupBy("name")
        .agg(F.count("*").alias("customers"))
    )
    names = stage(counts.withColumn("id", F.monotonically_increasing_id()))
    pairs = deletion_variant_pairs(names)
    for side in "one", "other":
        entry = F.struct("name", "customers").alias(f"{side}_entry")
        pairs = pairs.join(names.select(F.col("id").alias(side), entry), side)
    left_name = F.col("one_entry.name")
    right_name = F.col("other_entry.name")
    suffix_length = (
        F.greatest(F.length(left_name), F.length(right_name)) - F.col("place") - 1
    )
    return (
        pairs.filter(F.abs(F.length(left_name) - F.length(right_name)) <= 1)
        .filter(F.left(left_name, "place") == F.left(right_name, "place"))
        .filter(F.right(left_name, suffix_length) == F.right(right_name, suffix_length))
        .selectExpr(
            "least(one_entry, other_entry) AS a",
            "greatest(one_entry, other_entry) AS b",
        )
        .select("a.name", "b.name", "a.customers", "b.customers")
        .toDF("name_a", "name_b", "customers_a", "customers_b")
        .distinct()
    )
