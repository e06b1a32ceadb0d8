"""Skew-aware joins and group aggregations.

Each operation samples its input for hot keys first, so the input should be cheap to read twice:
a scan or a staged table. Without hot keys, the plan is a regular join or window.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientloom import settings
from clientloom.operators.sizes import fits_broadcast, is_small

SALT = "_salt"
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, as 64-bit hashes by slice (salt bucket) count."""

    keys: Sequence[str]
    hashes_by_slices: Mapping[int, list[int]]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect keys that exceed the session's slice size. Small inputs have no hot keys."""
        if is_small(rows):
            return cls(keys, {})
        return cls.sampled(rows, keys, settings.max_slice_rows(rows.sparkSession))

    @classmethod
    def crowded(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect keys whose self-join output would exceed the slice size."""
        return cls.sampled(
            rows, keys, 2 * math.isqrt(settings.max_slice_rows(rows.sparkSession))
        )

    @classmethod
    def sampled(cls, rows: DataFrame, keys: Sequence[str], rows_per_slice: int) -> Self:
        """Detect hot keys from a sample. Sampling affects partitioning but never the result.

        Only the top ``2 * shuffle partitions`` keys are considered. Any other key holds less than
        half of an average partition, so it cannot skew the shuffle.
        """
        num_partitions = settings.shuffle_partitions(rows.sparkSession)
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        top_keys = (
            rows.select(*keys)
            .sample(samples_per_slice / rows_per_slice, seed=1)
            .groupBy(F.xxhash64(*keys))
            .count()
            .filter(F.col("count") > samples_per_slice)
            .orderBy(F.desc("count"))
            .take(2 * num_partitions)
        )
        hashes_by_slices = defaultdict(list)
        for key_hash, sample_count in top_keys:
            num_slices = 4 ** math.ceil(math.log(sample_count / samples_per_slice, 4))
            hashes_by_slices[min(num_slices, 8 * num_partitions)].append(key_hash)
        return cls(keys, dict(hashes_by_slices))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_slices)

    def _slices(self) -> Column:
        key_hash = F.xxhash64(*self.keys)
        cases = [
            F.when(key_hash.isin(hashes), n)
            for n, hashes in self.hashes_by_slices.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT] if self else list(self.keys)

    def deal(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Salt each hot-key row, assigning it to one slice by the hash of ``salt_by``."""
        if not self:
            return rows
        return rows.withColumn(
            SALT, F.pmod(F.xxhash64(salt_by), self._slices()).cast("int")
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value. Other rows are not replicated."""
        if not self:
            return rows
        return rows.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._slices() - 1))
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join on the keys, salting hot ones. Supports inner and left (outer, semi, anti) joins."""
        return (
            self.deal(rows, salt_by)
            .join(self.copy(lookup), self.salted_keys, how)
            .drop(SALT)
        )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into hot-key rows and all other rows."""
        is_hot = self._slices() > 1
        return rows.filter(is_hot), rows.filter(~is_hot)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that has few rows per key.

    A lookup with a small input is measured and broadcast if it fits. Otherwise hot keys are salted
    by the ``salt_by`` column, whose values should vary within a key. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``keys_like`` to sample instead.
    """
    if is_small(lookup):
        if fits_broadcast(lookup):
            return rows.join(F.broadcast(lookup), list(keys), how)
        # Force a sort-merge join, or Spark would broadcast the lookup based on its file size.
        lookup = lookup.hint("merge")
    hot_keys = HotKeys.of(rows if keys_like is None else keys_like, keys)
    return hot_keys.join(rows, lookup, salt_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`skew_aware_join` without broadcasting, for lookups too costly to measure."""
    return HotKeys.of(rows, keys).join(rows, lookup.hint("merge"), salt_by, how)


def bucket_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Generate candidate pairs for a similarity search, where buckets may be skewed on both sides.

    A bucket's cost is quadratic in its size, so it is salted at a much lower threshold than a
    lookup key. Both sides usually explode far past Spark's size estimate, so neither is broadcast.
    """
    return HotKeys.crowded(left, keys).join(left, right.hint("merge"), salt_by)


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: tuple[str, str]
) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides.

    Each side is salted by its own ``salt_by`` column and replicated across the other side's salts.
    """
    left_hot = HotKeys.crowded(left, keys)
    right_hot = HotKeys.crowded(right, keys)
    left, right = (
        side.withColumnRenamed(SALT, "_row")
        for side in (left_hot.deal(left, salt_by[0]), left_hot.copy(right))
    )
    join_keys = [*right_hot.salted_keys, *["_row"] * bool(left_hot)]
    salted_right = right_hot.deal(right, salt_by[1]).hint("merge")
    return right_hot.copy(left).join(salted_right, join_keys).drop(SALT, "_row")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add aggregates over each row's group. The keys must not be null.

    Regular groups use a window with one shuffle. Hot-key rows are not shuffled: they are
    pre-aggregated map-side, and one row per hot key is joined back with a broadcast.
    """
    windowed = {name: agg.over(Window.partitionBy(*keys)) for name, agg in aggs.items()}
    hot_keys = HotKeys.of(rows, keys)
    if not hot_keys:
        return rows.withColumns(windowed)
    hot, regular = hot_keys.separate(rows)
    hot_aggs = hot.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))
    return regular.withColumns(windowed).unionByName(
        hot.join(F.broadcast(hot_aggs), list(keys))
    )


def with_leaders(
    rows: DataFrame, keys: Sequence[str], member: Column | str
) -> DataFrame:
    """Add ``leader_id`` (the group's smallest ``member``) and ``group_size``, and drop
    single-row groups."""
    grouped = with_group_aggregates(
        rows, keys, leader_id=F.min(member), group_size=F.count("*")
    )
    return grouped.filter("group_size > 1")
