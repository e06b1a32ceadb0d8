"""Running sums, lag/lead and top-N over ordered groups that may be too large for one task.

Like the operations in :mod:`clientloom.operators.skew`, these read their input more than once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientloom import settings
from clientloom.operators.skew import SALT, HotKeys
from clientloom.sources.scratch import stage

SLICE = "_slice"


class OrderedGroups:
    """Window functions partitioned by ``keys`` and sorted ascending by unique ``order_by`` columns.

    A normal group is one window partition. A hot group is range-partitioned into slices, each its
    own window partition, and one summary row per slice propagates values across slice boundaries.

    The ``rows`` attribute is the input with a slice id added. The methods accept ``rows`` or any
    DataFrame that extends it.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._within = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
        self._across = Window.partitionBy("_part.keys").orderBy(f"_part.{SLICE}")
        hot_keys = HotKeys.of(rows, keys)
        self.is_cut = bool(hot_keys)
        if hot_keys:
            hot_rows, normal_rows = hot_keys.separate(rows)
            num_slices = settings.shuffle_partitions(rows.sparkSession)
            partitioned = hot_rows.repartitionByRange(num_slices, *keys, *order_by)
            # Range boundaries are sampled, so stage the result to keep them stable downstream.
            sliced = stage(partitioned.withColumn(SLICE, F.spark_partition_id()))
            self.rows = sliced.unionByName(normal_rows, allowMissingColumns=True)
        else:
            self.rows = rows.withColumn(SLICE, F.lit(None).cast("int"))

    def running_sum(self, rows: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running sum of ``value`` within each group, including the current row."""
        start = Window.unboundedPreceding
        return self._stitch(
            rows.withColumn(
                output_col, F.sum(value).over(self._within.rowsBetween(start, 0))
            ),
            summary=F.sum(value),
            carried=F.sum("_summary").over(self._across.rowsBetween(start, -1)),
            combined={output_col: F.col(output_col) + F.coalesce("_carried", F.lit(0))},
        )

    def previous(
        self, rows: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a struct of ``columns`` from the previous row, null for a group's first row."""
        return self._neighbour(rows, F.struct(*columns), output_col, F.lag, F.max_by)

    def following(
        self, rows: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a struct of ``columns`` from the next row, null for a group's last row."""
        return self._neighbour(rows, F.struct(*columns), output_col, F.lead, F.min_by)

    def _neighbour(
        self,
        rows: DataFrame,
        value: Column,
        output_col: str,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        return self._stitch(
            rows.withColumn(output_col, offset_fn(value).over(self._within)),
            summary=boundary_agg(value, F.struct(*self._order)),
            carried=offset_fn("_summary").over(self._across),
            combined={output_col: F.coalesce(output_col, "_carried")},
        )

    def _stitch(
        self,
        rows: DataFrame,
        summary: Column,
        carried: Column,
        combined: dict[str, Column],
    ) -> DataFrame:
        """Adjust per-slice window results with the values ``carried`` over from other slices."""
        if not self.is_cut:
            return rows
        keyed_rows = rows.withColumn(
            "_part", F.struct(F.struct(*self._keys).alias("keys"), SLICE)
        )
        # At most one row per slice and hot key, both bounded by the shuffle partition count.
        carryovers = (
            keyed_rows.filter(F.col(SLICE).isNotNull())
            .groupBy("_part")
            .agg(summary.alias("_summary"))
            .select("_part", carried.alias("_carried"))
        )
        adjusted = keyed_rows.join(
            F.broadcast(carryovers), "_part", "left"
        ).withColumns(combined)
        return adjusted.drop("_part", "_carried")


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    groups = OrderedGroups(rows, keys, order_by)
    return groups.running_sum(groups.rows, value, output_col).drop(SLICE)


def with_position(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_running_sum(rows, keys, order_by, F.lit(1), "position")


def first_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    count: int,
) -> DataFrame:
    """Collect ``value_col`` from each group's first ``count`` rows into the array ``first_values``.

    Rows are sorted by ``order_by``, whose last column must be unique. Hot groups are salted and
    reduced to the first rows per salt, so that no task sorts the whole group.
    """

    def limit_per_group(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(F.col("_place") <= count)
            .drop("_place")
        )

    if hot_keys := HotKeys.of(rows, keys):
        hot_rows, normal_rows = hot_keys.separate(rows)
        first_per_salt = limit_per_group(
            hot_keys.deal(hot_rows, order_by[-1]), hot_keys.salted_keys
        )
        rows = normal_rows.unionByName(first_per_salt.drop(SALT))
    sorted_structs = F.sort_array(
        F.collect_list(F.struct(*order_by, F.col(value_col).alias("_value")))
    )
    return (
        limit_per_group(rows, keys)
        .groupBy(*keys)
        .agg(sorted_structs["_value"].alias("first_values"))
    )


def collect_sorted(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's values into an ascending array, for outputs that require a single list.

    A hot group's slices are sorted in parallel, and only the concatenation runs in one task. The
    resulting array is still a single value, which Spark limits to 2 GB.
    """
    groups = OrderedGroups(rows, keys, [value_col])
    sorted_values = F.sort_array(F.collect_list(value_col)).alias(output_col)
    if not groups.is_cut:
        return rows.groupBy(*keys).agg(sorted_values)
    sorted_slices = groups.rows.groupBy(*keys, SLICE).agg(sorted_values)
    concatenated = F.flatten(
        F.sort_array(F.collect_list(F.struct(SLICE, output_col)))[output_col]
    )
    return sorted_slices.groupBy(*keys).agg(concatenated.alias(output_col))
