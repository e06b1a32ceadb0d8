"""Output tables stored as directories of Parquet batches, with crash-safe writes."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clientloom.sources import files
from clientloom.sources.collections import empty_dataframe, union_all
from clientloom.sources.schemas import BOOLEAN, STRING

UPSERTS_PER_SNAPSHOT = 32
_BATCH_DIR_PATTERN = re.compile(
    r"(\d{10})-(snapshot|append|upsert)(\.parts)?(?:-(.+))?"
)
_log = logging.getLogger(__name__)


class _Batch(NamedTuple):
    number: int
    kind: str
    is_partitioned: bool
    label: str | None
    path: str


@dataclass
class Table:
    """A single-writer table in which every write adds a new numbered batch directory.

    A batch is committed once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten, so an
    interrupted write leaves the table unchanged. Labeled writes are idempotent: repeating a label
    is a no-op, which makes jobs safe to restart. Every write returns the rows stored in its
    batch.

    The table is seeded with the ``initial`` rows on its first write. ``partitions`` defines each
    batch's partition columns as string expressions, whose values must never change for a given key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    initial: DataFrame | None = None
    partitions: Mapping[str, Column] = field(default_factory=dict)
    _complete: set[_Batch] = field(default_factory=set, init=False, repr=False)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows. The caller must ensure that their keys are new."""
        self.create()
        return self._write("append", rows.selectExpr(*self.schema.names), label)

    def append_missing(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append only the rows whose keys are not already in the table."""
        return self.append(rows.join(self.read(), list(self.key), "left_anti"), label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents. Columns outside the schema are also written and returned."""
        extra = rows.drop(*self.schema.names).schema
        return self._write(
            "snapshot", rows.select(*self.schema.names, *extra.names), label, *extra
        )

    def upsert(
        self, rows: DataFrame, label: str | None = None, remove: Column | bool = False
    ) -> DataFrame:
        """Upsert one row per key, or delete it if ``remove`` is true. No other row is rewritten."""
        self.create()
        if (
            sum(batch.kind == "upsert" for batch in self._current())
            >= UPSERTS_PER_SNAPSHOT
        ):
            self.compact()
        changes = rows.withColumn("_removed", F.coalesce(F.lit(remove), F.lit(False)))
        return self._write(
            "upsert", changes.selectExpr(*self.schema.names, "_removed"), label
        )

    def create(self) -> None:
        """Write the initial rows if they have not been written yet."""
        if self._lacks_initial_rows(self._current()):
            self.compact()

    def compact(self) -> DataFrame:
        """Compact all batches into one self-contained snapshot that any Parquet reader can use."""
        return self.replace(self.read())

    def read(self, part: Column | None = None, before: str | None = None) -> DataFrame:
        """Read the current table, or the version preceding the write labeled ``before``.

        ``part`` is a predicate on the partition columns, used for partition pruning.
        Later writes don't affect the returned DataFrame.
        """
        batches = self._current(before)
        rows = self._scan(
            [batch for batch in batches if batch.kind != "upsert"], part=part
        )
        if self._lacks_initial_rows(batches):
            rows = rows.unionByName(self._within(self.initial, part))
        upserts = [batch for batch in batches if batch.kind == "upsert"]
        if not upserts:
            return rows
        changes = self._scan(upserts, StructField("_removed", BOOLEAN), part=part)
        unchanged = rows.join(changes, list(self.key), "left_anti")
        if len(upserts) > 1:
            latest = F.max_by(F.struct("*"), "_metadata.file_path").alias("latest")
            changes = changes.groupBy(*self.key).agg(latest).select("latest.*")
        return changes.filter("NOT _removed").drop("_removed").unionByName(unchanged)

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [batch.label for batch in self._batches() if batch.label]

    def written(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``, or an empty DataFrame if there are none."""
        return self._scan([batch for batch in self._batches() if batch.label == label])

    def superseded(self) -> list[str]:
        """List the batch directories that precede the latest snapshot. Once the runs that wrote
        them will no longer be retried, only their names and markers need to be kept."""
        first_active = min((batch.number for batch in self._current()), default=0)
        return [batch.path for batch in self._attempts() if batch.number < first_active]

    def _write(
        self, kind: str, rows: DataFrame, label: str | None, *extra: StructField
    ) -> DataFrame:
        attempts = self._attempts()
        for batch in attempts:
            if label and batch.label == label and self._is_complete(batch):
                _log.info("Keeping %s from an earlier attempt", batch.path)
                return self._scan([batch], *extra)
        batch_number = attempts[-1].number + 1 if attempts else 1
        suffix = (
            kind + ".parts" * bool(self.partitions) + (f"-{label}" if label else "")
        )
        path = f"{self.path}/{batch_number:010d}-{suffix}"
        writer = rows.withColumns(dict(self.partitions)).write.partitionBy(
            *self.partitions
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        _log.info("Wrote %s", path)
        return self._scan(
            [_Batch(batch_number, kind, bool(self.partitions), label, path)], *extra
        )

    def _within(self, rows: DataFrame, part: Column | None) -> DataFrame:
        if part is None:
            return rows
        return (
            rows.withColumns(dict(self.partitions)).filter(part).drop(*self.partitions)
        )

    def _scan(
        self, batches: list[_Batch], *extra: StructField, part: Column | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, *extra])
        scans = []
        if paths := [batch.path for batch in batches if not batch.is_partitioned]:
            scans.append(
                self._within(self.spark.read.schema(schema).parquet(*paths), part)
            )
        if paths := [batch.path for batch in batches if batch.is_partitioned]:
            full_schema = StructType(
                [*schema, *(StructField(name, STRING) for name in self.partitions)]
            )
            # Without this option, Spark rejects partition directories under multiple root paths.
            reader = self.spark.read.schema(full_schema).option(
                "ignoreInvalidPartitionPaths", "true"
            )
            rows = reader.parquet(*paths)
            scans.append(
                (rows if part is None else rows.filter(part)).drop(*self.partitions)
            )
        return union_all(scans) if scans else empty_dataframe(self.spark, schema)

    def _attempts(self) -> list[_Batch]:
        matches = filter(
            None,
            map(_BATCH_DIR_PATTERN.fullmatch, files.list_dir(self.spark, self.path)),
        )
        return [
            _Batch(
                int(match[1]),
                match[2],
                bool(match[3]),
                match[4],
                f"{self.path}/{match[0]}",
            )
            for match in matches
        ]

    def _is_complete(self, batch: _Batch) -> bool:
        if batch not in self._complete and files.exists(
            self.spark, f"{batch.path}/_SUCCESS"
        ):
            self._complete.add(batch)
        return batch in self._complete

    def _batches(self) -> list[_Batch]:
        return [batch for batch in self._attempts() if self._is_complete(batch)]

    def _current(self, before: str | None = None) -> list[_Batch]:
        """Return the latest snapshot and subsequent batches, up to the write labeled ``before``."""

        def precedes_label(batch: _Batch) -> bool:
            return not (before and batch.label == before and self._is_complete(batch))

        attempts = list(takewhile(precedes_label, self._attempts()))
        newest_first = []
        for batch in filter(self._is_complete, reversed(attempts)):
            newest_first.append(batch)
            if batch.kind == "snapshot":
                break
        return newest_first[::-1]

    def _lacks_initial_rows(self, batches: list[_Batch]) -> bool:
        return self.initial is not None and all(
            batch.kind != "snapshot" for batch in batches
        )
