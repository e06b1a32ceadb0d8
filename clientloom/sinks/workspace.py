"""Job output locations and run identifiers."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientloom.functions.times import as_utc
from clientloom.sinks.tables import Table
from clientloom.sources.collections import read_collection
from clientloom.sources.scratch import create_scratch_dir

# Default run timestamp, fixed so that trial runs are reproducible.
TRIAL_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def run_name(job: str, run_at: datetime) -> str:
    """Build a deterministic run name, which keeps writes idempotent across restarts."""
    return f"{job}-{as_utc(run_at):%Y%m%dT%H%M%S%fZ}"


class Workspace:
    """The tables under one output directory. Defaults to a temporary directory for trial runs."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table, model or streaming checkpoint."""
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Return the named table, which is empty until its first write."""
        return Table(self.spark, self.path(name), schema, key)

    def table_starting_as(
        self, name: str, initial: DataFrame, key: Sequence[str] = ()
    ) -> Table:
        """Return the named table, seeded with the ``initial`` rows if it has not been written."""
        return Table(self.spark, self.path(name), initial.schema, key, initial)

    def collection(self, input_dir: str, name: str) -> Table:
        """Return a collection's table, seeded from the input and including all job write-backs."""
        return self.table_starting_as(
            name, read_collection(self.spark, input_dir, name), ["_id"]
        )

    def save(self, name: str, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Write ``rows`` as a new snapshot of the named table and return the written rows."""
        return self.table(name, rows.schema).replace(rows, label)
