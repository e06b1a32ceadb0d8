"""Helpers for writing small test tables and comparing rows regardless of order or source."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clientloom.sources.schemas import SCHEMAS


def timestamp_at_day(days: float) -> datetime:
    """Return the UTC timestamp the given number of days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def add_rows(folder: Path | str, **tables: list[dict]) -> str:
    """Append rows to each named collection as a new Parquet file. Omitted fields are null."""
    for name, rows in tables.items():
        collection_dir = Path(folder, f"{name}.parquet")
        collection_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(
            table,
            collection_dir / f"part-{len(list(collection_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read all rows of a collection as dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist(maps_as_pydicts="strict")


def rows_of(result: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dicts."""
    return result.toArrow().to_pylist(maps_as_pydicts="strict")


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the collections in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(sql)).to_pylist(maps_as_pydicts="strict")


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value, rows_of(rows) if isinstance(rows, DataFrame) else rows
            )
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus: {unexpected[:3]!r:.900}\n"
        f"{len(missing)} missing: {missing[:3]!r:.900}"
    )


def max_partition_rows(result: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    table = result.withColumn("task", F.spark_partition_id()).toArrow()
    return max(table["task"].value_counts().field("counts").to_pylist(), default=0)
