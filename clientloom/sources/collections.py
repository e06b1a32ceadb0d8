"""Batch and streaming readers for the CRM's collections.

In an input directory, collection ``name`` is the file or directory ``name.parquet``, ``name.orc`` or
``name.json`` (JSON Lines, as exported by document databases). Batch jobs also accept a MongoDB
database URI instead of a directory if the MongoDB Spark connector is on the classpath.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientloom import settings
from clientloom.sources import files
from clientloom.sources.schemas import RECORD_COLLECTIONS, SCHEMAS, STRING, schema

FORMATS = ("parquet", "orc", "json")


@dataclass(frozen=True)
class RevisedInput:
    """An input directory wrapper that applies ``revise(name, rows)`` to each collection on read."""

    folder: str
    revise: Callable[[str, DataFrame], DataFrame]

    def __str__(self) -> str:
        return str(self.folder)


def _is_mongodb_uri(input_dir: str) -> bool:
    return str(input_dir).startswith(("mongodb://", "mongodb+srv://"))


def _detect_format(spark: SparkSession, input_dir: str, name: str) -> str | None:
    return next(
        (f for f in FORMATS if files.exists(spark, f"{input_dir}/{name}.{f}")), None
    )


def _read(
    spark: SparkSession, input_dir: str, name: str, read_schema: StructType
) -> DataFrame | None:
    if _is_mongodb_uri(input_dir):
        options = {"connection.uri": str(input_dir), "collection": name}
        return spark.read.load(format="mongodb", schema=read_schema, **options)
    if file_format := _detect_format(spark, input_dir, name):
        return spark.read.load(
            f"{input_dir}/{name}.{file_format}", file_format, read_schema
        )
    return None


def read_collection(
    spark: SparkSession,
    input_dir: str | RevisedInput,
    name: str,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a collection using its declared schema. With ``missing_ok``, a missing one is empty."""
    rows = _read(spark, input_dir, name, SCHEMAS[name])
    if rows is None:
        if not (missing_ok and files.exists(spark, input_dir)):
            raise FileNotFoundError(f"No collection {name!r} in {input_dir}")
        rows = empty_dataframe(spark, SCHEMAS[name])
    return input_dir.revise(name, rows) if isinstance(input_dir, RevisedInput) else rows


def read_collections(
    spark: SparkSession, input_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named collections and return them in the given order."""
    return [read_collection(spark, input_dir, name) for name in names]


def read_feature_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ids of deals, tasks, etc. from ``feature_records``, falling back to each collection."""
    if not _is_mongodb_uri(input_dir) and _detect_format(
        spark, input_dir, "feature_records"
    ):
        return read_collection(spark, input_dir, "feature_records")
    dfs = [empty_dataframe(spark, SCHEMAS["feature_records"])]
    for name in RECORD_COLLECTIONS:
        if (ids := _read(spark, input_dir, name, schema(_id=STRING))) is not None:
            dfs.append(ids.withColumn("collection_name", F.lit(name)))
    return union_all(dfs)


def stream_collection(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a collection as a file stream, picking up added files regardless of their age."""
    file_format = _detect_format(spark, input_dir, name)
    if not file_format:
        raise FileNotFoundError(f"No collection {name!r} in {input_dir}")
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = f"{input_dir}/{{{name}.{file_format}}}"
    return spark.readStream.load(
        pattern,
        file_format,
        SCHEMAS[name],
        maxFilesPerTrigger=settings.files_per_batch(spark),
        maxFileAge="36500d",
    )


def empty_dataframe(spark: SparkSession, fields: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def dataframe_from_columns(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a small static DataFrame from per-column values."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
