"""Size-based query planning helpers. They affect the execution plan, never the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from clientloom import settings
from clientloom.sources.scratch import stage

_BYTES_PER_ROW = 200
_BYTES_PER_FIELD = 8
_ROW_GROUP_BYTES = 128 << 20


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files and cached tables. Unknown sizes count as huge."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the entire input fits in one hot-key slice, 10 MB by default."""
    return _input_bytes(df) <= settings.max_slice_rows(df.sparkSession) * _BYTES_PER_ROW


def _content_bytes(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value))
    if isinstance(field.dataType, AtomicType):
        return F.lit(0)
    return F.zeroifnull(F.octet_length(value.cast("string")))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the decoded rows fit within the session's broadcast threshold.

    Measures the rows directly, since file sizes are unreliable for repetitive or exploded data.
    The scan stops at the row count where fixed overhead alone would exceed the threshold.
    """
    threshold = settings.broadcast_threshold_bytes(df.sparkSession)
    if threshold <= 0:
        return False
    overhead = _BYTES_PER_FIELD * (1 + len(df.columns))
    sizes = df.select(
        sum(map(_content_bytes, df.schema), F.lit(overhead)).alias("bytes")
    )
    return (
        sizes.limit(threshold // overhead + 1).agg(F.sum("bytes")).first()[0] or 0
    ) <= threshold


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage the DataFrame so it is cheap to reread, unless its input is small."""
    return df if is_small(df) else stage(df)


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition ahead of expensive per-row work if the scan could leave cores idle.

    This applies when the input has neither a file nor a Parquet row group per core. Other inputs
    keep their partitioning, so large columns are never shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or _input_bytes(df) >= cores * _ROW_GROUP_BYTES:
        return df
    return df if len(df.inputFiles()) >= cores else df.repartition(cores, unique_key)
