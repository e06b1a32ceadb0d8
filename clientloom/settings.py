"""Spark session settings used by the library, and their defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SLICE_ROWS = "spark.clientloom.sliceRows"
FILES_PER_BATCH = "spark.clientloom.filesPerBatch"


def max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in a task, above which a skewed key is split."""
    return int(spark.conf.get(SLICE_ROWS, "50000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows, such as graph edges, a task may hold in memory."""
    return 10 * max_slice_rows(spark)


def tile_rows(spark: SparkSession) -> int:
    """Return the maximum number of vectors on each side of a task's pairwise comparison."""
    return 1 + max_slice_rows(spark) // 4


def files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of new files per streaming micro-batch."""
    return int(spark.conf.get(FILES_PER_BATCH, "1000"))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions. Defaults to one per core in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def changed_settings(
    spark: SparkSession, changes: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
