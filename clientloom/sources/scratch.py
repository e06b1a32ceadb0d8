"""Staging of intermediate results on shared cluster storage, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clientloom import settings
from clientloom.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(settings.CHECKPOINT_DIR, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not settings.is_local(spark):
        raise RuntimeError(
            f"Set {settings.CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clientloom-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch directories on exit. Recommended for long-running applications.

    DataFrames built inside the block can't be read afterwards.
    """
    with ExitStack() as cleanup:
        token = _cleanup_stack.set(cleanup)
        try:
            yield
        finally:
            _cleanup_stack.reset(token)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory shared by all executors, deleted when its scope or the application ends."""
    scratch_dir = files.TemporaryFolder(spark, get_checkpoint_dir(spark))
    if cleanup := _cleanup_stack.get():
        cleanup.callback(scratch_dir.remove)
    return scratch_dir.path


def _write_and_read_back(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows as a temporary Parquet table, for plans that read them several times.

    This truncates the lineage, enables column pruning and gives the optimizer the actual size.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession))


def stage_partitioned_by(rows: DataFrame, column: str) -> DataFrame:
    """Stage rows partitioned by a low-cardinality string column to enable partition pruning."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete the intermediate scratch tables it created."""
    scratch_dir = create_scratch_dir(spark)
    with scratch_scope():
        return _write_and_read_back(compute(), scratch_dir)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Stage rows and collect aggregate metrics (counts or sums) in the same pass."""
    observation = Observation()
    staged = stage(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return staged, {name: observation.get.get(name) or 0 for name in metrics}


class RollingStagedTable:
    """A staged table replaced on each iteration. A version is deleted once the next is written."""

    def __init__(self):
        self._version = ExitStack()

    def stage(
        self, compute: Callable[[], DataFrame], **metrics: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Stage the next version with metrics. Scratch tables from ``compute`` share its lifetime."""
        with scratch_scope():
            staged = stage_with_metrics(compute(), **metrics)
            self._version.close()
            self._version = _cleanup_stack.get().pop_all()
        if cleanup := _cleanup_stack.get():
            cleanup.push(self._version)
        return staged


class _StagedTableCache:
    """A cache of staged call results, valid for the scratch scope in which it was created."""

    def __init__(self):
        self._scope, self._results = copy_context(), []

    def get(
        self, compute: Callable[..., DataFrame], rows: DataFrame, *args
    ) -> DataFrame:
        for cache_key, source, result in self._results:
            if cache_key == (compute, args) and source.sameSemantics(rows):
                return result
        result = self._scope.run(stage, compute(rows, *args))
        self._results.append(((compute, args), rows, result))
        return result


_staged_table_cache: ContextVar[_StagedTableCache | None] = ContextVar(
    "shared_tables", default=None
)


@contextmanager
def sharing_scope() -> Iterator[None]:
    """Open a scratch scope in which runs on the same input compute each shared table only once."""
    with scratch_scope():
        token = _staged_table_cache.set(_StagedTableCache())
        try:
            yield
        finally:
            _staged_table_cache.reset(token)


def get_or_compute(
    compute: Callable[..., DataFrame], rows: DataFrame, *args
) -> DataFrame:
    """Return ``compute(rows, *args)``, staged and memoized when inside a :func:`sharing_scope`."""
    if cache := _staged_table_cache.get():
        return cache.get(compute, rows, *args)
    return compute(rows, *args)
