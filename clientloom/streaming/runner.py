"""Run a streaming query that writes each micro-batch to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clientloom import settings
from clientloom.sinks.workspace import Workspace
from clientloom.sources.scratch import scratch_scope, stage


def run_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None,
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and an idempotency key.

    A batch replayed after a restart gets the same key, so tables skip writes already committed.
    The batch is always materialized, because computing it is what commits the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(stage(batch_df), f"{name}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .queryName(f"{name} into {workspace.folder}")
        .option("checkpointLocation", workspace.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # Streaming keeps one state store per shuffle partition, which AQE can't coalesce.
    spark = workspace.spark
    shuffle_config = {settings.SHUFFLE_PARTITIONS: settings.shuffle_partitions(spark)}
    with settings.changed_settings(spark, shuffle_config):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
