"""Save a run's results to the result store, then publish them to the outbox."""

from datetime import datetime

from pyspark.sql import DataFrame

from clientloom.functions.json_values import parse_json_fields
from clientloom.sinks.outbox import ENTRIES_PER_MESSAGE, Envelope, Outbox, to_entries
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.workspace import Workspace, run_name


def save_and_publish(
    workspace: Workspace, run_at: datetime, results: DataFrame, envelope: Envelope
) -> DataFrame:
    """Save results with unique ``_id`` values as a run, publish them, and return the saved rows.

    Messages are built from the saved rows, so they stay consistent with the store even if the input
    changes before a restart.
    """
    saved = ResultStore(workspace).save_run(envelope.kind, run_at, to_entries(results))
    run_id = run_name(envelope.kind, run_at)
    Outbox(workspace).publish_entries(run_id, saved, envelope, ENTRIES_PER_MESSAGE)
    return saved.select(parse_json_fields("data", results.schema))


def publish_only(
    workspace: Workspace,
    run_at: datetime,
    results: DataFrame,
    envelope: Envelope,
    max_entries: int,
) -> DataFrame:
    """Publish results without saving them. Returns the published rows with ``message_key``."""
    run_id = run_name(envelope.kind, run_at)
    messages = Outbox(workspace).publish_entries(
        run_id, to_entries(results), envelope, max_entries
    )
    return envelope.unpack(messages, results.schema)
