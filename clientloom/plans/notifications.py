"""Delivery of daily notifications from the outbox to the directory the CRM reads from."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clientloom.functions.json_values import parse_json_fields
from clientloom.plans.schedule import TRIAL_DAY, scheduled_run
from clientloom.sinks.outbox import (
    FILES,
    DeliveryError,
    Outbox,
    delivered_messages_table,
)
from clientloom.sinks.workspace import Workspace
from clientloom.sources.schemas import LONG, STRING, STRING_ARRAY, schema

_ENTRIES_TYPE = ArrayType(
    schema(_id=STRING, score=LONG, modifier=schema(description=STRING))
)
_MESSAGE_BODY_SCHEMA = schema(
    jobType=STRING,
    action=STRING,
    scoreMap=_ENTRIES_TYPE,
    results=_ENTRIES_TYPE,
    customerIds=STRING_ARRAY,
)
_log = logging.getLogger(__name__)


def explode_message_entries(messages: DataFrame) -> DataFrame:
    """Explode delivered messages of any type into one row per referenced customer or company."""
    parsed = messages.select(
        "queue", "key", parse_json_fields("body", _MESSAGE_BODY_SCHEMA)
    )
    arrays = F.coalesce("scoreMap", "results", F.array()), F.coalesce(
        "customerIds", F.array()
    )
    headers = {
        "kind": F.coalesce("jobType", "action"),
        "leader_id": F.get("customerIds", 0),
    }
    entries = F.inline(F.arrays_zip(*arrays)).alias("entry", "member")
    return (
        parsed.withColumns(headers)
        .select("queue", "key", *headers, entries)
        .selectExpr(
            "kind",
            "coalesce(entry._id, member) AS subject_id",
            "queue",
            "entry.score",
            "entry.modifier.description",
            "leader_id",
            "key AS message_key",
        )
    )


def notification_delivery_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date = TRIAL_DAY,
    destination_dir: str | None = None,
    attempts: int = 2,
) -> DataFrame:
    """Run a day's jobs, deliver pending messages to a directory and return all delivered entries.

    Delivery runs ``attempts`` times and sends only pending messages, so attempts after a success
    are no-ops. If the last attempt fails, the job fails and messages stay pending for the next run.
    """
    workspace = Workspace(spark, output_dir)
    destination = destination_dir or workspace.path("delivered")
    scheduled_run(spark, input_dir, workspace.folder, day)
    for attempt in range(1, attempts + 1):
        try:
            Outbox(workspace).forward(FILES, path=destination)
        except DeliveryError as error:
            _log.warning("Attempt %d of %d: %s", attempt, attempts, error)
            if attempt == attempts:
                raise
    return explode_message_entries(delivered_messages_table(spark, destination).read())
