"""The outbox: a durable table of keyed JSON notifications for the CRM.

Its schema matches what Spark's message-broker sinks expect, so rows can be forwarded unchanged.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clientloom.functions.json_values import to_json_object, parse_json_fields
from clientloom.sinks.tables import Table
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import dataframe_from_columns
from clientloom.sources.schemas import STRING, schema

# The queue that the CRM consumes from.
TOPIC = "sparkNotification"
ENTRIES_PER_MESSAGE = 1000
MESSAGE_SCHEMA = schema(topic=STRING, key=STRING, value=STRING)
# Name of the file sink, which writes messages to a directory and needs no broker.
FILES = "files"


class DeliveryError(RuntimeError):
    """Messages could not be delivered. They stay in the outbox for the next attempt."""


def delivered_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the table of messages (``queue``, ``key`` and ``body``) delivered to ``path``."""
    return Table(spark, path, schema(queue=STRING, key=STRING, body=STRING))


class Envelope(NamedTuple):
    """The JSON message format for a list of results: ``{kind_field: kind, list_field: [...]}``."""

    kind_field: str
    kind: str
    list_field: str
    sent_when_empty: bool = False

    def empty(self) -> str:
        """Return the JSON payload of a message with no entries."""
        return json.dumps(
            {self.kind_field: self.kind, self.list_field: []}, separators=(",", ":")
        )

    def unpack(self, messages: DataFrame, entry_schema: StructType) -> DataFrame:
        """Explode messages into one row per entry, with the message kind and ``message_key``."""
        body_schema = schema(
            **{self.kind_field: STRING, self.list_field: ArrayType(entry_schema)}
        )
        bodies = messages.select(
            F.col("key").alias("message_key"), parse_json_fields("value", body_schema)
        )
        return bodies.select(F.inline(self.list_field), self.kind_field, "message_key")


def to_entries(results: DataFrame) -> DataFrame:
    """Return each result's ``_id`` with the full row serialized as JSON in ``data``."""
    return results.select("_id", to_json_object(*results.columns).alias("data"))


def pack_messages(
    entries: DataFrame, envelope: Envelope, max_entries: int
) -> DataFrame:
    """Pack ``entries`` (unique ``_id``, JSON ``data``) into messages of at most ``max_entries``.

    Entries are concatenated within each partition to avoid a shuffle. A message's key is the id of
    its first entry.
    """
    if max_entries < 1:
        raise ValueError("A message must hold at least one entry")

    def concat_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = list(range(0, len(batch), max_entries))
            chunks = pa.ListArray.from_arrays([*offsets, len(batch)], batch["data"])
            keys = batch["_id"].take(offsets)
            yield pa.record_batch({"key": keys, "listed": pc.binary_join(chunks, ",")})

    packed = entries.select("_id", "data").mapInArrow(
        concat_entries, "key string, listed string"
    )
    value = F.concat(F.lit(envelope.empty().removesuffix("]}")), "listed", F.lit("]}"))
    return packed.select("key", value.alias("value"))


class Outbox:
    """A message table in a workspace. Tables are single-writer, so each stream needs its own."""

    def __init__(self, workspace: Workspace, name: str = "outbox"):
        self.table = workspace.table(name, MESSAGE_SCHEMA, key=["key"])
        self._receipts = workspace.table(f"{name}_forwarded", schema(key=STRING))

    def publish_new(self, messages: DataFrame, label: str) -> DataFrame:
        """Publish messages (``key`` and ``value``), skipping keys that were already published."""
        return self.table.append_missing(
            messages.withColumn("topic", F.lit(TOPIC)), label
        )

    def publish(self, run_id: str, messages: DataFrame) -> DataFrame:
        """Idempotently publish a run's messages (``key``, ``value``). Returns the written rows."""
        keyed = messages.select(
            F.lit(TOPIC).alias("topic"),
            F.concat(F.lit(f"{run_id}-"), "key").alias("key"),
            "value",
        )
        return self.table.append(keyed, label=run_id)

    def publish_entries(
        self, run_id: str, entries: DataFrame, envelope: Envelope, max_entries: int
    ) -> DataFrame:
        """Publish a run's entries, at most ``max_entries`` per message, and return the messages."""
        published = self.publish(run_id, pack_messages(entries, envelope, max_entries))
        if envelope.sent_when_empty and published.isEmpty():
            message = dataframe_from_columns(
                self.table.spark, key=["0"], value=[envelope.empty()]
            )
            return self.publish(f"{run_id}-empty", message)
        return published

    def forward(self, sink: str, **options: str) -> None:
        """Forward pending messages, one run at a time, to ``FILES`` or a sink such as ``kafka``.

        ``FILES`` delivers exactly once to the directory in the ``path`` option. Other sinks are
        at-least-once: after an interruption, the in-flight run is resent with the same keys.
        """
        forwarded = set(self._receipts.labels())
        for label in self.table.labels():
            if label not in forwarded:
                messages = self.table.written(label)
                try:
                    self._send(messages, label, sink, options)
                except (PySparkException, Py4JJavaError) as error:
                    raise DeliveryError(
                        f"The messages of {label} did not reach {sink}"
                    ) from error
                self._receipts.append(messages, label)

    def _send(
        self, messages: DataFrame, label: str, sink: str, options: dict[str, str]
    ) -> None:
        if sink == FILES:
            target_table = delivered_messages_table(self.table.spark, options["path"])
            target_table.append(messages.toDF(*target_table.schema.names), label)
        else:
            messages.write.save(format=sink, mode="append", **options)
