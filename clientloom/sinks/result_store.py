"""Storage for the job results shown to users.

A run is stored as one parent row with the result count, plus one child row per result. A suggestion
is a single row, identified by the message in its data. Both start unseen (``is_notified`` false).

Files are partitioned by job type and ``level``, because nearly all rows are children while nearly
all reads target the few top-level rows.
"""

from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions.times import instant
from clientloom.functions.values import map_lookup
from clientloom.operators.results import (
    JOB_TYPES,
    SUGGESTION,
    expired_runs,
    split_by_runs,
    suggestions,
)
from clientloom.sinks.tables import Table
from clientloom.sinks.workspace import Workspace, run_name
from clientloom.sources.collections import read_collection
from clientloom.sources.schemas import BOOLEAN, SCHEMAS, STRING


def _job_partition(job_type: Column) -> Column:
    """Map a job type to its partition. Retired types can have any name, so they share ``other``."""
    return F.when(job_type.isin(JOB_TYPES), job_type).otherwise("other")


class ResultStore:
    """A workspace's ``job_results`` table and its archive."""

    def __init__(self, workspace: Workspace, initial: DataFrame | None = None):
        path = workspace.path("job_results")
        schema = SCHEMAS["job_results"]
        level = F.when(F.isnull("parent_id"), "top").otherwise("child")
        partitions = {"level": level, "job": _job_partition(F.col("type"))}
        self.table = Table(workspace.spark, path, schema, ["_id"], initial, partitions)
        self.archive = workspace.table("job_results_archive", schema, ["_id"])

    @classmethod
    def continuing(cls, workspace: Workspace, input_dir: str) -> Self:
        """Create a store seeded with the input's ``job_results``, which are copied only once."""
        initial = read_collection(
            workspace.spark, input_dir, "job_results", missing_ok=True
        )
        return cls(workspace, initial)

    def top_level(self, job_type: str | None = None) -> DataFrame:
        """Read runs and suggestions, optionally filtered by type, using partition pruning."""
        is_top_level = F.col("level") == "top"
        if job_type is None:
            return self.table.read(is_top_level)
        rows = self.table.read(
            is_top_level & (F.col("job") == _job_partition(F.lit(job_type)))
        )
        return rows.filter(F.col("type") == job_type)

    def save_run(
        self, job_type: str, run_at: datetime, entries: DataFrame
    ) -> DataFrame:
        """Save ``entries`` (unique ``_id`` and JSON ``data``) as a run and return the saved entries.

        The parent row is written last, so incomplete runs are never listed and a retry writes only
        what is missing. No parent row is written if ``entries`` is empty.
        """
        run_id = run_name(job_type, run_at)
        common_columns = [
            F.lit(job_type).alias("type"),
            instant(run_at).alias("created_at"),
        ]
        children = entries.select(
            F.concat(F.lit(f"{run_id}-"), "_id").alias("_id"),
            F.lit(run_id).alias("parent_id"),
            "data",
            F.lit(None).cast(BOOLEAN).alias("is_notified"),
            *common_columns,
        )
        saved_children = self.table.append(children, label=f"{run_id}-children")
        child_counts = saved_children.groupBy("parent_id").count()
        parent = child_counts.select(
            F.col("parent_id").alias("_id"),
            F.lit(None).cast(STRING).alias("parent_id"),
            F.to_json(F.struct("count")).alias("data"),
            F.lit(False).alias("is_notified"),
            *common_columns,
        )
        self.table.append(parent, label=f"{run_id}-parent")
        return saved_children.select(
            F.substr("_id", F.lit(len(run_id) + 2)).alias("_id"), "data"
        )

    def raise_suggestions(
        self,
        job: str,
        run_at: datetime,
        incoming: DataFrame,
        refresh_data: bool = False,
    ) -> DataFrame:
        """Upsert the ``incoming`` suggestions (``message`` and JSON ``data``) as unseen.

        An existing message reuses its row (the lowest id if there are several) and keeps its data
        unless ``refresh_data`` is set. Returns the stored rows with the ``action`` taken:
        ``inserted`` or ``reset``.
        """
        run_id = run_name(job, run_at)
        new_id = F.concat(F.lit(f"{run_id}-"), "message")
        stored = self.table.read(F.col("job") == SUGGESTION)
        # The set of messages is small and fixed. Matching on them alone avoids shuffling the lists.
        messages = [row.message for row in incoming.select("message").collect()]
        matched = suggestions(stored).filter(F.col("message").isin(messages))
        id_by_message = dict(matched.groupBy("message").agg(F.min("_id")).collect())
        rows = incoming.filter(~F.col("message").isin(list(id_by_message))).select(
            new_id.alias("_id"), "data", instant(run_at).alias("created_at")
        )
        reset_rows = stored.filter(F.col("_id").isin(list(id_by_message.values())))
        if refresh_data and id_by_message:
            new_data = incoming.select(
                map_lookup("message", id_by_message).alias("_id"), "data"
            )
            reset_rows = new_data.join(F.broadcast(reset_rows.drop("data")), "_id")
        rows = rows.unionByName(reset_rows, allowMissingColumns=True).withColumns(
            {"type": F.lit(SUGGESTION), "is_notified": F.lit(False)}
        )
        action = F.when(F.col("_id") == new_id, "inserted").otherwise("reset")
        return suggestions(self.table.upsert(rows, label=run_id)).withColumn(
            "action", action
        )

    def mark_seen(self, ids: DataFrame) -> DataFrame:
        """Mark rows with the given ``_id`` values as seen and return those previously unseen."""
        return self.table.upsert(self._as_seen().join(ids, "_id", "left_semi"))

    def mark_one_seen(self, result_id: str) -> None:
        """Mark one row as seen using filter pushdown. A no-op if it is missing or already seen."""
        updated = self._as_seen().filter(F.col("_id") == result_id)
        if not updated.isEmpty():
            self.table.upsert(updated)

    def _as_seen(self) -> DataFrame:
        unseen = self.table.read().filter("is_notified IS NOT TRUE")
        return unseen.withColumn("is_notified", F.lit(True))

    def archive_expired(self, cutoff: datetime) -> None:
        """Move seen runs created before ``cutoff``, and their children, to the archive.

        Rows are deleted from the store only after they are archived. After a failure between the
        two steps, the next call skips the archived rows and completes the move. If no run has
        expired, the store's contents are unchanged.
        """
        expired = expired_runs(self.top_level(), cutoff)
        if expired.isEmpty():
            self.table.create()
            return
        expired_rows, retained_rows = split_by_runs(self.table.read(), expired)
        self.archive.append_missing(expired_rows)
        self.table.replace(retained_rows)
