"""Duplicate detection on a stream of customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.functions.values import fingerprint
from clientloom.operators.duplicates import NAME_COLUMNS, merge_candidates
from clientloom.operators.pictures import IMAGE_KEY, decoded
from clientloom.operators.skew import skew_aware_join
from clientloom.sinks.workspace import Workspace
from clientloom.sources.collections import read_collections, stream_collection
from clientloom.sources.schemas import BINARY, STRING, schema
from clientloom.sources.scratch import stage
from clientloom.streaming.runner import run_stream

MEMBER_SCHEMA = schema(customer_id=STRING, identity=BINARY)
LEADER_SCHEMA = schema(identity=BINARY, leader_id=STRING)


def stream_duplicate_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the duplicate groups as customers arrive, and return their members.

    ``duplicate_members`` stores each candidate seen so far with its ``identity``, a hash of name and
    avatar. ``duplicate_leaders`` stores the leader of each shared identity, so a leader change
    updates one row. The streaming state tracks the minimum and maximum id per identity, so no
    micro-batch reads either table. Avatars are decoded once, when the stream starts.
    """
    workspace = Workspace(spark, output_dir)
    members = workspace.table("duplicate_members", MEMBER_SCHEMA, ["customer_id"])
    leaders = workspace.table("duplicate_leaders", LEADER_SCHEMA, ["identity"])

    def process_batch(updates: DataFrame, label: str) -> None:
        members.upsert(updates.filter("customer_id IS NOT NULL"), label)
        leaders.upsert(
            updates.filter("customer_id IS NULL AND leader_id <> last_id"), label
        )

    existing_customers, avatar_files = read_collections(
        spark, input_dir, "customers", "avatar_files"
    )
    avatars = stage(decoded(avatar_files).dropna())
    candidates = merge_candidates(stream_collection(spark, input_dir, "customers"))
    existing_candidates = merge_candidates(existing_customers)
    with_avatars = skew_aware_join(
        candidates, avatars, ["url"], "_id", keys_like=existing_candidates
    )
    # Emit each customer twice: under its own id, and under a null id for the per-identity aggregate.
    exploded = with_avatars.select(
        "_id",
        fingerprint(*NAME_COLUMNS, *IMAGE_KEY).alias("identity"),
        F.explode(F.array("_id", F.lit(None))).alias("customer_id"),
    )
    id_bounds = F.min("_id").alias("leader_id"), F.max("_id").alias("last_id")
    run_stream(
        exploded.groupBy(MEMBER_SCHEMA.names).agg(*id_bounds),
        workspace,
        "duplicates",
        process_batch,
        interval,
    )
    duplicates = skew_aware_join(
        members.read(), leaders.read(), ["identity"], "customer_id"
    )
    return duplicates.select("customer_id", "leader_id")
