"""Jobs that detect duplicate customers by name and avatar and merge them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.functions.json_values import to_json_object, parse_json_fields
from clientloom.operators import duplicates, links, scoring
from clientloom.operators.ordered import collect_sorted
from clientloom.operators.pictures import decoded
from clientloom.operators.results import MERGE
from clientloom.sinks.outbox import Outbox
from clientloom.sinks.result_store import ResultStore
from clientloom.sinks.tables import Table
from clientloom.sinks.workspace import TRIAL_TIME, Workspace, run_name
from clientloom.sources.collections import read_collection, read_collections
from clientloom.sources.schemas import STRING, STRING_ARRAY, schema

MERGE_REQUEST_SCHEMA = schema(action=STRING, customerIds=STRING_ARRAY)


def read_avatar_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the ``customers`` and ``avatar_files`` collections."""
    return read_collections(spark, input_dir, "customers", "avatar_files")


def get_or_compute_groups(
    workspace: Workspace, run_label: str, customers: DataFrame, avatar_files: DataFrame
) -> DataFrame:
    """Return a run's groups from the ``duplicate_groups`` table, computing them if absent.

    A restarted run reuses the stored groups, even if the input has changed since.
    """
    table = workspace.table("duplicate_groups", duplicates.GROUP_MEMBER_SCHEMA)
    if run_label in table.labels():
        return table.written(run_label)
    return table.append(
        duplicates.find_duplicate_groups(customers, avatar_files), run_label
    )


def merge_mapping_table(workspace: Workspace) -> Table:
    """Return the ``customer_merges`` table, which maps every merged customer to its leader."""
    mapping_schema = schema(customer_id=STRING, leader_id=STRING)
    return workspace.table("customer_merges", mapping_schema, ["customer_id"])


def record_merges(workspace: Workspace, run_label: str, merges: DataFrame) -> None:
    """Upsert ``merges`` into ``customer_merges`` as a new table version."""
    table = merge_mapping_table(workspace)
    table.replace(
        table.read().join(merges, "customer_id", "left_anti").union(merges), run_label
    )


def _publish_merge_requests(
    workspace: Workspace, run_at: datetime, groups: DataFrame
) -> DataFrame:
    members = collect_sorted(groups, ["leader_id"], "customer_id", "customerIds")
    payload = to_json_object(F.lit(MERGE).alias("action"), "customerIds")
    messages = members.select(F.col("leader_id").alias("key"), payload.alias("value"))
    return Outbox(workspace).publish(run_name(MERGE, run_at), messages)


def duplicate_customers_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Group duplicate customers by name and avatar, save the groups and publish merge requests.

    Returns one row per group member. Missing or corrupt avatars never match.
    """
    workspace = Workspace(spark, output_dir)
    groups = get_or_compute_groups(
        workspace, run_name(MERGE, run_at), *read_avatar_inputs(spark, input_dir)
    )
    entries = groups.filter("customer_id = leader_id").select(
        F.col("leader_id").alias("_id"), to_json_object("name", "avatar").alias("data")
    )
    ResultStore(workspace).save_run(MERGE, run_at, entries)
    _publish_merge_requests(workspace, run_at, groups)
    return groups


def merge_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Publish and return one merge request per duplicate group, with the leader listed first."""
    workspace = Workspace(spark, output_dir)
    groups = get_or_compute_groups(
        workspace, run_name(MERGE, run_at), *read_avatar_inputs(spark, input_dir)
    )
    published = _publish_merge_requests(workspace, run_at, groups)
    requests = published.select(parse_json_fields("value", MERGE_REQUEST_SCHEMA))
    return requests.selectExpr("customerIds[0] AS leader_id", "*")


def name_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List customers who share a full name, the blocking key for avatar comparison."""
    return duplicates.summarize_duplicate_names(
        read_collection(spark, input_dir, "customers")
    )


def avatar_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each avatar's dimensions and a pixel hash that is independent of the file encoding."""
    return decoded(read_collection(spark, input_dir, "avatar_files")).selectExpr(
        "url",
        "digest IS NOT NULL AS decoded",
        "height",
        "width",
        "translate(hex(digest), 'ABCDEF', 'abcdef') AS pixel_sha256",
    )


def avatar_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """List customers excluded from duplicate detection by an invalid avatar, with the reason."""
    return duplicates.find_invalid_avatars(*read_avatar_inputs(spark, input_dir))


def avatar_fetch_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the missing avatars of customers who share a name, to download before the next run."""
    return duplicates.avatars_to_fetch(*read_avatar_inputs(spark, input_dir))


def merge_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List merges that would drop an email address or phone number, for manual review."""
    customers, avatar_files = read_avatar_inputs(spark, input_dir)
    return duplicates.find_conflicting_groups(
        customers, duplicates.stage_duplicate_groups(customers, avatar_files)
    )


def shared_pictures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stock images used under multiple names, since they cause false-positive merges."""
    return duplicates.find_stock_images(*read_avatar_inputs(spark, input_dir))


def merged_customer_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Merge each duplicate group into its leader and return the updated leader records.

    Writes a new version of ``customers`` and adds the merged IDs to ``customer_merges``.
    """
    workspace = Workspace(spark, output_dir)
    run_label = run_name("merge", run_at)
    table = workspace.collection(input_dir, "customers")
    customers = table.read(before=run_label)
    avatar_files = read_collection(spark, input_dir, "avatar_files")
    groups = get_or_compute_groups(workspace, run_label, customers, avatar_files)
    record_merges(workspace, run_label, duplicates.build_merge_mapping(groups))
    merged = table.replace(duplicates.apply_merges(customers, groups), run_label)
    leaders = groups.filter("customer_id = leader_id")
    return merged.select(
        "_id", "primaryEmail", "primaryPhone", "visitorContactInfo"
    ).join(
        leaders.selectExpr("leader_id AS _id", "group_size - 1 AS merged_count"), "_id"
    )


def merge_relink(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Write a new version of ``conformities`` with links remapped from duplicates to leaders.

    Can run before or after the customer merge. Returns the remapped links, which are flagged
    as ``relinked`` in the table.
    """
    workspace = Workspace(spark, output_dir)
    run_label = run_name("relink", run_at)
    customers = workspace.collection(input_dir, "customers").read()
    avatar_files = read_collection(spark, input_dir, "avatar_files")
    merges = duplicates.build_merge_mapping(
        duplicates.stage_duplicate_groups(customers, avatar_files)
    )
    if (mapping_table := merge_mapping_table(workspace)).labels():
        merges = duplicates.resolve_merge_chains(
            merges, mapping_table.read(), customers
        )
    table = workspace.collection(input_dir, "conformities")
    updated = table.replace(
        links.remap_to_leaders(table.read(before=run_label), merges), run_label
    )
    return updated.filter("relinked").select("_id", *links.ENDPOINT_COLUMNS)


def rescoring_after_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each duplicate group as one customer to show how much value is split across members."""
    customers, avatar_files = read_avatar_inputs(spark, input_dir)
    groups = duplicates.stage_duplicate_groups(customers, avatar_files)
    scored = scoring.with_scores(
        customers, read_collection(spark, input_dir, "conformities")
    )
    membership = groups.selectExpr("customer_id AS _id", "leader_id")
    return scoring.group_scores(scored.join(membership, "_id"))
