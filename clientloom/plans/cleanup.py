"""End-to-end cleanup of customers and their links in a single run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.operators import duplicates, links, scoring
from clientloom.plans.duplicates import (
    merge_mapping_table,
    record_merges,
    get_or_compute_groups,
)
from clientloom.plans.hygiene import record_duplicate_links
from clientloom.sinks.workspace import TRIAL_TIME, Workspace, run_name
from clientloom.sources.collections import read_collection
from clientloom.sources.scratch import stage


def customer_cleanup_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = TRIAL_TIME,
) -> DataFrame:
    """Merge duplicate customers, remap and deduplicate their links, and save updated scores.

    Each step uses the previous step's output. ``customers`` and ``conformities`` are each written
    once. Returns every stored customer with its ``merged_into`` id and ``links`` count.
    """
    workspace = Workspace(spark, output_dir)
    run = run_name("cleanup", run_at)
    customer_table = workspace.collection(input_dir, "customers")
    link_table = workspace.collection(input_dir, "conformities")
    customers = customer_table.read(before=run)
    mapping_table = merge_mapping_table(workspace)

    avatar_files = read_collection(spark, input_dir, "avatar_files")
    groups = get_or_compute_groups(workspace, run, customers, avatar_files)
    merges = duplicates.build_merge_mapping(groups)
    record_merges(workspace, run, merges)
    if mapping_table.labels() != [run]:
        merges = duplicates.resolve_merge_chains(
            merges, mapping_table.read(before=run), customers
        )
    remapped = stage(
        links.remap_to_leaders(link_table.read(before=run), merges).drop("relinked")
    )
    duplicate_links = record_duplicate_links(workspace, run, remapped)
    final_links = link_table.replace(
        remapped.join(duplicate_links, "_id", "left_anti"), run
    )
    rescored = scoring.rescore_customers(
        duplicates.apply_merges(customers, groups), final_links
    )
    final_customers = customer_table.replace(rescored.drop("changed"), run)

    counts = (
        scoring.customer_links(final_links)
        .groupBy(F.col("mainTypeId").alias("_id"))
        .count()
    )
    customer_cols = ["status", "primaryEmail", "primaryPhone", "profileScore"]
    return (
        final_customers.join(merges.toDF("_id", "merged_into"), "_id", "left")
        .join(counts, "_id", "left")
        .select(
            "_id", "merged_into", *customer_cols, F.zeroifnull("count").alias("links")
        )
    )
