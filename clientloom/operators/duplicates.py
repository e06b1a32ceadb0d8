"""Customer deduplication by first name, last name and avatar image.

Images are compared by a digest of their pixels, so duplicates are found with a group-by
instead of pairwise comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.functions.contacts import normalize_email, normalize_phone
from clientloom.functions.values import first_matching_label, has_text
from clientloom.operators.ordered import collect_sorted
from clientloom.operators.pictures import (
    IMAGE_KEY,
    Vectorizer,
    decoded,
    decode_images_for_urls,
)
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import (
    skew_aware_join,
    salted_join,
    with_group_aggregates,
)
from clientloom.sources.schemas import LONG, STRING, schema
from clientloom.sources.scratch import stage, stage_with_metrics

NAME_COLUMNS = ["firstName", "lastName"]
DELETED = "Deleted"
GROUP_MEMBER_SCHEMA = schema(
    customer_id=STRING, leader_id=STRING, name=STRING, avatar=STRING, group_size=LONG
)


def active_customers(customers: DataFrame) -> DataFrame:
    """Return customers whose status is neither ``Deleted`` nor null."""
    return customers.filter(F.col("status") != DELETED)


def merge_candidates(customers: DataFrame) -> DataFrame:
    """Return active customers' ``_id``, names and avatar ``url``, dropping rows with any null."""
    return (
        active_customers(customers)
        .selectExpr("_id", *NAME_COLUMNS, "avatar AS url")
        .dropna()
    )


def same_name_candidates(customers: DataFrame) -> DataFrame:
    """Return candidates that share a name. Only their avatars need to be decoded."""
    with_counts = with_group_aggregates(
        merge_candidates(customers), NAME_COLUMNS, holders=F.count("*")
    )
    return stage_if_large(with_counts.filter("holders > 1").drop("holders"))


def join_images(candidates: DataFrame, images: DataFrame) -> DataFrame:
    """Inner-join candidates to images on the avatar ``url``."""
    return salted_join(candidates, images, ["url"], "_id")


def same_name_candidates_with_images(
    customers: DataFrame, files: DataFrame, vectorizer: Vectorizer | None = None
) -> DataFrame:
    """Return same-name candidates with their image columns and aggregates per name and image.

    The aggregates are the minimum id (``key``), that customer's avatar URL (``first_url``) and
    the group size (``holders``).
    """
    candidates = same_name_candidates(customers)
    return with_group_aggregates(
        stage_if_large(
            join_images(
                candidates, decode_images_for_urls(candidates, files, vectorizer)
            )
        ),
        [*IMAGE_KEY, *NAME_COLUMNS],
        key=F.min("_id"),
        first_url=F.min_by("url", "_id"),
        holders=F.count("*"),
    )


def find_duplicate_groups(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per duplicate group member, with the group's leader, name and avatar."""
    members = same_name_candidates_with_images(customers, files).filter("holders > 1")
    full_name = "concat(firstName, ' ', lastName)"
    return members.selectExpr("_id", "key", full_name, "first_url", "holders").toDF(
        *GROUP_MEMBER_SCHEMA.names
    )


def stage_duplicate_groups(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Stage the result of :func:`find_duplicate_groups` so images are decoded only once."""
    return stage(find_duplicate_groups(customers, files))


def build_merge_mapping(groups: DataFrame) -> DataFrame:
    """Map each merged ``customer_id`` to its surviving ``leader_id``."""
    return groups.filter("customer_id <> leader_id").select("customer_id", "leader_id")


def resolve_merge_chains(
    new_merges: DataFrame, previous_merges: DataFrame, customers: DataFrame
) -> DataFrame:
    """Combine new and previous merges, resolving each customer transitively to its final leader.

    A previous merge is dropped if its customer is active again. Leaders have smaller ids than
    their members, so there are no cycles. Each iteration halves the chain length (pointer jumping).
    """
    active_ids = active_customers(customers).selectExpr("_id AS customer_id")
    mapping = stage(
        new_merges.unionByName(
            previous_merges.join(active_ids, "customer_id", "left_anti")
        )
    )
    while True:
        next_hops = mapping.toDF("leader_id", "next")
        joined = skew_aware_join(
            mapping, next_hops, ["leader_id"], "customer_id", "left"
        )
        joined, metrics = stage_with_metrics(joined, moved=F.count("next"))
        if not metrics["moved"]:
            return mapping
        mapping = joined.selectExpr(
            "customer_id", "coalesce(next, leader_id) AS leader_id"
        )


def apply_merges(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return all customers, merging each group into its leader and soft-deleting other members.

    If a contact field has several values, the one from the smallest ``_id`` takes precedence.
    """
    membership = groups.selectExpr("customer_id AS _id", "leader_id")
    contact_fields = ["primaryEmail", "primaryPhone"]
    contact_details = customers.select("_id", *contact_fields, "visitorContactInfo")
    members = stage_if_large(contact_details.join(membership, "_id"))
    first_values = (
        F.min_by(f, F.when(has_text(f), F.col("_id"))).alias(f) for f in contact_fields
    )
    contacts = members.groupBy(F.col("leader_id").alias("_id")).agg(
        F.struct(*first_values).alias("best")
    )
    visitor_info = (
        members.select("leader_id", "_id", F.explode("visitorContactInfo"))
        .filter("value IS NOT NULL")
        .groupBy("leader_id", "key")
        .agg(F.min_by("value", "_id").alias("value"))
        .groupBy(F.col("leader_id").alias("_id"))
        .agg(F.sort_array(F.collect_list(F.struct("key", "value"))).alias("info"))
    )
    is_leader = F.col("leader_id") == F.col("_id")
    merged_values = {field: F.col(f"best.{field}") for field in contact_fields}
    merged_values["visitorContactInfo"] = F.coalesce(
        F.map_from_entries("info"), F.create_map()
    )
    updates = {
        name: F.when(is_leader, value).otherwise(F.col(name))
        for name, value in merged_values.items()
    }
    updates["status"] = F.when(~is_leader, DELETED).otherwise(F.col("status"))
    for lookup in membership, contacts, visitor_info:
        customers = customers.join(lookup, "_id", "left")
    return customers.withColumns(updates).drop("leader_id", "best", "info")


def summarize_duplicate_names(customers: DataFrame) -> DataFrame:
    """Return the candidate count, distinct avatar count and customer ids for each shared name."""
    candidates = same_name_candidates(customers)
    counts = candidates.groupBy(NAME_COLUMNS).agg(
        F.count("*").alias("customers"), F.count_distinct("url").alias("avatars")
    )
    return counts.join(
        collect_sorted(candidates, NAME_COLUMNS, "_id", "customer_ids"), NAME_COLUMNS
    )


def find_invalid_avatars(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Return candidates whose avatar is missing or cannot be decoded, with the ``reason``."""
    has_bytes = has_text("content")
    decode_results = decoded(files.filter(has_bytes)).selectExpr(
        "url", "true", "digest IS NOT NULL"
    )
    file_statuses = decode_results.union(
        files.filter(~has_bytes).selectExpr("url", "false", "false")
    )
    reason = first_matching_label(
        empty_url=F.col("url") == "",
        no_file=F.isnull("has_bytes"),
        no_content=~F.col("has_bytes"),
        undecodable=~F.col("decodes"),
    )
    file_statuses = file_statuses.toDF("url", "has_bytes", "decodes")
    return (
        salted_join(merge_candidates(customers), file_statuses, ["url"], "_id", "left")
        .select("_id", F.col("url").alias("avatar"), reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_stock_images(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Return images used by candidates with different names, each with its minimum ``url``."""
    candidates = merge_candidates(customers)
    return (
        join_images(candidates, decode_images_for_urls(candidates, files))
        .groupBy(IMAGE_KEY)
        .agg(
            F.min("url").alias("url"),
            F.count_distinct("url").alias("urls"),
            F.count_distinct(*NAME_COLUMNS).alias("names"),
            F.count("*").alias("customers"),
        )
        .filter("names > 1")
        .drop(*IMAGE_KEY)
    )


def avatars_to_fetch(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Return avatar URLs needed for matching that have no stored content, with customer counts."""
    by_url = same_name_candidates(customers).filter("url <> ''").groupBy("url")
    stored_urls = files.filter(has_text("content")).select("url")
    return by_url.agg(F.count("*").alias("customers")).join(
        stored_urls, "url", "left_anti"
    )


def find_conflicting_groups(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return groups with conflicting primary emails or phones, and the distinct count of each."""
    contacts = customers.select(
        F.col("_id").alias("customer_id"),
        normalize_email(F.col("primaryEmail")).alias("email"),
        normalize_phone(F.col("primaryPhone")).alias("phone"),
    )
    return (
        groups.join(contacts, "customer_id")
        .groupBy("leader_id", "name", "group_size")
        .agg(
            F.count_distinct("email").alias("emails"),
            F.count_distinct("phone").alias("phones"),
        )
        .filter("emails > 1 OR phones > 1")
    )
