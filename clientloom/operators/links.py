"""Normalize, validate and deduplicate the links between documents.

Composite keys list the id before the type, since Spark sorts much faster when the first key differs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.functions.values import first_matching_label, has_text, map_lookup
from clientloom.operators.skew import skew_aware_join, with_group_aggregates

# The type and id columns of each link endpoint.
SIDES = {"main": ("mainType", "mainTypeId"), "rel": ("relType", "relTypeId")}
ENDPOINT_COLUMNS = [*SIDES["main"], *SIDES["rel"]]
# Maps each collection to the endpoint type that links use for its records.
RECORD_TYPES = {"deals": "deal", "tickets": "ticket", "tasks": "task"}


def normalize_customer_links(links: DataFrame, *other_types: str) -> DataFrame:
    """Return links between a customer and any of ``other_types``, in either direction.

    ``forward`` is true when the customer is the main endpoint.
    """
    is_forward = (F.col("mainType") == "customer") & F.col("relType").isin(*other_types)
    is_backward = (F.col("relType") == "customer") & F.col("mainType").isin(
        *other_types
    )
    return (
        links.filter(is_forward | is_backward)
        .filter("mainTypeId IS NOT NULL AND relTypeId IS NOT NULL")
        .withColumn("forward", is_forward)
        .selectExpr(
            "_id AS link_id",
            "if(forward, mainTypeId, relTypeId) AS customer_id",
            "if(forward, relType, mainType) AS other_type",
            "if(forward, relTypeId, mainTypeId) AS other_id",
            "forward",
        )
    )


def company_contacts(links: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``company_id`` per customer-company link, including duplicates."""
    return normalize_customer_links(links, "company").selectExpr(
        "customer_id", "other_id AS company_id"
    )


def _linkable_records(records: DataFrame) -> DataFrame:
    linkable = records.filter(F.col("collection_name").isin(*RECORD_TYPES))
    return linkable.withColumn("type", map_lookup("collection_name", RECORD_TYPES))


def find_dangling_endpoints(
    links: DataFrame, customers: DataFrame, companies: DataFrame, records: DataFrame
) -> DataFrame:
    """Return link endpoints that do not resolve to a live document, each with a ``reason``."""
    documents = (
        customers.selectExpr("'customer'", "_id", "status <=> 'Deleted'")
        .union(companies.selectExpr("'company'", "_id", "false"))
        .union(_linkable_records(records).selectExpr("type", "_id", "false"))
        .toDF("end_type", "end_id", "deleted")
    )
    endpoints = links.selectExpr(
        "_id",
        "stack(2, 'main', mainType, mainTypeId, 'rel', relType, relTypeId)"
        " AS (side, end_type, end_id)",
    )
    is_known_type = F.col("end_type").isin(
        "customer", "company", *RECORD_TYPES.values()
    )
    reason = first_matching_label(
        unknown_type=~is_known_type.eqNullSafe(True),
        no_id=~has_text("end_id"),
        not_found=F.isnull("deleted"),
        deleted=F.col("deleted"),
    )
    return (
        skew_aware_join(endpoints, documents, ["end_id", "end_type"], "_id", "left")
        .select("_id", "side", "end_type", "end_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_unlinked_records(
    records: DataFrame, links: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return deals, tickets and tasks with no forward link from an existing customer.

    ``reverse_only`` flags records with only a reverse link, which does not count toward scoring.
    """
    customer_links = normalize_customer_links(links, *RECORD_TYPES.values())
    customer_ids = customers.selectExpr("_id AS customer_id")
    linked_records = (
        skew_aware_join(
            customer_links, customer_ids, ["customer_id"], "link_id", "left_semi"
        )
        .groupBy(F.col("other_id").alias("_id"), F.col("other_type").alias("type"))
        .agg(F.bool_or("forward").alias("counted"))
    )
    return (
        _linkable_records(records)
        .join(linked_records, ["_id", "type"], "left")
        .filter("counted IS NOT TRUE")
        .selectExpr("collection_name", "_id", "counted IS NOT NULL AS reverse_only")
        .distinct()
    )


def find_duplicate_links(links: DataFrame) -> DataFrame:
    """Return each duplicate link's ``_id``, with the oldest matching link's id as ``kept_id``."""
    sort_key = F.struct(F.isnull("createdAt").alias("undated"), "createdAt", "_id")
    complete_links = links.dropna(subset=ENDPOINT_COLUMNS)
    with_oldest = with_group_aggregates(
        complete_links, ENDPOINT_COLUMNS[::-1], oldest=F.min(sort_key)
    )
    return with_oldest.selectExpr("_id", "oldest._id AS kept_id").filter(
        "_id <> kept_id"
    )


def remap_to_leaders(links: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    """Return all links, replacing each ``customer_id`` in ``merge_mapping`` with its ``leader_id``.

    ``relinked`` flags the links that changed.
    """
    remapped = links.withColumn("relinked", F.lit(False))
    for type_col, id_col in SIDES.values():
        targets = merge_mapping.selectExpr(
            f"'customer' AS {type_col}", f"customer_id AS {id_col}", "leader_id"
        )
        joined = skew_aware_join(
            remapped, targets, [id_col, type_col], "_id", "left", keys_like=links
        )
        is_relinked = F.expr("relinked OR leader_id IS NOT NULL")
        updates = {id_col: F.coalesce("leader_id", id_col), "relinked": is_relinked}
        remapped = joined.withColumns(updates).drop("leader_id")
    return remapped.select(*links.columns, "relinked")
