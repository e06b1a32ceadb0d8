"""Exact set-similarity join to find customers linked to mostly the same records.

Uses the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Sets are stored as one row per element, so a customer can have any number of records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientloom.operators.ordered import with_position
from clientloom.operators.scoring import scoring_links
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import (
    skew_aware_join,
    bucket_join,
    grid_join,
    with_group_aggregates,
)
from clientloom.sources.scratch import stage

MIN_SHARED_RECORDS = 2


def _shared_customer_records(
    customers: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the shared records of each customer ``id`` that has enough of them to match.

    ``size`` counts all the customer's records. ``position`` ranks the shared ones in a global
    order, from the most frequent record to the least frequent.

    Customers with the same size and shared records are deduplicated to the smallest ``id``.
    The second DataFrame maps each ``member`` to that representative id, with its counts.
    """
    records = scoring_links(links).filter("relTypeId IS NOT NULL")
    records = records.selectExpr(
        "mainTypeId AS id", "concat(relTypeId, ' ', relType) AS record"
    )
    counted = stage(
        with_group_aggregates(
            stage_if_large(records.distinct()), ["record"], holders=F.count("*")
        )
    )
    is_shared = F.col("holders") > 1
    hash_cols = ["high", "low"]
    hashes = (
        F.bit_xor(F.when(is_shared, F.xxhash64(F.lit(h), "record"))).alias(h)
        for h in hash_cols
    )
    eligible = (
        counted.groupBy(F.col("id").alias("member"))
        .agg(F.count("*").alias("size"), F.count_if(is_shared).alias("shared"), *hashes)
        .filter(f"shared >= {MIN_SHARED_RECORDS} AND 2 * shared >= size")
        .join(customers.selectExpr("_id AS member"), "member", "left_semi")
    )
    members = stage(
        with_group_aggregates(
            stage_if_large(eligible), [*hash_cols, "size"], id=F.min("member")
        )
    )
    representatives = members.filter("member = id").select("id", "size")
    shared = skew_aware_join(
        counted.filter(is_shared), representatives, ["id"], "record"
    )
    shared = stage_if_large(
        shared.selectExpr("id", "size", "record", "-holders AS rarity")
    )
    return stage(with_position(shared, ["id"], ["rarity", "record"])), members


def _expand_identical_set_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand representative pairs to members ``a`` and ``b``, adding matches within each group."""
    matching_members = members.filter("member <> id AND 3 * shared >= 2 * size")
    self_pairs = matching_members.selectExpr("id", "id AS other", "2 * size", "shared")
    pairs = stage(pairs.union(self_pairs.distinct()))
    with_a = stage(
        grid_join(
            pairs, members.selectExpr("id", "member AS a"), ["id"], ("other", "a")
        )
    )
    expanded = grid_join(
        with_a, members.selectExpr("id AS other", "member AS b"), ["other"], ("a", "b")
    )
    return expanded.filter("id <> other OR a < b")


def customers_with_common_records(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Find all customer pairs with at least two shared records and Jaccard similarity >= 0.5.

    If two customers share n records, the rarest of those is at position n or later for both.
    Candidates are therefore joined only on their rarer records, so a popular record does not pair
    up all its customers. A match covers at least 2/3 of the smaller set and half of the larger.
    """
    records, members = _shared_customer_records(customers, links)
    rare_records = records.filter(F.col("position") >= MIN_SHARED_RECORDS)
    entry = F.struct("size", "id", "position")
    smaller = rare_records.filter("3 * position >= 2 * size").select(
        "record", entry.alias("a")
    )
    larger = rare_records.filter("2 * position >= size").select(
        "record", entry.alias("b")
    )
    candidates = stage(
        bucket_join(larger, smaller, ["record"], "b")
        .filter("a < b AND 3 * least(a.position, b.position) >= a.size + b.size")
        .selectExpr("a.id", "b.id AS other", "a.size + b.size AS sizes")
        .distinct()
    )
    other_records = records.selectExpr("id AS other", "record").hint("merge")
    pairs = (
        grid_join(
            records.select("id", "record"), candidates, ["id"], ("record", "other")
        )
        .join(other_records, ["other", "record"], "left_semi")
        .groupBy("id", "other", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(f"shared >= {MIN_SHARED_RECORDS} AND 3 * shared >= sizes")
    )
    return _expand_identical_set_pairs(pairs, members).selectExpr(
        "least(a, b) AS id_a",
        "greatest(a, b) AS id_b",
        "shared",
        "shared / (sizes - shared) AS similarity",
    )
