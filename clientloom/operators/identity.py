"""Identity resolution: cluster customers that are transitively linked by shared identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.functions.contacts import email_addresses, phone_numbers
from clientloom.functions.values import has_text
from clientloom.graph.components import connected_components
from clientloom.operators.duplicates import active_customers
from clientloom.operators.sizes import stage_if_large
from clientloom.operators.skew import with_group_aggregates


def _identifiers() -> Column:
    """Return an array of a customer's emails, phones and a hash of their name and avatar.

    The types cannot collide: emails contain ``@``, phones are all digits, and the hash is neither.
    """
    profile_columns = ["firstName", "lastName", "avatar"]
    is_complete = (
        has_text(profile_columns[0])
        & has_text(profile_columns[1])
        & has_text(profile_columns[2])
    )
    profile_hash = F.when(
        is_complete,
        F.concat(F.lit("#"), F.sha2(F.to_json(F.array(profile_columns)), 256)),
    )
    return F.array(*email_addresses(), *phone_numbers(), profile_hash)


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each active customer with its cluster's minimum id and size.

    Customers that share an identifier are connected only to the one with the smallest id, which
    gives the same connected components as connecting every pair.
    """
    active = active_customers(customers)
    identifiers = stage_if_large(
        active.select("_id", F.explode(_identifiers()).alias("identifier")).dropna()
    )
    with_min_id = with_group_aggregates(identifiers, ["identifier"], first=F.min("_id"))
    components = connected_components(
        with_min_id.filter("_id <> first").selectExpr("_id AS src", "first AS dst")
    )
    clusters = with_group_aggregates(
        components, ["component"], root=F.min("node"), size=F.count("*")
    )
    return (
        active.selectExpr("_id AS node")
        .join(clusters, "node", "left")
        .selectExpr(
            "node AS _id",
            "coalesce(root, node) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )
