"""Build the document graph from links, with helpers shared by the graph algorithms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.operators.links import ENDPOINT_COLUMNS, SIDES
from clientloom.operators.skew import skew_aware_join


def node(document_type: Column | str, document_id: Column | str) -> Column:
    """Build a document's node key. The id goes first, as Spark sorts distinct prefixes fastest."""
    return F.concat(document_id, F.lit(" "), F.url_encode(document_type))


def node_type(key_column: str) -> Column:
    """Extract the document type from a node key."""
    return F.url_decode(F.substring_index(key_column, " ", -1))


def node_id(key_column: str) -> Column:
    """Extract the document id from a node key."""
    return F.left(
        key_column,
        F.length(key_column) - F.length(F.substring_index(key_column, " ", -1)) - 1,
    )


def build_link_edges(links: DataFrame) -> DataFrame:
    """Return one edge per link, dropping self-loops and incomplete links but keeping duplicates."""
    complete_links = links.filter(
        " AND ".join(f"{column} <> ''" for column in ENDPOINT_COLUMNS)
    )
    valid_links = complete_links.filter(
        "mainTypeId <> relTypeId OR mainType <> relType"
    )
    return valid_links.select(
        node(*SIDES["main"]).alias("src"), node(*SIDES["rel"]).alias("dst")
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate edges, ignoring direction."""
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def ends(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows, one per endpoint, with the endpoint in ``node``."""
    return edges.withColumn("node", F.explode(F.array("src", "dst")))


def join_endpoint_values(
    edges: DataFrame, node_values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` from a two-column (node, value) lookup table."""
    src_joined = skew_aware_join(
        edges, node_values.toDF("src", "src_value"), ["src"], "dst", how
    )
    return skew_aware_join(
        src_joined, node_values.toDF("dst", "dst_value"), ["dst"], "src", how, edges
    )
