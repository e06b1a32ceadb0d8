"""Change feed processing: validate raw JSON against the declared schemas and order the changes."""

import operator
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientloom.functions import json_values
from clientloom.functions.times import instant
from clientloom.functions.values import first_matching_label
from clientloom.sources.schemas import (
    DOCUMENT_FIELDS,
    LONG,
    SCHEMAS,
    STRING,
    TIMESTAMP,
    schema,
)

LOADED = "loaded"
# Key columns that identify a document, and sort columns that order its changes.
DOCUMENT_KEY = ["_id", "collection_name"]
CHANGE_ORDER = ["changed_at", "change_id"]
_SCORED_LINK_SCHEMA = schema(mainType=STRING, mainTypeId=STRING, relType=STRING)
_VERSION_SCHEMA = schema(changed_at=TIMESTAMP, change_id=LONG)
LINK_REVISION_SCHEMA = schema(
    _id=STRING,
    version=_VERSION_SCHEMA,
    before=_SCORED_LINK_SCHEMA,
    after=_SCORED_LINK_SCHEMA,
)


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Drop duplicate changes. Rows that share a ``change_id`` are exact duplicates."""
    return feed.distinct()


def with_parsed_documents(feed: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``_id``; each is null if missing or invalid."""
    parsed = json_values.with_json_object(feed, "doc", "document")
    return parsed.withColumn(
        "_id", json_values.get_strict_field("document", "_id", STRING)
    )


def parse_changes(feed: DataFrame, collections: Collection[str]) -> DataFrame:
    """Add each change's validation ``outcome`` and the collections' declared fields as columns.

    Except for ``_id``, a field is set only for loaded changes of a collection that declares it.
    """
    collections_by_field = defaultdict(list)
    for collection in collections:
        for name, data_type in DOCUMENT_FIELDS[collection].items():
            if name != "_id":
                collections_by_field[name, data_type].append(collection)
    declares_field = {
        field: F.col("collection_name").isin(names)
        for field, names in collections_by_field.items()
    }
    type_mismatches = (
        declares_field[field] & ~json_values.field_matches_type("document", *field)
        for field in collections_by_field
    )
    outcome = first_matching_label(
        LOADED,
        unknown_collection=~F.col("collection_name").isin(*collections),
        malformed=F.isnull("document"),
        no_id=F.isnull("_id"),
        wrong_type=reduce(operator.or_, type_mismatches),
    )
    field_columns = {
        name: F.when(
            is_loaded() & is_declared, json_values.field("document", name, data_type)
        )
        for (name, data_type), is_declared in declares_field.items()
    }
    return (
        with_parsed_documents(feed)
        .withColumn("outcome", outcome)
        .withColumns(field_columns)
        .drop("document")
    )


def parse_collection_changes(feed: DataFrame, *collections: str) -> DataFrame:
    """Filter the feed to the given collections and parse their changes."""
    return parse_changes(
        feed.filter(F.col("collection_name").isin(*collections)), collections
    )


def is_loaded() -> Column:
    """Return whether a parsed change passed schema validation."""
    return F.col("outcome") == LOADED


def rejected_changes(typed: DataFrame) -> DataFrame:
    """Return the raw changes that failed validation, with the rejection ``reason``."""
    raw_columns = SCHEMAS["document_feed"].names
    return typed.filter(~is_loaded()).selectExpr(*raw_columns, "outcome AS reason")


def latest_changes(
    changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest change per key: its timestamp, id, ``deleted`` flag and ``columns``."""
    change = F.struct(
        *CHANGE_ORDER, (F.col("op") == "delete").alias("deleted"), *columns
    )
    latest = F.max_by(change, F.struct(*CHANGE_ORDER))
    return changes.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


def apply_changes(documents: DataFrame, last: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``last``. Fields missing from an upsert become null."""
    unchanged = documents.join(last, "_id", "left_anti")
    upserts = last.filter("NOT deleted").select(
        [c for c in documents.columns if c in last.columns]
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def latest_loaded_changes(
    typed: DataFrame, collection: str, keys: Sequence[str] = ("_id",)
) -> DataFrame:
    """Return a collection's latest loaded change per key, with its declared fields."""
    loaded = typed.filter(is_loaded() & (F.col("collection_name") == collection))
    return latest_changes(
        loaded, keys, [f for f in DOCUMENT_FIELDS[collection] if f != "_id"]
    )


def as_of(
    typed: DataFrame, moment: datetime, name: str, documents: DataFrame
) -> DataFrame:
    """Return a collection as of ``moment``, or unchanged if the feed does not cover it."""
    if name not in DOCUMENT_FIELDS:
        return documents
    changes_to_apply = typed.filter(F.col("changed_at") <= instant(moment))
    return apply_changes(documents, latest_loaded_changes(changes_to_apply, name))


def build_version_history(
    typed: DataFrame,
    snapshot_times: Sequence[datetime],
    name: str,
    documents: DataFrame,
) -> DataFrame:
    """Build a collection's version history at the snapshot times, for :func:`snapshot_as_of`.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means
    unbounded. Only a document's latest change between consecutive snapshot times is kept.
    """
    start_time = min(snapshot_times)
    changed_at = F.col("changed_at")
    in_range = typed.filter(
        (changed_at > instant(start_time))
        & (changed_at <= instant(max(snapshot_times)))
    )
    visible_at = F.filter(
        F.array(*map(instant, snapshot_times)), lambda moment: changed_at <= moment
    )
    with_valid_from = in_range.withColumn("valid_from", F.array_min(visible_at))
    changes = latest_loaded_changes(with_valid_from, name, ["_id", "valid_from"])

    initial_valid_to = changes.groupBy("_id").agg(F.min("valid_from").alias("valid_to"))
    initial_versions = as_of(typed, start_time, name, documents).join(
        initial_valid_to, "_id", "left"
    )
    version_window = Window.partitionBy("_id").orderBy("valid_from")
    with_valid_to = changes.withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    )
    new_versions = with_valid_to.filter("NOT deleted").drop(*CHANGE_ORDER, "deleted")
    return initial_versions.unionByName(new_versions, allowMissingColumns=True)


def snapshot_as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """Return the collection at one of the snapshot times given to :func:`build_version_history`."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= instant(moment))
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > instant(moment))
    return versions.filter(has_started & not_expired).drop("valid_from", "valid_to")


def link_revisions(typed: DataFrame, applied: DataFrame, links: DataFrame) -> DataFrame:
    """Return the latest change for each link, if it is newer than the one already ``applied``.

    ``before`` and ``after`` hold the fields used for scoring, and are null where the link doesn't
    exist. A link without an applied change is looked up in the original ``links``.
    """
    scoring_columns = _SCORED_LINK_SCHEMA.names
    latest = latest_changes(typed.filter(is_loaded()), ["_id"], scoring_columns).select(
        "_id",
        F.struct(*CHANGE_ORDER).alias("version"),
        F.when(~F.col("deleted"), F.struct(*scoring_columns)).alias("after"),
    )
    return (
        latest.join(
            applied.select("_id", F.struct("version", "after").alias("known")),
            "_id",
            "left",
        )
        .filter("known IS NULL OR version > known.version")
        .join(
            links.select("_id", F.struct(*scoring_columns).alias("original")),
            "_id",
            "left",
        )
        .selectExpr(
            "_id",
            "version",
            "if(known IS NULL, original, known.after) AS before",
            "after",
        )
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Profile the feed by collection, field and JSON type.

    Each row has the change count, first and last seen times, and whether the field is declared.
    """
    declared_conditions = (
        (F.col("collection_name") == collection) & F.col("field").isin(*fields)
        for collection, fields in DOCUMENT_FIELDS.items()
    )
    return (
        with_parsed_documents(deduplicate_changes(feed))
        .select(
            "*",
            F.explode(json_values.get_field_types("document")).alias(
                "field", "json_type"
            ),
        )
        .groupBy("collection_name", "field", "json_type")
        .agg(
            F.count("*").alias("changes"),
            F.min("changed_at").alias("first_seen"),
            F.max("changed_at").alias("last_seen"),
        )
        .withColumn("declared", reduce(operator.or_, declared_conditions))
    )
