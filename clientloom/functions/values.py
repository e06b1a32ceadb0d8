"""Column expressions for null, empty and duplicate values in loosely typed documents."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column | str) -> Column:
    """Check whether a string is non-null and non-empty. Never returns null."""
    return F.coalesce(F.octet_length(text), F.lit(0)) > 0


def has_entries(collection: Column | str) -> Column:
    """Check whether an array or map is non-null and non-empty. Never returns null."""
    return F.coalesce(F.size(collection), F.lit(0)) > 0


def distinct_elements(array: Column | str) -> Column:
    """Return the distinct non-null elements of an array, or an empty array for null input."""
    return F.coalesce(F.array_except(array, F.array(F.lit(None))), F.array())


def first_matching_label(default: str | None = None, /, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``default`` if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def fingerprint(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the given columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def map_lookup(key: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is not found."""
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])), key
    )
