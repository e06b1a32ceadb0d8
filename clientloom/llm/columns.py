"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str, pattern: str = WORD) -> Column:
    """Extract the words matching ``pattern``. The default splits on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def null_safe_key(key: Column | str) -> Column:
    """Wrap a join or grouping key in a struct so that nulls compare equal."""
    return F.named_struct(F.lit("value"), key)
