"""Normalization of customer names, email addresses and phone numbers for matching."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clientloom.sources.schemas import STRING

MIN_PHONE_DIGITS = 7


def _fold(names: pa.Array) -> pa.Array:
    normalized = [
        unicodedata.normalize("NFKC", name).lower() for name in names.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def normalize_full_name() -> Column:
    """Return the NFKC-normalized, lowercase full name with whitespace trimmed and collapsed."""
    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    normalize_udf = F.arrow_udf(_fold, STRING).asNondeterministic()
    normalized = normalize_udf(F.concat_ws(" ", "firstName", "lastName"))
    return F.trim(F.regexp_replace(normalized, r"[ \t\r\n]+", " "))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address, or return null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def normalize_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number, or return null if it has too few digits."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def email_addresses() -> list[Column]:
    """Return a customer's normalized primary and visitor email addresses."""
    return [
        normalize_email(F.col(name))
        for name in ("primaryEmail", "visitorContactInfo.email")
    ]


def phone_numbers() -> list[Column]:
    """Return a customer's normalized primary and visitor phone numbers."""
    return [
        normalize_phone(F.col(name))
        for name in ("primaryPhone", "visitorContactInfo.phone")
    ]


def extract_email_domain(email: Column) -> Column:
    """Return the trimmed, lowercase domain after the last ``@``, or null if there is no ``@``."""
    return F.when(
        email.contains("@"), F.lower(F.trim(F.substring_index(email, "@", -1)))
    )
