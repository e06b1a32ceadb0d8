"""Extraction of icon, description and title metadata from HTML pages.

Each page is scanned once in the JVM and reduced to its ``link`` and ``meta`` tags, so the full HTML
is never shuffled or sent to Python. The tags are then parsed in Python to use its entity table.
"""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# HTML token patterns. Every quantifier is possessive or inside a possessive group, which prevents
# backtracking on any input.
_WHITESPACE = r"\t\n\f\r "
_NAME = rf"[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+"
_EQUALS = rf"[{_WHITESPACE}]*+=[{_WHITESPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_WHITESPACE}>]*+)"""
_ATTRIBUTES = rf"(?:[{_WHITESPACE}/]++|{_NAME}(?:{_EQUALS}{_VALUE})?+)*+"
_NAME_END = rf"(?=[{_WHITESPACE}/>])"
_TARGET_TAG = rf"<(?:link|meta){_NAME_END}{_ATTRIBUTES}>"
_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+)"
_TEXT_ELEMENT = (
    rf"<(script|style|title|textarea|xmp|iframe|noembed|noframes){_NAME_END}{_ATTRIBUTES}"
    rf"(?:[^<]+|<(?!/\1{_NAME_END}))*+"
)
_OTHER_MARKUP = rf"<plaintext{_NAME_END}.*+|</?[a-z][^{_WHITESPACE}/>]*+{_ATTRIBUTES}|<[!?/][^>]*+|<"
_UP_TO_TARGET_TAG = (
    rf"(?is)(?:[^<]+|(?!{_TARGET_TAG})(?:{_COMMENT}|{_TEXT_ELEMENT}|{_OTHER_MARKUP}))*+"
    rf"({_TARGET_TAG})?"
)

_ATTRIBUTE = re.compile(rf"({_NAME})(?:{_EQUALS}({_VALUE}))?")
_WORD = re.compile(rf"[^{_WHITESPACE}]+")
_ENTITY = re.compile(
    r"&(?:#0*([0-9]+);?|#[xX]([0-9a-fA-F]+);?|([0-9a-zA-Z]++(?:;|(?!=))))"
)

_TAG_TYPE = pa.struct([("value", pa.string())])
_PAGE_TYPE = pa.struct(
    [("icon", _TAG_TYPE), ("description", _TAG_TYPE), ("title", _TAG_TYPE)]
)
_META_PROPERTY_FIELDS = {"og:description": "description", "og:title": "title"}


def extract_candidate_tags(html_col: str) -> Column:
    """Return the raw ``link`` and ``meta`` tags that may hold page metadata, in document order."""
    tags = F.regexp_extract_all(html_col, F.lit(_UP_TO_TARGET_TAG), 2)
    return F.filter(tags, lambda tag: tag.rlike("shortcut|og:description|og:title|&"))


def _decode_entity(match: re.Match) -> str:
    decimal, hexadecimal, name = match.groups()
    if decimal:
        return (
            html.unescape(f"&#{decimal};")
            if len(decimal) < 8
            else "\N{REPLACEMENT CHARACTER}"
        )
    return html.unescape(match[0]) if hexadecimal else html5.get(name, match[0])


def _parse_attributes(tag: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(tag, len("<meta")):
        unquoted = value[1:-1] if value.startswith(("'", '"')) else value
        attributes.setdefault(name.lower(), _ENTITY.sub(_decode_entity, unquoted))
    return attributes


def _parse_page_metadata(tags: list[str]) -> dict[str, dict]:
    metadata: dict[str, dict] = {}
    for tag in tags:
        attributes = _parse_attributes(tag)
        if tag[:5].lower() == "<meta":
            if field_name := _META_PROPERTY_FIELDS.get(attributes.get("property")):
                metadata.setdefault(field_name, {"value": attributes.get("content")})
        elif _WORD.findall(attributes.get("rel", "")) == ["shortcut", "icon"]:
            metadata.setdefault("icon", {"value": attributes.get("href")})
    return metadata


def _parse_metadata_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_page_metadata(tags or []) for tags in pages.to_pylist()], _PAGE_TYPE
    )


def extract_page_metadata(tags_col: str) -> Column:
    """Return a struct of the first ``icon``, ``description`` and ``title`` among candidate tags.

    A field is null if its tag is missing; its ``value`` is null if the tag lacks the attribute.
    """
    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    return F.arrow_udf(
        _parse_metadata_batch, from_arrow_type(_PAGE_TYPE)
    ).asNondeterministic()(tags_col)
