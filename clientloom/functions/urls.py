"""Column expressions for normalizing URLs, extracting hosts and resolving relative links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WEB_SCHEME = "(?i)^https?://"
_DOTTED_HOST = r"^(?:https?://)?+(?:www\.)?+([^/:?#.]*+\.[^/:?#]*)"
# The five RFC 3986 URL components. Each includes its delimiter, so an empty string means absent.
_PARTS = ("scheme", "authority", "path", "query", "fragment")
_PARTS_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def to_fetch_url(website: Column) -> Column:
    """Return the URL to fetch, prepending ``http://`` unless ``website`` contains ``http``."""
    return F.when(website.contains("http"), website).otherwise(
        F.concat(F.lit("http://"), website)
    )


def normalize_url(website: Column) -> Column:
    """Trim a URL and ensure it starts with a lowercase ``http://`` or ``https://``."""
    trimmed = F.trim(website)
    scheme = F.when(trimmed.rlike("(?i)^https://"), "https://").otherwise("http://")
    return F.concat(scheme, F.regexp_replace(trimmed, _WEB_SCHEME, ""))


def extract_host(website: Column) -> Column:
    """Return the lowercase host without a leading ``www.``, or null if it contains no dot."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(website)), _DOTTED_HOST, 1), F.lit("")
    )


def _split_url(url_col: str) -> Column:
    parts = enumerate(_PARTS, start=1)
    return F.struct(
        *(F.regexp_extract(url_col, _PARTS_PATTERN, i).alias(p) for i, p in parts)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"(?:^|/)[^/]*+\z", "")
        resolved = F.when(segment == "/.", acc).when(segment == "/..", parent)
        return resolved.otherwise(F.concat(acc, segment))

    unprefixed = F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    terminated = F.regexp_replace(unprefixed, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.regexp_extract_all(terminated, F.lit("/[^/]*|[^/]+"), 0),
        F.lit(""),
        apply_segment,
    )


def with_resolved_link(
    df: DataFrame, base_col: str, link_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with ``link_col`` resolved against the ``base_col`` URL per RFC 3986."""
    base, link = (
        {p: F.col(f"{struct_col}.{p}") for p in _PARTS}
        for struct_col in ("_base", "_link")
    )
    has_own_host = (link["scheme"] != "") | (link["authority"] != "")
    is_same_page = ~has_own_host & (link["path"] == "")
    base_dir = F.coalesce(F.regexp_substr(base["path"], F.lit("(?s)^.*/")), F.lit("/"))
    prefix = F.when(has_own_host | link["path"].startswith("/"), "").otherwise(base_dir)
    path = _remove_dot_segments(F.concat(prefix, link["path"]))
    resolved_url = F.concat(
        F.when(link["scheme"] != "", link["scheme"]).otherwise(base["scheme"]),
        F.when(has_own_host, link["authority"]).otherwise(base["authority"]),
        F.when(is_same_page, base["path"]).otherwise(path),
        F.when(is_same_page & (link["query"] == ""), base["query"]).otherwise(
            link["query"]
        ),
        link["fragment"],
    )
    parsed_df = df.withColumns(
        {"_base": _split_url(base_col), "_link": _split_url(link_col)}
    )
    return parsed_df.withColumn(output_col, resolved_url).drop("_base", "_link")
