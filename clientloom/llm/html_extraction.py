"""Extract the main text of web pages using content paths learned per host.

Scoring a page in isolation is unreliable, for example when comments outweigh a short article.
Since pages on a host share a template, each page votes for the DOM path of its top-scoring
container, and text is then extracted from the host's top-ranked paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientloom.llm.html_blocks import Page
from clientloom.operators.sizes import ensure_parallelism
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.scratch import stage

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)"


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))
    return ensure_parallelism(
        pages.select("page_id", "url", "html", host.alias("host")), "page_id"
    )


def _best_path(html: Column) -> Column:
    @F.arrow_udf("string")
    def best_path(pages: pa.Array) -> pa.Array:
        best_containers = (Page(page.as_py() or "").best_container() for page in pages)
        return pa.array(
            [container and container.path for container in best_containers], pa.string()
        )

    return best_path(html)


def learn_host_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_vote_ratio: float = 0.2,
    max_paths: int = 3,
) -> DataFrame:
    """Return each ``host`` with its content ``paths``, ordered by descending votes, then by path.

    A host may have several templates, so up to ``max_paths`` paths are kept. Each needs at least
    ``min_votes`` votes and at least ``min_vote_ratio`` times the votes of the host's top path.
    """
    pages_with_host = _with_host(pages).filter("host IS NOT NULL")
    path_counts = pages_with_host.groupBy(
        "host", _best_path(F.col("html")).alias("path")
    ).count()
    # Null out votes from pages without text. Filtering on the path would parse every page twice.
    votes = F.when(F.col("path").isNotNull(), F.col("count")).alias("votes")
    rank_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return (
        path_counts.select("host", "path", votes)
        .filter(F.col("votes") >= min_votes)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_paths)
        .withColumn("leading", F.first("votes").over(rank_window))
        .filter(F.col("votes") >= min_vote_ratio * F.col("leading"))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias(
                "paths"
            )
        )
    )


def _extract_page_text(
    html: str, host_paths: list[str]
) -> tuple[str, str | None, bool]:
    """Extract text at the first matching host path, falling back to the page's own best path.

    If the best container is also at a host path and is nested in the first match, its path takes
    precedence, since the page uses a more specific template.
    """
    page = Page(html)
    if not (best := page.best_container()):
        return "", None, False
    containers = next(filter(None, map(page.containers_at, [*host_paths, best.path])))
    if best.path in host_paths and any(map(best.lies_in, containers)):
        containers = page.containers_at(best.path)
    path = containers[0].path
    return page.text(containers), path, path in host_paths


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pages = zip(batch["html"], batch["paths"])
        texts, paths, by_host = zip(
            *(_extract_page_text(h.as_py() or "", p.as_py() or []) for h, p in pages)
        )
        extracted_columns = {
            "text": texts,
            "path": pa.array(paths, pa.string()),
            "by_host": by_host,
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | extracted_columns
        )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract article text, without boilerplate, from rows of ``page_id``, ``url`` and ``html``.

    ``host_paths`` is the output of :func:`learn_host_paths`, computed from ``pages`` by default.
    Returns ``page_id``, ``url``, ``text``, the extraction ``path``, and ``by_host`` (whether it is
    a host path). The text has one line per block, with entities decoded and whitespace collapsed.

    - Pages with no matching host path, or no host in the URL, use their own best container.
    - Null or empty HTML and boilerplate-only pages produce empty text.
    - Malformed markup and pages of any length or nesting depth are parsed in full.
    - Every input row votes and produces an output row, including duplicates and rows with no id.
    """
    host_paths = stage(learn_host_paths(pages)) if host_paths is None else host_paths
    pages_with_paths = skew_aware_join(
        _with_host(pages), host_paths, ["host"], "page_id", "left"
    )
    page_id_type = pages.schema["page_id"].dataType.simpleString()
    output_schema = (
        f"page_id {page_id_type}, url string, text string, path string, by_host boolean"
    )
    return pages_with_paths.mapInArrow(_extract_batches, output_schema)
