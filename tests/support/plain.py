"""Naive pure-Python reference implementations of jobs that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from functools import cache
from html.parser import HTMLParser

import numpy as np

from tests.support import png_files
from tests.support.rows import read_rows


def group_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    """Group rows by key, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def pictures(folder: str) -> dict[str, np.ndarray]:
    """Return decoded avatar images keyed by URL, skipping files that cannot be decoded."""
    decoded = {
        f["url"]: png_files.decode(f["content"])
        for f in read_rows(folder, "avatar_files")
    }
    return {url: image for url, image in decoded.items() if image is not None}


def get_image_key(image: np.ndarray) -> tuple:
    """Return an image's shape and pixel bytes as a deduplication key."""
    return image.shape, image.tobytes()


def name_of(customer: dict) -> tuple[str, str]:
    """Return a customer's first and last name."""
    return customer["firstName"], customer["lastName"]


def read_active_customers(folder: str) -> list[dict]:
    """Read customers whose status is neither null nor ``Deleted``, sorted by ascending ID."""
    active = (
        c
        for c in read_rows(folder, "customers")
        if c["status"] not in (None, "Deleted")
    )
    return sorted(active, key=lambda customer: customer["_id"])


def find_merge_candidates(folder: str) -> list[dict]:
    """Return customers eligible for deduplication, each with its decoded ``picture`` or None."""
    eligible = (
        c
        for c in read_active_customers(folder)
        if None not in (*name_of(c), c["avatar"])
    )
    return [c | {"picture": pictures(folder).get(c["avatar"])} for c in eligible]


def find_candidates_with_images(folder: str) -> list[dict]:
    """Return merge candidates that have a decodable avatar."""
    return [c for c in find_merge_candidates(folder) if c["picture"] is not None]


def find_duplicate_groups(folder: str) -> list[list[dict]]:
    """Return groups of customers with the same name and image, canonical record first."""
    groups = group_by(
        find_candidates_with_images(folder),
        lambda c: (name_of(c), get_image_key(c["picture"])),
    )
    return [group for group in groups.values() if len(group) > 1]


class _TagParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found = {}

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "link" and attributes.get("rel", "").split() == ["shortcut", "icon"]:
            self.found.setdefault("icon_href", attributes.get("href"))
        if tag == "meta" and attributes.get("property") in (
            "og:description",
            "og:title",
        ):
            self.found.setdefault(
                attributes["property"].replace(":", "_"), attributes.get("content")
            )


def parse_page_tags(html: str | None) -> dict[str, str | None]:
    """Extract favicon and Open Graph tag values using the standard library's HTML parser."""
    parser = _TagParser()
    parser.feed(html or "")
    return parser.found


def read_distinct_fetches(folder: str, successful: bool = False) -> list[dict]:
    """Read page fetches deduplicated by ``fetch_id``, oldest first."""
    fetches = {
        page["fetch_id"]: page for page in read_rows(folder, "site_pages")
    }.values()
    if successful:
        fetches = [
            p
            for p in fetches
            if p["html"] is not None and p["http_status"] in range(200, 300)
        ]
    return sorted(fetches, key=lambda page: (page["fetched_at"], page["fetch_id"]))


def _attempt_enrichment(raw_website: str, page: dict | None) -> dict:
    if page is None or page["html"] is None:
        return {"reason": "fetch_failed" if page else "not_fetched"}
    tags = parse_page_tags(page["html"])
    if tags.get("icon_href", "") is None:
        return {"reason": "icon_without_href"}
    if "og_description" not in tags:
        return {"reason": "no_description_tag"}
    if tags["og_description"] is None:
        return {"reason": "description_without_content"}
    description = tags["og_description"] or tags.get("og_title", "")
    if description is None:
        return {"reason": "title_without_content"}
    avatar = raw_website + tags["icon_href"] if "icon_href" in tags else None
    return {"avatar": avatar, "description": description}


def read_candidate_websites(folder: str) -> dict[str, str]:
    """Return the non-empty websites of companies without an avatar, keyed by company ID."""
    companies = (
        c for c in read_rows(folder, "companies") if c["avatar"] is None and c["links"]
    )
    return {
        c["_id"]: c["links"]["website"] for c in companies if c["links"].get("website")
    }


def compute_enrichment_attempts(folder: str) -> list[dict]:
    """Return each candidate company's avatar and description, or the reason it was skipped."""
    latest_by_url = {page["url"]: page for page in read_distinct_fetches(folder)}
    attempts = []
    for _id, raw_website in read_candidate_websites(folder).items():
        website = raw_website if "http" in raw_website else f"http://{raw_website}"
        attempts.append(
            {"_id": _id, "website": website}
            | _attempt_enrichment(raw_website, latest_by_url.get(website))
        )
    return attempts


def compute_successful_enrichments(folder: str) -> list[dict]:
    """Return the enrichment attempts that succeeded."""
    return [
        attempt
        for attempt in compute_enrichment_attempts(folder)
        if "reason" not in attempt
    ]


def build_adjacency_sets(edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Build adjacency sets for an undirected graph, ignoring self-loops."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    return dict(neighbours)


def build_link_graph(folder: str) -> dict[tuple, set]:
    """Map each linked (type, id) node to its neighbours."""
    edges = (
        ((link["mainType"], link["mainTypeId"]), (link["relType"], link["relTypeId"]))
        for link in read_rows(folder, "conformities")
    )
    return build_adjacency_sets((main, rel) for main, rel in edges if all(main + rel))


def find_connected_components(graph: dict[Hashable, set]) -> list[set]:
    """Find connected components using breadth-first search."""
    components, unvisited = [], set(graph)
    while unvisited:
        frontier, component = {unvisited.pop()}, set()
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in graph[node]
            } - component
        unvisited -= component
        components.append(component)
    return components
