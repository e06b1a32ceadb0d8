"""Test graph jobs against pure-Python references, including worst-case graph topologies."""

from itertools import combinations, pairwise
from operator import itemgetter
from random import Random

import pytest

from clientloom import plans
from tests.support import plain
from tests.support.rows import add_rows, assert_same_rows, read_rows, rows_of


def write_graph(folder, edges) -> str:
    columns = ["mainType", "mainTypeId", "relType", "relTypeId"]
    links = [
        {"_id": str(n)} | dict(zip(columns, a + b)) for n, (a, b) in enumerate(edges)
    ]
    ids = {_id for edge in edges for node_type, _id in edge if node_type == "customer"}
    Random(0).shuffle(links)
    for part in range(4):
        add_rows(folder, conformities=links[part::4])
    return add_rows(folder, customers=[{"_id": _id} for _id in [*ids, "unlinked"]])


def customers(prefix: str, count: int) -> list[tuple[str, str]]:
    return [("customer", f"{prefix}{n:04}") for n in range(count)]


@pytest.fixture(scope="module")
def chains_and_hubs(tmp_path_factory) -> str:
    """Write a long ID-ordered chain with no deal, short ones ending in deals, and a distant hub."""
    edges = list(pairwise(customers("long", 1500)))
    for n in range(8):
        chain = [
            ("deal", f"d{n}"),
            *customers(f"tail{n}-", 12 + n),
            ("deal", f"d{n + 1}"),
        ]
        edges += pairwise(chain[: len(chain) - n % 2])
    edges += [(("customer", "tail1-0004"), spoke) for spoke in customers("spoke", 200)]
    return write_graph(tmp_path_factory.mktemp("graph"), edges)


@pytest.fixture(params=["sample", "odd", "chains_and_hubs"])
def graph_tables(request) -> str:
    if request.param != "sample":
        request.getfixturevalue("cramped")
    return request.getfixturevalue(request.param)


def test_connected_components_are_labeled_by_min_node(spark, graph_tables):
    columns = ["node_type", "node_id", "root_type", "root_id", "component_size"]
    expected = []
    for component in plain.find_connected_components(
        plain.build_link_graph(graph_tables)
    ):
        root = min(component)
        expected += [
            dict(zip(columns, (*node, *root, len(component)))) for node in component
        ]
    assert_same_rows(plans.link_components(spark, graph_tables), expected)


def test_hops_to_deal_finds_nearest_deal_and_breaks_ties_by_min_id(spark, graph_tables):
    graph = plain.build_link_graph(graph_tables)
    nearest = frontier = {node: (0, node[1]) for node in graph if node[0] == "deal"}
    while frontier:
        reached = [
            (n, (hops + 1, deal))
            for f, (hops, deal) in frontier.items()
            for n in graph[f]
        ]
        frontier = {
            node: path
            for node, path in sorted(reached, reverse=True)
            if node not in nearest
        }
        nearest = nearest | frontier
    ids = [customer["_id"] for customer in read_rows(graph_tables, "customers")]
    paths = [(_id, *nearest.get(("customer", _id), (None, None))) for _id in ids]
    expected = [dict(zip(["_id", "hops", "deal_id"], path)) for path in paths]
    assert_same_rows(plans.hops_to_deal(spark, graph_tables), expected)


def assert_page_rank(spark, folder: str, iterations: int) -> None:
    graph = plain.build_link_graph(folder)
    ranks = dict.fromkeys(graph, 1.0)
    for _ in range(iterations):
        ranks = {
            n: 0.15 + 0.85 * sum(ranks[m] / len(graph[m]) for m in graph[n])
            for n in graph
        }
    rows = plans.link_influence(spark, folder, iterations).collect()
    assert sorted(row[:3] for row in rows) == sorted((*n, len(graph[n])) for n in graph)
    assert {row[:2]: row.influence for row in rows} == pytest.approx(ranks, rel=1e-9)


def test_influence_matches_page_rank(spark, tables):
    assert_page_rank(spark, tables, 10)


@pytest.mark.parametrize("iterations", [0, 12])
def test_influence_supports_custom_iteration_counts(spark, odd, iterations):
    assert_page_rank(spark, odd, iterations)


def collect_communities(spark, folder: str) -> list[set]:
    rows = rows_of(plans.link_communities(spark, folder))
    assert sorted((r["node_type"], r["node_id"]) for r in rows) == sorted(
        plain.build_link_graph(folder)
    )
    groups = plain.group_by(
        rows, itemgetter("community_type", "community_id", "community_size")
    )
    members = {
        key: {(r["node_type"], r["node_id"]) for r in group}
        for key, group in groups.items()
    }
    assert all(key == (*min(nodes), len(nodes)) for key, nodes in members.items())
    return list(members.values())


def test_community_detection_splits_giant_component(spark, sample):
    graph = plain.build_link_graph(sample)
    communities = collect_communities(spark, sample)
    total_degree = sum(map(len, graph.values()))
    modularity = sum(
        sum(len(graph[n] & nodes) for n in nodes) / total_degree
        - (sum(len(graph[n]) for n in nodes) / total_degree) ** 2
        for nodes in communities
    )
    assert modularity > 0.9
    assert (
        max(map(len, communities))
        < max(map(len, plain.find_connected_components(graph))) / 2
    )


def test_planted_communities_are_recovered_despite_a_hub(spark, cramped, tmp_path):
    cliques = [customers(f"team{n}-", 7) for n in range(12)]
    hub = ("customer", "hub")
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(left[0], right[1]) for left, right in pairwise(cliques)]
    edges += [(hub, member) for clique in cliques for member in clique[:3]]
    communities = collect_communities(spark, write_graph(tmp_path, edges))
    assert sorted(
        filter(None, (sorted(nodes - {hub}) for nodes in communities))
    ) == sorted(cliques)
