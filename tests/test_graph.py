"""Test the graph operators against breadth-first search, with edges in many partitions."""

import random
from collections import defaultdict

import pytest

from tallyshire.operators.graph import connected_components, find_nearest_sources
from tallyshire.sources.keyed_table import KeyedTable
from tests.support.compare import assert_rows, collect_rows
from tests.support.spark import LARGE_DATA_SETTINGS, settings


def random_graph():
    nodes = [f"n{i}" for i in range(80)]
    rng = random.Random(3)
    return nodes, [tuple(rng.choices(nodes, k=2)) for _ in range(70)], nodes[:12]


def corridor():
    nodes = [f"n{i:03}" for i in range(401)]
    return nodes, list(zip(nodes, nodes[1:])), [nodes[-1], nodes[0]]


def star():
    leaves = [f"n{i}" for i in range(200)]
    return ["hub", *leaves], [("hub", leaf) for leaf in leaves], ["n9", "n10"]


def no_edges():
    return ["a", "b"], [], ["b"]


def compute_distances(start, edges):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, hops))
        frontier, hops = {
            b for a, b in edges if a in frontier
        } - distances.keys(), hops + 1
    return distances


@pytest.fixture(params=[random_graph, corridor, star, no_edges])
def graph(request, spark, monkeypatch):
    monkeypatch.setattr("tallyshire.operators.graph.EDGES_PER_BLOCK", 70)
    nodes, edges, sources = request.param()
    with settings(spark, LARGE_DATA_SETTINGS):
        yield nodes, edges + [(b, a) for a, b in edges], sources


def make_graph_dfs(spark, nodes, edges):
    return (
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "node string, neighbour string"),
    )


def test_connected_components_match_nodes_reachable_from_label(spark, graph):
    nodes, edges, _ = graph
    labelled = collect_rows(connected_components(*make_graph_dfs(spark, nodes, edges)))
    members = defaultdict(set)
    for node, component in labelled:
        members[component].add(node)
    assert [node for node, _ in labelled] == sorted(nodes)
    assert members == {
        component: set(compute_distances(component, edges)) for component in members
    }


def test_nearest_source_breaks_ties_by_smallest_id(spark, graph):
    nodes, edges, sources = graph
    distances = {source: compute_distances(source, edges) for source in sources}
    candidates = {
        node: [(distances[s][node], s) for s in sources if node in distances[s]]
        for node in nodes
    }
    expected = [
        (node, *min(reachable)) for node, reachable in candidates.items() if reachable
    ]
    assert_rows(find_nearest_sources(*make_graph_dfs(spark, sources, edges)), expected)


def test_each_iteration_upserts_only_improved_labels(spark, monkeypatch):
    monkeypatch.setattr("tallyshire.operators.graph.EDGES_PER_BLOCK", 150)
    upsert_counts = []
    original_upsert = KeyedTable.upsert

    def spy_upsert(table, df):
        upsert_counts.append(df.count())
        original_upsert(table, df)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    nodes, edges, _ = corridor()
    assert find_nearest_sources(
        *make_graph_dfs(spark, nodes[:1], edges)
    ).count() == len(nodes)
    assert len(upsert_counts) > 3 and sum(upsert_counts) == len(nodes)
