"""Tests for connected components and shortest paths against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from listwright.operators import graphs
from listwright.sources.tables import literal_table
from tests.support import to_multiset, rows

RNG = random.Random(4)
NODES = RNG.sample(range(10_000), 600)
CHAIN = list(zip(NODES, NODES[1:]))
RING = [(-1, 20_000), (20_000, 20_001), (20_001, -1)]
GRAPHS = {
    "empty": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, 4), (4, 5)],
    "long chain": RNG.sample(CHAIN, len(CHAIN)),
    "hub": [(NODES[0], node) for node in NODES[:200]] + CHAIN[199:230] + CHAIN[300:330],
    # Each node's min and max predecessors are unreachable from any root, so shortcuts don't help.
    "decoys": [
        (source, node) for node in range(5, 15) for source in (-1, node - 1, 20_000)
    ]
    + RING,
    "sparse": [(RNG.choice(NODES), RNG.choice(NODES)) for _ in range(750)],
}


def shortest_distances(edges, start):
    adjacency = defaultdict(list)
    distances = {start: 0}
    frontier = [start]
    for source, target in edges:
        adjacency[source].append(target)
    for node in frontier:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


@pytest.mark.parametrize("name", GRAPHS)
def test_finds_connected_components_across_small_chunks(spark, name):
    edges = GRAPHS[name]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {}
    for node, _ in undirected_edges:
        if node not in expected:
            component = shortest_distances(undirected_edges, node)
            expected |= {
                member: (member, min(component), len(component)) for member in component
            }
    actual_df = graphs.connected_components(
        literal_table(spark, "a int, b int", edges), 25
    )
    assert rows(actual_df) == to_multiset(*expected.values())


@pytest.mark.parametrize("name", GRAPHS)
def test_finds_nearest_root_and_breaks_ties_by_lowest_id(spark, name):
    edges, roots = GRAPHS[name], [2, 4, *NODES[::150]]
    paths = defaultdict(list)
    for root in roots:
        for node, hops in shortest_distances(edges, root).items():
            paths[node].append((hops, root))
    actual_df = graphs.find_nearest_roots(
        literal_table(spark, "a int, b int", edges),
        literal_table(spark, "root int", [(root,) for root in [*roots, 2, None]]),
    )
    assert rows(actual_df) == to_multiset(
        *((node, *min(paths[node])) for node in paths.keys() - roots)
    )


@pytest.mark.parametrize(
    "back", [[], [edge[::-1] for edge in CHAIN]], ids=["one-way", "two-way"]
)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, back):
    calls, relax = [], graphs._relaxed
    monkeypatch.setattr(
        graphs, "_relaxed", lambda *args: calls.append(args) or relax(*args)
    )
    roots_df = literal_table(spark, "root int", [(NODES[0],)])
    actual_df = graphs.find_nearest_roots(
        literal_table(spark, "a int, b int", CHAIN + back), roots_df
    )
    assert max(rows(actual_df, "hops")) == 599
    assert len(calls) <= 11
