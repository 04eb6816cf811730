"""Tests comparing graph traversals with brute force on long chains, stars, cycles and random edges."""

import random
from collections import defaultdict

import pytest

from orderbook.operators.graph import find_ancestors, connected_components, find_roots
from tests.compare import rows


def build_parent_map(chain_length: int) -> dict[int, int]:
    rng = random.Random(0)
    return {
        **{n: n + 1 for n in range(chain_length)},
        **dict.fromkeys(range(10_001, 10_600), 10_000),
        **{20_000 + n: 20_000 + (n + 1) % 8 for n in range(8)},
        **{21_000 + n: 21_000 + (n + 1) % 5 for n in range(5)},
        **{22_001: 22_000, 22_000: 21_000, -5: -5, -6: -5},
        **{n: rng.randrange(30_000, 30_400) for n in range(30_000, 30_300)},
    }


def get_ancestor_path(node: int, parents: dict[int, int]) -> list[int]:
    """Return the node and its ancestors in order, stopping at a root or before revisiting a node."""
    visited = {node: None}
    while node in parents and parents[node] not in visited:
        node = parents[node]
        visited[node] = None
    return list(visited)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_match_brute_force(spark):
    edges = [
        *build_parent_map(700).items(),
        (10_001, 10_000),
        (10_000, 10_001),
        (40_000, None),
        (40_001, 40_001),
    ]
    component_by_node = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(component_by_node.values()))
    )


@pytest.mark.usefixtures("as_if_large")
def test_roots_match_brute_force(spark):
    parents = build_parent_map(1024)
    paths = {node: get_ancestor_path(node, parents) for node in sorted(parents)}
    expected = [
        (n, None, None) if path[-1] in parents else (n, path[-1], len(path) - 1)
        for n, path in paths.items()
    ]
    roots_df = find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert rows(roots_df, "node", "root", "depth") == expected


def test_ancestors_match_brute_force(spark):
    parents = build_parent_map(33)
    nodes_df = spark.createDataFrame(
        [*parents.items(), (33, None)], "node long, parent long"
    )
    assert rows(find_ancestors(nodes_df)) == sorted(
        (node, ancestor)
        for node in [*parents, 33]
        for ancestor in get_ancestor_path(node, parents)
    )
