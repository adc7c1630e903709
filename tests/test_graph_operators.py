"""Tests for graph operators against pure-Python reference implementations."""

from collections import Counter
from itertools import combinations, pairwise, permutations, product
from random import Random

import pytest

from linernotes.operators.communities import modularity_communities
from linernotes.operators.components import connected_components, label_components
from linernotes.operators.reachability import (
    find_cyclic_components,
    shortest_path_lengths,
)
from linernotes.plans.network import queries, sql
from tests.compare import assert_rows_equal, fetch_rows, collect_sorted_rows

EDGE_SCHEMA = "src string, dst string"


def compute_shortest_distances(edges, source):
    distances = {source: 0}
    while frontier := {
        b: distances[a] + 1 for a, b in edges if a in distances and b not in distances
    }:
        distances |= frontier
    return distances


def to_undirected(edges):
    return sorted({*edges, *[(b, a) for a, b in edges]})


def make_random_edges(num_nodes, num_edges):
    rng = Random(num_nodes)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def make_path_graph(prefix, num_nodes):
    return list(pairwise(f"{prefix}{i}" for i in range(num_nodes)))


def make_layered_graph(width, depth):
    layers = [
        ["n0"],
        *[[f"{level}.{i}" for i in range(width)] for level in range(depth)],
    ]
    return [edge for upper, lower in pairwise(layers) for edge in product(upper, lower)]


@pytest.mark.parametrize(
    "edges",
    [
        [],
        make_path_graph("n", 600)
        + [("n20", "n3"), ("n4", "n4"), ("n100", "n170"), ("n90", "n400")],
        make_random_edges(40, 70),
        make_layered_graph(8, 26),
    ],
    ids=["no edges", "deep", "random", "trillions of paths"],
)
def test_shortest_path_lengths_from_multiple_sources(spark, edges):
    sources = spark.createDataFrame(
        [("n0", "n0"), ("n5", "n5")], "origin string, node string"
    )
    expected = [
        (s, node, hops)
        for s in ("n0", "n5")
        for node, hops in compute_shortest_distances(edges, s).items()
    ]
    assert_rows_equal(
        shortest_path_lengths(spark.createDataFrame(edges, EDGE_SCHEMA), sources),
        expected,
    )


def test_shortest_paths_and_cycles_span_edge_blocks(spark):
    edges = [*make_random_edges(12, 24), *[("n0", f"leaf{n}") for n in range(30)]]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    sources = spark.createDataFrame([("n0",)], ["node"])
    assert_rows_equal(
        shortest_path_lengths(edges_df, sources, block_edges=10),
        compute_shortest_distances(edges, "n0").items(),
    )
    multi_block, single_block = (
        label_components(find_cyclic_components(edges_df, size)) for size in (12, 1000)
    )
    assert_rows_equal(multi_block, single_block)
    assert not single_block.isEmpty()


def test_cyclic_components_exclude_nodes_outside_cycles(spark):
    ring = make_path_graph("r", 40) + [("r39", "r0")]
    bridge = [
        ("r3", "b0"),
        *make_path_graph("b", 4),
        ("b3", "self"),
        ("self", "self"),
        ("self", "n1"),
    ]
    edges = ring + bridge + make_random_edges(30, 40)
    reachable = {a: set() for edge in edges for a in edge}
    for a, b in edges:
        reachable[a] |= set(compute_shortest_distances(edges, b))
    components = {a: [b for b in reachable[a] if a in reachable[b]] for a in reachable}
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if members
    ]
    assert_rows_equal(
        label_components(
            find_cyclic_components(spark.createDataFrame(edges, EDGE_SCHEMA))
        ),
        expected,
    )


def test_connected_components_merge_across_partitions(spark):
    star = [("hub", f"leaf{i}") for i in range(50)]
    edges = make_path_graph("c", 80) + star + make_random_edges(90, 50) + [("", "😀")]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA).repartition(12)
    undirected = to_undirected(edges)
    components = {
        node: compute_shortest_distances(undirected, node) for node, _ in undirected
    }
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    assert_rows_equal(label_components(connected_components(edges_df)), expected)


def test_disjoint_cliques_form_separate_communities(spark):
    cliques = [[f"{prefix}{i}" for i in range(4)] for prefix in "abcde"]
    edges = [edge for clique in cliques for edge in permutations(clique, 2)]
    actual = label_components(
        modularity_communities(spark.createDataFrame(edges, EDGE_SCHEMA), tolerance=0)
    )
    assert_rows_equal(
        actual, [(node, clique[0], 4) for clique in cliques for node in clique]
    )


def test_communities_are_independent_of_edge_order_and_partitioning(spark):
    edges = to_undirected(
        [(a, b) for a, b in make_random_edges(40, 50) if a != b]
        + list(combinations("wxyz", 2))
    )
    results = [
        modularity_communities(
            spark.createDataFrame(rows, EDGE_SCHEMA).repartition(num_partitions)
        )
        for rows, num_partitions in ((edges, 1), (edges[::-1], 5))
    ]
    assert_rows_equal(*results)


def test_artist_communities_are_connected_with_high_modularity(spark, sample_dir):
    membership = {
        id: community
        for id, community, _ in collect_sorted_rows(
            queries.artist_communities(spark, sample_dir)
        )
    }
    edges = to_undirected(
        [row[:2] for row in fetch_rows(sample_dir, sql.ARTIST_COLLABORATIONS)]
    )
    internal_edges = [(a, b) for a, b in edges if membership[a] == membership[b]]
    volumes = Counter(membership[a] for a, _ in edges)

    assert set(membership) == {a for a, _ in edges}
    assert (
        len(internal_edges) / len(edges)
        - sum((v / len(edges)) ** 2 for v in volumes.values())
        > 0.8
    )
    for community in volumes:
        assert set(compute_shortest_distances(internal_edges, community)) == {
            id for id in membership if membership[id] == community
        }
