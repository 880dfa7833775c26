"""Test connected components and shortest distances against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from martwright.operators import graph
from martwright.operators.graph import (
    build_edges_by_shared_key,
    shortest_distances,
    with_component_ids,
)
from tests.support import rows


def find_reference_components(nodes, edges):
    """Map each node to the smallest node ID in its component and its distance from that node."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    visited = {}
    for start in sorted(nodes):
        queue = [(start, 0)]
        for node, distance in queue:
            if node not in visited:
                visited[node] = (start, distance)
                queue += [(neighbour, distance + 1) for neighbour in neighbours[node]]
    return visited


def make_mixed_graph(chain_length):
    """Build a chain, a star, a multigraph with cycles, and isolated nodes, all with random IDs."""
    rng = random.Random(5)
    nodes = rng.sample(range(2**40), chain_length + 400)
    chain, (hub, *spokes), multigraph_nodes = nodes[400:], nodes[:300], nodes[300:380]
    edges = [*pairwise(chain), *((hub, spoke) for spoke in spokes)]
    edges += [
        (rng.choice(multigraph_nodes), rng.choice(multigraph_nodes)) for _ in range(150)
    ]
    return nodes, edges


def test_components_match_reference_across_many_slices(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", 50)
    nodes, edges = make_mixed_graph(chain_length=2000)
    components_df = with_component_ids(
        spark.createDataFrame(zip(nodes), "node long"),
        "node",
        spark.createDataFrame(edges, "a long, b long").repartition(7),
        "group_id",
    )
    assert dict(rows(components_df)) == {
        node: root
        for node, (root, _) in find_reference_components(nodes, edges).items()
    }


def test_slice_size_is_bounded_for_high_degree_node(monkeypatch):
    original_stars, sizes = graph._stars, []
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", 20)
    monkeypatch.setattr(
        graph, "_stars", lambda edges: sizes.append(len(edges)) or original_stars(edges)
    )
    edges = pa.table({"node": [1000] * 200, "parent": range(200)})
    contracted = pa.Table.from_batches(
        graph._contract_edges(edges.to_batches(10))
    ).to_pydict()
    components = find_reference_components(
        range(200), zip(contracted["node"], contracted["parent"])
    )
    assert (
        max(sizes) <= 21
        and {root for root, _ in components.values()} == {0}
        and 1000 in components
    )


@pytest.mark.parametrize(("chain_length", "size_limit"), [(40, "10m"), (8, "-1")])
def test_shortest_distances_with_and_without_broadcast(
    spark, configure, chain_length, size_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": size_limit})
    nodes, edges = make_mixed_graph(chain_length)
    expected = find_reference_components(nodes, edges)
    sources = [(node,) for node, (root, _) in expected.items() if node == root]
    distances_df = shortest_distances(
        spark.createDataFrame(edges, "a long, b long"),
        spark.createDataFrame(sources, "node long"),
    )
    assert rows(distances_df) == sorted(
        (node, distance) for node, (_, distance) in expected.items()
    )


def test_shared_key_links_each_node_to_smallest_id(spark):
    phones_df = spark.range(1000).selectExpr(
        "id", "if(id < 900, 'desk', NULL) AS phone"
    )
    assert rows(build_edges_by_shared_key(phones_df, "id", ["phone"])) == [
        (n, 0) for n in range(1, 900)
    ]
