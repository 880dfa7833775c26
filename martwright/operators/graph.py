"""Connected components and shortest distances for graphs with long chains or high-degree nodes.

Both algorithms run to convergence and materialize their state after every iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join, union_all
from martwright.sources.scratch import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds at most this many edges in memory, plus one Arrow batch.
EDGES_PER_SLICE = 500_000

_STAR_EDGES_SCHEMA = "node bigint, parent bigint"


def build_edges_by_shared_key(
    df: DataFrame, node: str, key: Sequence[str]
) -> DataFrame:
    """Build edges (`node`, `parent`) from each node to the lowest node that shares its key.

    This avoids generating all pairs. Keys containing a null produce no edges.
    """
    node_keys_df = df.dropna(subset=list(key)).select(F.col(node).alias("node"), *key)
    bounds_df = node_keys_df.groupBy(*key).agg(
        F.min("node").alias("parent"), F.max("node").alias("_highest")
    )
    shared_keys_df = bounds_df.filter("parent < _highest").drop("_highest")
    joined_df = lookup_join(
        node_keys_df, shared_keys_df, key, "inner", spread_by="node"
    )
    return joined_df.filter("node != parent").select("node", "parent")


def with_component_ids(
    rows: DataFrame, node: str, edges: DataFrame, name: str
) -> DataFrame:
    """Add a column `name` with the lowest node ID in each row's connected component.

    `edges` has two bigint columns. This is the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with a union-find over
    each slice replacing the small-star step.
    """
    stars_df = edges.toDF("node", "parent").mapInArrow(
        _contract_edges, _STAR_EDGES_SCHEMA
    )
    while True:
        # Each node has only one edge per slice at this point, so this shuffle has no hot key.
        sorted_df = stars_df.repartition("node").sortWithinPartitions("node")
        stars_df = materialize(
            sorted_df.mapInArrow(_contract_edges, _STAR_EDGES_SCHEMA)
        )
        if _has_converged(stars_df):
            break
        stars_df = _skip_to_grandparents(stars_df)
    labelled_df = rows.join(stars_df.toDF(node, name), node, "left")
    return labelled_df.select(*rows.columns, F.coalesce(name, node).alias(name))


def shortest_distances(edges: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable `node` with its `distance` in hops from the nearest source node.

    `edges` has the undirected endpoints `a` and `b`, and `sources_df` has `node`; all are bigint.
    This is a breadth-first search in which each step joins only the frontier to the edges. A
    neighbour of the frontier is either unvisited or in one of the last two levels, so earlier
    levels do not need to be checked.
    """
    adjacency_df = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
    levels = [materialize(sources_df.select("node").distinct())]
    while not levels[-1].isEmpty():
        outgoing_df = lookup_join(
            adjacency_df, levels[-1], ["node"], "left_semi", spread_by="neighbour"
        )
        visited_df = union_all(levels[-2:]).withColumn("is_known", F.lit(True))
        flagged_df = union_all(
            [outgoing_df.selectExpr("neighbour AS node"), visited_df]
        )
        visit_counts_df = flagged_df.groupBy("node").agg(
            F.count("is_known").alias("times_known")
        )
        levels.append(
            materialize(visit_counts_df.filter("times_known = 0").select("node"))
        )
    return union_all(
        level.withColumn("distance", F.lit(distance).cast("bigint"))
        for distance, level in enumerate(levels)
    )


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    degrees_df = endpoints_df.groupBy("member").agg(
        F.bool_or("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_child AND edges > 1").isEmpty()


def _skip_to_grandparents(stars_df: DataFrame) -> DataFrame:
    grandparents_df = stars_df.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("_above")
    )
    joined_df = lookup_join(stars_df, grandparents_df, ["parent"], spread_by="node")
    return joined_df.select("node", F.coalesce("_above", "parent").alias("parent"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs, one slice at a time.

    The contracted edge of each slice's last node is carried over to the next slice, so a node's
    consecutive edges are merged even if they span several slices.
    """
    buffer, edge_count = [], 0
    for batch in filter(len, batches):
        if edge_count >= EDGES_PER_SLICE:
            star_edges = _stars(np.concatenate(buffer))
            carry_mask = star_edges[:, 0] == buffer[-1][-1, 0]
            yield _edge_batch(star_edges[~carry_mask])
            buffer, edge_count = [star_edges[carry_mask]], 0
        buffer.append(np.column_stack([batch["node"], batch["parent"]]))
        edge_count += len(batch)
    if buffer:
        yield _edge_batch(_stars(np.concatenate(buffer)))


def _stars(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to the lowest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]


def _edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[:, 0], "parent": edges[:, 1]})
