"""Shortest paths and cycle detection, at any depth, over a directed graph of ``(src, dst)`` edges.

Edges are partitioned once into blocks of bounded size. In each iteration a task expands the
frontier as far as possible within its block (Yan et al., 2014), so depth within a block needs no
extra iterations. The next frontier holds only new or improved nodes with edges in another block.
"""

import sys
from collections import defaultdict
from functools import reduce
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.skew import skew_join
from linernotes.sources.scratch import (
    cached,
    materialise,
    materialise_with_count,
    materialise_with_metric,
)

# Pickle by value so executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EDGES = 500_000

# Independent traversals are distributed across tasks, about this many per replica of a block.
_ORIGINS_PER_TASK = 2_000


def _dijkstra_in_block(
    frontier: pa.Table, edges: pa.Table, edge_weight: int | str
) -> pa.Table:
    """Run Dijkstra's algorithm within one block, starting from each origin's frontier."""
    successors = defaultdict(list)
    heaps = defaultdict(list)
    results = []
    for source, target in zip(edges["node"].to_pylist(), edges["dst"].to_pylist()):
        successors[source].append(target)
    for row in frontier.to_pylist():
        heaps[row["block"], row["lane"], row["origin"]].append(
            (row["value"], row["node"])
        )
    for traversal_key, heap in heaps.items():
        heapify(heap)
        visited = set()
        while heap:
            value, node = heappop(heap)
            if node not in visited:
                visited.add(node)
                results.append((*traversal_key, node, value))
                for target in successors.get(node, ()):
                    heappush(heap, (value + edge_weight, target))
    return pa.table(list(zip(*results)), frontier.schema) if results else frontier


def _propagate_min_values(
    edges: DataFrame,
    num_edges: int,
    seeds: DataFrame,
    edge_weight: int | str,
    num_buckets: int,
    block_edges: int,
) -> DataFrame:
    """Propagate ``(origin, node, value)`` seeds and return the minimum value per origin and node.

    Traversing an edge adds ``edge_weight`` to the value. ``num_edges`` is the size of ``edges``.
    """
    num_blocks = num_edges // block_edges + 1
    by_range = edges.selectExpr("src AS node", "dst").repartitionByRange(
        num_blocks, "node", "dst"
    )
    edge_blocks = materialise(by_range.withColumn("block", F.spark_partition_id()))
    node_blocks = edge_blocks.select("node", "block").distinct()
    bucket = F.pmod(F.hash("origin"), F.lit(num_buckets)).alias("lane")
    replicas = edge_blocks.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    task_keys = ["block", "lane"]

    def expand_frontier(frontier: pa.Table, block: pa.Table) -> pa.Table:
        return _dijkstra_in_block(frontier, block, edge_weight)

    visited, frontier = seeds, skew_join(seeds, node_blocks, "node")
    with cached(
        replicas.toDF("node", "dst", *task_keys).repartition(*task_keys)
    ) as cached_edges:
        while True:
            messages = frontier.select("block", bucket, *seeds.columns)
            cogrouped = messages.groupBy(*task_keys).cogroup(
                cached_edges.groupBy(*task_keys)
            )
            # Nulls sort first, so found_in is set only when a block improves on the visited value.
            minimum = F.min(F.struct("value", "block"))
            best = (
                cogrouped.applyInArrow(expand_frontier, messages.schema)
                .unionByName(visited, allowMissingColumns=True)
                .groupBy("origin", "node")
                .agg(
                    minimum["value"].alias("value"), minimum["block"].alias("found_in")
                )
            )
            best, num_improved = materialise_with_metric(best, F.count("found_in"))
            visited = best.drop("found_in")
            frontier = skew_join(best, node_blocks, "node").filter(
                F.col("block") != F.col("found_in")
            )
            if num_blocks == 1 or not num_improved:
                return visited


def shortest_path_lengths(
    edges: DataFrame, sources: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its minimum ``hops`` (0 for a source).

    If ``sources`` has an ``origin`` column, distances are computed separately for each origin.
    """
    has_origin = "origin" in sources.columns
    num_buckets = sources.count() // _ORIGINS_PER_TASK + 1 if has_origin else 1
    seeds = sources.select("origin" if has_origin else F.lit(0), "node", F.lit(0))
    distances = _propagate_min_values(
        edges,
        edges.count(),
        seeds.toDF("origin", "node", "value"),
        1,
        num_buckets,
        block_edges,
    )
    return distances.select(*sources.columns, F.col("value").alias("hops"))


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with no predecessor or no successor, as they cannot be part of a cycle."""
    for key, other in (("src", "dst"), ("dst", "src")):
        edges = skew_join(
            edges, edges.select(other).toDF(key).distinct(), key, "left_semi"
        )
    return edges.select("src", "dst")


def _propagate_min_labels(
    edges: DataFrame, num_edges: int, block_edges: int
) -> DataFrame:
    """Return each node's minimum upstream and minimum downstream label, including its own."""

    def prefix_edge(prefix: str, source: str, target: str) -> Column:
        cols = {"src": source, "dst": target}
        return F.struct(
            *[F.concat(F.lit(prefix), col).alias(name) for name, col in cols.items()]
        )

    # Traverse the graph and its reverse together by prefixing each node with its direction.
    combined = edges.select(
        F.inline(
            F.array(prefix_edge(">", "src", "dst"), prefix_edge("<", "dst", "src"))
        )
    )
    nodes = combined.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    node_id = F.substr("node", F.lit(2))
    is_forward = F.col("node").startswith(">")
    # A hash prefix randomises the label order, so long chains tend to split in the middle.
    seeds = nodes.select(
        F.lit(0), "node", F.concat_ws(":", F.xxhash64(node_id), node_id)
    )
    labels = _propagate_min_values(
        combined,
        2 * num_edges,
        seeds.toDF("origin", "node", "value"),
        "",
        1,
        block_edges,
    )
    return labels.groupBy(node_id.alias("node")).agg(
        F.max(F.when(is_forward, F.col("value"))).alias("upstream"),
        F.max(F.when(~is_forward, F.col("value"))).alias("downstream"),
    )


def find_cyclic_components(
    edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return ``(node, group)`` for each node on a cycle, grouped by strongly connected component.

    Nodes in a component share their minimum upstream and downstream labels, so edges between nodes
    with different labels are removed. A component is complete when both labels refer to the same
    node; the remaining graph is split again. This is the colouring algorithm of Orzan (2004), run
    in both directions.
    """
    remaining, num_edges = materialise_with_count(
        _trim_acyclic_edges(edges.select("src", "dst").distinct())
    )
    components = [remaining.limit(0).toDF("node", "group")]
    is_complete = F.col("upstream") == F.col("downstream")
    while num_edges:
        labels = _propagate_min_labels(remaining, num_edges, block_edges)
        labelled_edges = skew_join(
            remaining, labels.withColumnRenamed("node", "src"), "src"
        )
        dst_labels = labels.withColumnRenamed("node", "dst")
        matched = materialise(skew_join(labelled_edges, dst_labels, dst_labels.columns))
        components.append(matched.filter(is_complete).select("src", "upstream"))
        remaining, num_edges = materialise_with_count(
            _trim_acyclic_edges(matched.filter(~is_complete))
        )
    return reduce(DataFrame.union, components).distinct()
