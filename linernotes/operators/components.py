"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each task first merges the nodes connected within its partition. That is never worse than merging
neighbours, so the graph shrinks by a constant factor per level regardless of its diameter.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.skew import skew_join
from linernotes.sources.scratch import materialise, materialise_with_metric

# Pickle by value so executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
_BATCHES_PER_SLICE = 100


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest index in its component."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root


def _find_local_leaders(
    batches: Iterator[pd.DataFrame], level: int
) -> Iterator[pd.DataFrame]:
    """Within each edge slice, map every node to the connected node with lowest random priority."""
    while edge_slice := list(islice(batches, _BATCHES_PER_SLICE)):
        edges = pd.concat(edge_slice)
        codes, nodes = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
        priority = pd.util.hash_array(
            pd.util.hash_array(nodes) + np.uint64(level)
        ).view(np.int64)
        by_priority = np.argsort(priority)
        ranks = np.argsort(by_priority)[codes]
        leader = by_priority[
            min_component_labels(len(nodes), ranks[: len(edges)], ranks[len(edges) :])
        ]
        yield pd.DataFrame(
            {
                "node": nodes[by_priority],
                "leader": nodes[leader],
                "priority": priority[leader],
            }
        )


def map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each value in ``column`` with its leader from ``(node, leader)``, if it has one."""
    joined = skew_join(df, leaders.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group)`` for the non-null nodes of undirected ``(src, dst)`` edges.

    ``group`` is an arbitrary node of the component; use ``label_components`` for a stable label.
    """
    dtype = edges.schema["src"].dataType.simpleString()
    levels = []
    for level in count():
        local_leaders = edges.mapInPandas(
            partial(_find_local_leaders, level=level),
            f"node {dtype}, leader {dtype}, priority long",
        )
        assignments = local_leaders.groupBy("node").agg(
            F.min(F.struct("priority", "leader"))["leader"].alias("leader"),
            (F.min("leader") != F.max("leader")).alias("torn"),
        )
        assignments, num_conflicts = materialise_with_metric(
            assignments, F.count_if("torn")
        )
        levels.append(assignments.drop("torn"))
        if not num_conflicts:
            break
        contracted = map_to_leaders(
            map_to_leaders(edges, "src", levels[-1]), "dst", levels[-1]
        )
        cross_edges = contracted.where(F.col("src") != F.col("dst"))
        edges = materialise(
            cross_edges.select(
                F.least("src", "dst").alias("src"),
                F.greatest("src", "dst").alias("dst"),
            ).distinct()
        )
    # Resolve leaders starting from the smallest level, so the largest is joined only once.
    leaders = levels.pop()
    while levels:
        leaders = map_to_leaders(levels.pop(), "leader", leaders)
    return leaders.toDF("node", "group")


def label_components(components: DataFrame) -> DataFrame:
    """Map ``(node, group)`` to ``(node, smallest, size)``: the group's minimum node and size."""
    group_stats = components.groupBy("group").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return skew_join(components, group_stats, "group", "left").select(
        "node", "smallest", "size"
    )
