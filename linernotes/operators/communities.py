"""Community detection by parallel greedy agglomeration (after Fagginger Auer and Bisseling, 2012).

At each level, small clusters merge into the larger neighbour with the highest modularity gain, and
the graph is contracted. Clusters merge only along edges, so every community is connected. Merges
depend only on counts and node ids, so the result is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.components import map_to_leaders
from linernotes.operators.skew import skew_join
from linernotes.sources.scratch import materialise, materialise_with_metric


def _merge_priority(endpoint: str) -> Column:
    return F.struct(
        F.col(f"{endpoint}_volume").alias("volume"),
        F.xxhash64(endpoint).alias("lot"),
        F.col(endpoint).alias("cluster"),
    )


def _propose_merges(graph: DataFrame, total_volume: int) -> tuple[DataFrame, float]:
    """Return each cluster's merge target (``leader``), if any, and the graph's modularity."""
    weight = F.col("weight")
    volumes = graph.groupBy("src").agg(F.sum(weight).cast("double"))
    for endpoint in ("src", "dst"):
        graph = skew_join(
            graph, volumes.toDF(endpoint, f"{endpoint}_volume"), endpoint, "left"
        )
    gain = weight.cast("double") * total_volume - F.col("src_volume") * F.col(
        "dst_volume"
    )
    is_candidate = (gain > 0) & (_merge_priority("src") < _merge_priority("dst"))
    clusters = graph.groupBy(F.col("src").alias("node"), "src_volume").agg(
        F.max_by(
            "dst", F.when(is_candidate, F.struct(gain, _merge_priority("dst")))
        ).alias("leader"),
        F.sum(F.when(F.col("src") == F.col("dst"), weight).otherwise(0)).alias(
            "inside"
        ),
    )
    modularity = F.sum(
        F.col("inside") / total_volume - (F.col("src_volume") / total_volume) ** 2
    )
    return materialise_with_metric(clusters, modularity)


def _accept_merges(proposals: DataFrame) -> DataFrame:
    """Return accepted ``(node, leader)`` merges, excluding nodes that are themselves targets."""
    candidates = proposals.filter(F.col("leader").isNotNull()).select("node", "leader")
    return candidates.join(
        candidates.select(F.col("leader").alias("node")).distinct(), "node", "left_anti"
    )


def modularity_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute ``(node, group)`` from distinct, unweighted ``(src, dst)`` edges in both directions.

    Merging stops once a level improves modularity by no more than ``tolerance``. A level that
    would reduce modularity is not applied.
    """
    total_volume = edges.count()
    if not total_volume:
        return edges.select("src", "dst").toDF("node", "group")
    graph = edges.select("src", "dst", F.lit(1).cast("long").alias("weight"))
    proposals, modularity = _propose_merges(graph, total_volume)
    membership = proposals.select("node", F.col("node").alias("group"))
    while True:
        merges = _accept_merges(proposals)
        contracted = map_to_leaders(map_to_leaders(graph, "src", merges), "dst", merges)
        graph = materialise(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        proposals, new_modularity = _propose_merges(graph, total_volume)
        if new_modularity > modularity:
            membership = map_to_leaders(membership, "group", merges)
        if new_modularity <= modularity + tolerance:
            return membership
        modularity = new_modularity
