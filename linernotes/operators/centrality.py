"""PageRank on an undirected, weighted graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.skew import skew_join
from linernotes.sources.scratch import materialise, materialise_with_count

# Number of iterations planned as one job. They share a single shuffle or broadcast of the edges.
_ITERATIONS_PER_PASS = 10


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``(node, strength, score)`` from ``(src, dst, weight)`` edges in both directions.

    Scores are initialised uniformly and always sum to 1. ``strength`` is a node's weighted degree.
    """
    strengths, n_nodes = materialise_with_count(
        edges.groupBy("src").agg(F.sum("weight").alias("strength"))
    )
    transitions = materialise(
        skew_join(edges, strengths, "src").select(
            "src", "dst", (F.col("weight") / F.col("strength")).alias("share")
        )
    )
    uniform_score = 1.0 / max(n_nodes, 1)
    scores = strengths.select("src", F.lit(uniform_score).alias("score"))
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PASS == 0:
            scores = materialise(scores)
        contributions = skew_join(transitions, scores, "src").groupBy(
            F.col("dst").alias("src")
        )
        scores = contributions.agg(next_score.alias("score"))
    return strengths.join(scores, "src").withColumnRenamed("src", "node")
