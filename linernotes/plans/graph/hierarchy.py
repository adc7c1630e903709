"""Queries over the occupation and genre hierarchy, which allows cycles and multiple parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.functions.arrays import sorted_set
from linernotes.operators import triples as graph
from linernotes.operators.components import label_components
from linernotes.operators.reachability import (
    find_cyclic_components,
    shortest_path_lengths,
)
from linernotes.operators.skew import skew_join
from linernotes.sources.scratch import materialise


def _get_subclass_edges(triples: DataFrame) -> DataFrame:
    return graph.triple_pattern(triples, V.SUBCLASS_OF).toDF("src", "dst")


def count_class_members(
    triples: DataFrame, predicate: str = V.SUBCLASS_OF, root: str = V.ARTIST
) -> DataFrame:
    """Return each class under ``root``, its depth and the number of people with that occupation."""
    occupations = graph.triple_pattern(triples, V.OCCUPATION).toDF("s", "node")
    counts = occupations.groupBy("node").agg(F.count_distinct("s").alias("holders"))
    return (
        graph.subclass_closure(triples, predicate, root)
        .join(counts, "node", "left")
        .fillna(0)
    )


def find_class_cycles(triples: DataFrame) -> DataFrame:
    """Find classes in subclass cycles, label them by component and flag the artist classes."""
    cycles = label_components(find_cyclic_components(_get_subclass_edges(triples)))
    return cycles.join(graph.subclass_closure(triples), "node", "left").select(
        "node",
        F.col("smallest").alias("cycle_id"),
        F.col("size").alias("cycle_size"),
        F.col("depth").isNotNull().alias("artistic"),
    )


def roll_up_genres(triples: DataFrame) -> DataFrame:
    """Count the distinct artists in each genre, both directly and including all subgenres."""
    genres = graph.exists_semi_join(
        graph.triple_pattern(triples, V.GENRE), triples, V.ARTIST_ID
    )
    # Pre-aggregate artists by genre set, and traverse the hierarchy once per genre in use.
    genre_sets = (
        genres.groupBy("s")
        .agg(sorted_set("o").alias("genres"))
        .groupBy("genres")
        .count()
    )
    set_hash = F.unhex(F.md5(F.to_json("genres"))).alias("mix")
    direct_genres = materialise(
        genre_sets.select(set_hash, "count", F.explode("genres").alias("origin"))
    )
    start_nodes = direct_genres.select(
        "origin", F.col("origin").alias("node")
    ).distinct()
    ancestors = shortest_path_lengths(
        _get_subclass_edges(triples), start_nodes
    ).withColumnRenamed("node", "genre")
    counts = (
        skew_join(direct_genres, ancestors, "origin", "left")
        .groupBy("genre", "mix", "count")
        .agg(F.min("hops").alias("hops"))
        .groupBy("genre")
        .agg(
            F.sum(F.when(F.col("hops") == 0, F.col("count")).otherwise(0)).alias(
                "direct_artists"
            ),
            F.sum("count").alias("total_artists"),
        )
    )
    labelled = counts.join(
        graph.first_labels(triples, ancestors, "genre"), "genre", "left"
    )
    return labelled.select("genre", "label", "direct_artists", "total_artists")
