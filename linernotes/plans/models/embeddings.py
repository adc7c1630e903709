"""Artist embeddings by iterated random projection (Chen, Sultan, Tian, Chen and Skiena, 2019).

Each artist and graph fact is hashed to a pseudo-random sign vector. An embedding is initialised
from the vectors of the artist and its facts, then repeatedly replaced by the weighted sum of its
neighbours: the artists credited just before or after it, and its collaborators. Artists with similar
neighbourhoods get similar embeddings. Unlike with word2vec, no machine holds all the vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.functions.arrays import pushdown_barrier
from linernotes.functions.numbers import stable_sum
from linernotes.operators import triples as graph
from linernotes.operators.skew import fan_out, skew_join
from linernotes.plans.harvest.playlists import count_credits, credited_ids
from linernotes.plans.network.collaborations import (
    to_bidirectional_edges,
    build_collaboration_edges,
)
from linernotes.sources.scratch import materialise

# At most 64, because a single 64-bit hash supplies the signs of all dimensions.
DIMENSIONS = 32
SMOOTHING_STEPS = 2

_FACT_PREDICATES = (V.GENRE, V.INSTRUMENT, V.COUNTRY, V.BIRTHPLACE, V.OCCUPATION)


def _build_adjacency(playlists: DataFrame, artists: DataFrame) -> DataFrame:
    """Return bidirectional ``(src, dst, weight)`` edges, plus a self-loop for each artist."""
    ids = F.col("ids")
    adjacent = F.arrays_zip(ids.alias("src"), F.slice(ids, 2, F.size(ids)).alias("dst"))
    pairs = (
        playlists.select(credited_ids().alias("ids"))
        .select(F.inline(adjacent))
        .dropna()
    )
    pair_counts = pairs.groupBy(F.least("src", "dst"), F.greatest("src", "dst")).count()
    return (
        to_bidirectional_edges(pair_counts.toDF("a", "b", "weight"))
        .union(build_collaboration_edges(playlists))
        .union(artists.select("id", "id", F.lit(1)))
        .withColumn("weight", F.sqrt("weight"))
    )


def _sum_and_normalise(
    df: DataFrame, id_col: str, components: list[Column]
) -> DataFrame:
    sums = df.groupBy(F.col(id_col).alias("id")).agg(
        F.array(*map(stable_sum, components)).alias("sum")
    )
    norm = F.sqrt(F.aggregate("sum", F.lit(0.0), lambda acc, x: acc + x * x))
    with_norm = sums.withColumn(
        "length", pushdown_barrier(F.greatest(norm, F.lit(1e-12)))
    )
    return with_norm.select(
        "id", F.transform("sum", lambda x: x / F.col("length")).alias("vector")
    )


def _build_initial_vectors(artists: DataFrame, triples: DataFrame) -> DataFrame:
    statements = triples.filter(F.col("p").isin(*_FACT_PREDICATES))
    fact_hashes = statements.select("s", F.xxhash64("p", "o").alias("code")).distinct()
    links = graph.values_join(triples, artists)
    facts = skew_join(fact_hashes, links, "s").select("id", "code").distinct()
    # Down-weight facts shared by many artists, as they are less informative.
    fact_weights = facts.groupBy("code").agg(
        (1 / F.log2(F.count("*") + 1)).alias("weight")
    )
    id_hashes = artists.select(
        "id", F.xxhash64("id").alias("code"), F.lit(1.0).alias("weight")
    )
    signs = [2 * F.bit_get("code", F.lit(dim)) - 1 for dim in range(DIMENSIONS)]
    weighted_hashes = skew_join(facts, fact_weights, "code", "left").unionByName(
        id_hashes
    )
    return _sum_and_normalise(
        weighted_hashes, "id", [sign * F.col("weight") for sign in signs]
    )


def compute_artist_embeddings(playlists: DataFrame, triples: DataFrame) -> DataFrame:
    """Return ``(id, embedding)`` for each credited artist. Embeddings are L2-normalised."""
    artists = materialise(count_credits(playlists))
    edges = materialise(fan_out(_build_adjacency(playlists, artists), "dst", "src"))
    vectors = _build_initial_vectors(artists, triples)
    # Down-weight frequently credited artists, as they are adjacent to most others.
    edge_weight = F.col("weight") / F.sqrt("credits")
    for _ in range(SMOOTHING_STEPS):
        sources = vectors.join(artists, "id").withColumnRenamed("id", "src")
        components = [edge_weight * F.col("vector")[dim] for dim in range(DIMENSIONS)]
        vectors = _sum_and_normalise(
            skew_join(edges, sources, "src", "left"), "dst", components
        )
    return vectors.withColumnRenamed("vector", "embedding")
