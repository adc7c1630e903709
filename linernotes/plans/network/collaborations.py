"""The collaboration graph, where an edge connects two artists credited on the same track."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.centrality import pagerank
from linernotes.operators.communities import modularity_communities
from linernotes.operators.components import connected_components, label_components
from linernotes.operators.cooccurrence import ordered_pairs
from linernotes.operators.reachability import shortest_path_lengths
from linernotes.operators.skew import skew_join
from linernotes.plans.harvest.playlists import count_credits
from linernotes.sources.scratch import materialise


def _extract_line_ups(playlists: DataFrame) -> DataFrame:
    """Return the sorted, distinct artist ids (``line_up``) of each item with multiple credits."""
    multi_artist_credits = F.filter(
        "items.track.artists", lambda artists: F.size(artists) > 1
    )
    line_up = F.sort_array(F.array_distinct(F.array_compact(F.col("artists.id"))))
    items = playlists.select(
        "playlist_id", F.explode(multi_artist_credits).alias("artists")
    )
    return items.select("playlist_id", line_up.alias("line_up"))


def count_collaborations(playlists: DataFrame) -> DataFrame:
    """Count the items and playlists in which each pair of artists is credited together."""
    line_up_counts = (
        _extract_line_ups(playlists).groupBy("playlist_id", "line_up").count()
    )
    return (
        ordered_pairs(line_up_counts, "line_up")
        .groupBy(F.col("a").alias("id_a"), F.col("b").alias("id_b"))
        .agg(
            F.sum("count").alias("shared_items"),
            F.count_distinct("playlist_id").alias("playlists"),
        )
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each ``(a, b, weight)`` pair into two directed ``(src, dst, weight)`` edges."""

    def make_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(F.col(src_col).alias("src"), F.col(dst_col).alias("dst"))

    return pairs.select(
        F.inline(F.array(make_edge("a", "b"), make_edge("b", "a"))), "weight"
    )


def build_collaboration_edges(playlists: DataFrame) -> DataFrame:
    """Materialise bidirectional ``(src, dst, weight)`` edges, weighted by shared item count.

    Each distinct line-up is expanded into edges only once, regardless of how many items share it.
    """
    pairs = ordered_pairs(
        _extract_line_ups(playlists).groupBy("line_up").count(), "line_up"
    )
    return materialise(
        to_bidirectional_edges(
            pairs.groupBy("a", "b").agg(F.sum("count").alias("weight"))
        )
    )


def find_artist_components(playlists: DataFrame) -> DataFrame:
    """Return each credited artist's connected component and number of direct collaborators."""
    edges = build_collaboration_edges(playlists)
    components = label_components(
        connected_components(edges.filter(F.col("src") < F.col("dst")))
    )
    degrees = edges.groupBy(F.col("src").alias("id")).count()
    return (
        count_credits(playlists)
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .join(degrees, "id", "left")
        .select(
            "id",
            F.coalesce("smallest", "id").alias("component_id"),
            F.coalesce("size", F.lit(1)).alias("component_size"),
            F.coalesce("count", F.lit(0)).alias("collaborators"),
        )
    )


def compute_centrality(playlists: DataFrame) -> DataFrame:
    """Compute PageRank for each artist with at least one collaborator."""
    return pagerank(build_collaboration_edges(playlists)).withColumnRenamed(
        "node", "id"
    )


def compute_degrees_of_separation(playlists: DataFrame) -> DataFrame:
    """Return each credited artist's shortest distance and next hop to the most credited artist."""
    edges = build_collaboration_edges(playlists).drop("weight")
    artists = materialise(count_credits(playlists))
    source = (
        artists.orderBy(F.desc("credits"), "id")
        .limit(1)
        .select(F.col("id").alias("node"))
    )
    distances = shortest_path_lengths(edges, source)
    candidate_distances = distances.select(
        F.col("node").alias("src"), (F.col("hops") + 1).alias("distance")
    )
    predecessors = (
        skew_join(edges, candidate_distances, "src")
        .groupBy(F.col("dst").alias("id"), "distance")
        .agg(F.min("src").alias("via_id"))
    )
    reachable = distances.toDF("id", "distance").join(
        predecessors, ["id", "distance"], "left"
    )
    return artists.select("id").join(reachable, "id", "left")


def detect_communities(playlists: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each collaborating artist to a community by modularity optimisation.

    Communities are merged until a level's modularity gain falls below ``tolerance``. A tolerance
    of 0 runs to convergence.
    """
    assignments = modularity_communities(
        build_collaboration_edges(playlists), tolerance
    )
    communities = label_components(materialise(assignments))
    return communities.toDF("id", "community_id", "community_size")
