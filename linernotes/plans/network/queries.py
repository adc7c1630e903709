"""Network queries over a directory of snapshot tables."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.network import collaborations, shared_playlists
from linernotes.sources.tables import load_table


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of artists credited on the same track."""
    return collaborations.count_collaborations(load_table(spark, data_dir, "playlists"))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph."""
    return collaborations.find_artist_components(
        load_table(spark, data_dir, "playlists")
    )


def collaboration_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return collaborations.compute_centrality(load_table(spark, data_dir, "playlists"))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's degrees of separation from the most credited artist."""
    return collaborations.compute_degrees_of_separation(
        load_table(spark, data_dir, "playlists")
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who collaborate mostly with each other."""
    return collaborations.detect_communities(load_table(spark, data_dir, "playlists"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by playlist co-occurrence."""
    return shared_playlists.find_related_artists(
        load_table(spark, data_dir, "playlists")
    )


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs and triples that co-occur in at least twenty playlists."""
    return shared_playlists.find_frequent_itemsets(
        load_table(spark, data_dir, "playlists")
    )


def near_duplicate_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of playlists with nearly identical artist sets."""
    return shared_playlists.find_near_duplicates(
        load_table(spark, data_dir, "playlists")
    )
