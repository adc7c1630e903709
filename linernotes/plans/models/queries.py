"""Queries that train and apply the models on a directory of snapshot tables."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.models import (
    embeddings,
    entity_links,
    genre,
    popularity,
    styles,
)
from linernotes.sources.tables import load_table, load_tables


def predict_artist_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a graph genre for credited artists without one, evaluated on held-out artists."""
    inputs = load_tables(spark, data_dir, "playlists", "artist_catalog", "landed_facts")
    return genre.predict_genres(*inputs)


def predict_artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing popularity values, evaluated on held-out artists."""
    return popularity.predict_popularity(
        *load_tables(spark, data_dir, "artist_catalog", "playlists")
    )


def cluster_playlists_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster playlists into twelve styles by their artists' genres."""
    return styles.cluster_playlists(
        *load_tables(spark, data_dir, "playlists", "artist_catalog")
    )


def learn_artist_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the graph entity for each unlinked artist, evaluated on held-out links."""
    return entity_links.predict_entity_links(
        *load_tables(spark, data_dir, "artist_catalog", "triples")
    )


def artist_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding per credited artist, for similarity search and model features."""
    return embeddings.compute_artist_embeddings(
        *load_tables(spark, data_dir, "playlists", "triples")
    )
