"""Report queries over a directory of snapshot tables."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.reports import deliveries, drift, genres, people, playlists
from linernotes.sources.tables import load_table, load_tables


def playlist_artist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the popularity, age and biography coverage of each playlist's artists."""
    inputs = load_tables(spark, data_dir, "playlists", "artist_catalog", "landed_facts")
    return playlists.profile_playlist_artists(*inputs)


def playlist_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three catalogue genres per playlist."""
    return playlists.compute_genre_shares(
        *load_tables(spark, data_dir, "playlists", "artist_catalog")
    )


def birthplace_playlist_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of playlist credits by artist birthplace."""
    return playlists.compute_birthplace_shares(
        *load_tables(spark, data_dir, "landed_facts", "playlists")
    )


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most followed artists per genre."""
    return genres.get_top_artists_by_genre(
        *load_tables(spark, data_dir, "landed_artists", "landed_facts")
    )


def genre_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalogue genre to its best-matching graph genre."""
    return genres.build_genre_crosswalk(
        *load_tables(spark, data_dir, "landed_artists", "landed_facts")
    )


def genre_instrument_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each instrument is associated with each genre."""
    return genres.compute_instrument_affinity(
        load_table(spark, data_dir, "landed_facts")
    )


def artist_demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists and followers by genre, gender and decade of birth, with all subtotals."""
    return people.build_demographics_cube(
        *load_tables(spark, data_dir, "landed_facts", "landed_artists")
    )


def artists_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and followers by country."""
    return people.aggregate_by_country(
        *load_tables(spark, data_dir, "triples", "artist_catalog")
    )


def artist_ages_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ages and lifespans by genre."""
    return people.summarise_ages_by_genre(load_table(spark, data_dir, "landed_facts"))


def weekly_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly follower counts with ranked week-over-week gains."""
    return people.compute_weekly_growth(load_table(spark, data_dir, "landed_artists"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all three topics for redelivered, missing, empty and late messages."""
    topics = ("id_messages", "artist_messages", "fact_messages")
    return deliveries.audit_deliveries(
        {name: load_table(spark, data_dir, name) for name in topics}
    )


def appearances_with_record_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist's popularity and followers as of each published appearance."""
    inputs = load_tables(spark, data_dir, "id_messages", "landed_artists")
    return deliveries.join_records_as_of(*inputs)


def infer_artist_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON paths and types in the artist topic's messages."""
    return drift.infer_json_schema(load_table(spark, data_dir, "artist_messages"))


def id_window_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long id windows take to fill, to help choose a timeout."""
    return deliveries.compute_window_fill_times(
        load_table(spark, data_dir, "id_messages")
    )


def stale_artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists to republish because their landed record differs from the catalogue's latest."""
    return deliveries.find_stale_records(
        *load_tables(spark, data_dir, "artist_catalog", "landed_artists")
    )
