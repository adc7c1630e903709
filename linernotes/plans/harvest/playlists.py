"""Extract artist credits from playlists, skipping nulls at every nesting level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def credited_ids() -> Column:
    """Return the artist ids in ``items`` in track and credit order, including duplicates."""
    artists = F.flatten(F.array_compact(F.col("items.track.artists")))
    return F.array_compact(artists["id"])


def distinct_credited_ids() -> Column:
    """Return a playlist's distinct artist ids, ordered by first credit."""
    return F.array_distinct(credited_ids())


def explode_credits(playlists: DataFrame) -> DataFrame:
    """Return one row per credit, with its positions and the number of artists on its track."""
    tracks = playlists.select(
        "playlist_id", F.posexplode("items.track.artists").alias("item_pos", "artists")
    )
    ids = F.col("artists.id")
    credits = tracks.withColumn("track_artists", F.size(F.array_compact(ids))).select(
        "playlist_id",
        "item_pos",
        F.posexplode(ids).alias("artist_pos", "id"),
        "track_artists",
    )
    return credits.filter(F.col("id").isNotNull())


def get_playlist_artists(playlists: DataFrame) -> DataFrame:
    """Return the distinct ``(playlist_id, id)`` pairs without a shuffle."""
    return playlists.select(
        "playlist_id", F.explode(distinct_credited_ids()).alias("id")
    )


def count_credits(playlists: DataFrame) -> DataFrame:
    """Count the credits of each credited artist, returning ``(id, credits)``."""
    credits = playlists.select(F.explode(credited_ids()).alias("id"))
    return credits.groupBy("id").agg(F.count("*").alias("credits"))
