"""Reports on playlist composition by artist, genre and birthplace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import null_if_empty
from linernotes.operators.groups import top_per_group
from linernotes.operators.skew import prevent_broadcast, fan_out, skew_join
from linernotes.plans.harvest.catalog import (
    get_catalog_genres,
    follower_total,
    get_latest_records,
)
from linernotes.plans.harvest.playlists import credited_ids, distinct_credited_ids
from linernotes.plans.reports.people import plausible_age
from linernotes.plans.view.landings import get_distinct_values
from linernotes.sources.scratch import materialise_with_metric

CREDITS_PER_TASK = 500_000


def profile_playlist_artists(
    playlists: DataFrame, catalog: DataFrame, facts: DataFrame
) -> DataFrame:
    """Summarise popularity, demographics and fact coverage for each playlist's distinct artists."""
    is_female = (null_if_empty(F.col("gender")) == "female").cast("int")
    people = facts.groupBy("id").agg(
        F.lit(True).alias("described"),
        F.max(plausible_age()).alias("age"),
        F.max(is_female).alias("female"),
    )
    artists = get_latest_records(catalog, "popularity", follower_total()).join(
        people, "id", "full"
    )
    playlist_artists = playlists.select(
        "playlist_id", F.explode_outer(distinct_credited_ids()).alias("id")
    )
    return (
        skew_join(playlist_artists, artists, "id", "left")
        .groupBy("playlist_id")
        .agg(
            F.count("id").alias("artists"),
            F.avg("popularity").alias("mean_popularity"),
            F.median("followers").alias("median_followers"),
            F.count("described").alias("with_facts"),
            F.avg("age").alias("mean_age"),
            F.avg("female").alias("female_share"),
        )
    )


def compute_genre_shares(
    playlists: DataFrame,
    catalog: DataFrame,
    limit: int = 3,
    credits_per_task: int = CREDITS_PER_TASK,
) -> DataFrame:
    """Return each playlist's top catalogue genres and their share of its total credits.

    Rows are partitioned by playlist, with about ``credits_per_task`` credits per task, to bound
    task memory.
    """
    credits, total_credits = materialise_with_metric(
        playlists.select("playlist_id", credited_ids().alias("ids")),
        F.sum(F.array_size("ids")),
    )
    min_tasks = (total_credits or 0) // credits_per_task + 1
    playlist_artists = (
        fan_out(
            credits.withColumn("all_credits", F.size("ids")),
            "playlist_id",
            at_least=min_tasks,
        )
        .select("playlist_id", "all_credits", F.explode("ids").alias("id"))
        .groupBy("playlist_id", "all_credits", "id")
        .count()
    )
    with_genres = skew_join(
        prevent_broadcast(playlist_artists), get_catalog_genres(catalog), "id"
    )
    genre_counts = (
        fan_out(with_genres, "playlist_id", at_least=min_tasks)
        .groupBy("playlist_id", "all_credits", "genre")
        .agg(F.sum("count").alias("credits"))
    )
    share = F.col("credits") / F.col("all_credits")
    return top_per_group(
        genre_counts, ["playlist_id"], [F.desc("credits"), "genre"], limit
    ).select("playlist_id", "rank", "genre", "credits", share.alias("share"))


def compute_birthplace_shares(facts: DataFrame, playlists: DataFrame) -> DataFrame:
    """Count artists, credits and playlists per birthplace.

    Also returns each birthplace's share of all credits and its most credited artist.
    """
    credits = playlists.select("playlist_id", F.explode(credited_ids()).alias("id"))
    credit_counts = credits.groupBy("id").agg(F.count("*").alias("credits"))
    birthplaces = get_distinct_values(facts, "birthplace")
    totals = (
        skew_join(birthplaces, credit_counts, "id")
        .groupBy("birthplace")
        .agg(
            F.count("*").alias("artists"),
            F.sum("credits").alias("credits"),
            F.min_by("id", F.struct(-F.col("credits"), "id")).alias("top_id"),
        )
    )
    playlist_counts = (
        skew_join(credits, birthplaces, "id")
        .groupBy("birthplace")
        .agg(F.count_distinct("playlist_id").alias("playlists"))
    )
    share = F.col("credits") / credit_counts.select(F.sum("credits")).scalar()
    return totals.join(playlist_counts, "birthplace").select(
        "birthplace",
        "artists",
        "credits",
        "playlists",
        share.alias("credit_share"),
        "top_id",
    )
