"""Reports on catalogue and knowledge graph genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import is_filled
from linernotes.operators.groups import first_per_group, top_per_group
from linernotes.operators.skew import skew_join
from linernotes.plans.harvest.catalog import follower_total
from linernotes.plans.view.current import get_current_records
from linernotes.plans.view.landings import get_distinct_values
from linernotes.sources.scratch import materialise


def get_top_artists_by_genre(
    landed_artists: DataFrame, facts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most followed artists per catalogue or graph genre, ignoring case and padding."""
    records = get_current_records(landed_artists, "name", follower_total(), "genres")
    graph_genres = facts.groupBy("id").agg(F.collect_set("genre").alias("graph_genres"))
    combined_genres = F.flatten(F.array_compact(F.array("genres", "graph_genres")))
    genres = F.array_distinct(
        F.transform(combined_genres, lambda genre: F.trim(F.lower(genre)))
    )
    artist_genres = materialise(
        records.filter(F.col("followers").isNotNull())
        .join(graph_genres, "id", "left")
        .select(F.explode(genres).alias("genre"), "id", "name", "followers")
        .filter(is_filled(F.col("genre")))
    )
    artist_counts = artist_genres.groupBy("genre").agg(
        F.count("*").alias("genre_artists")
    )
    top_artists = top_per_group(
        artist_genres, ["genre"], [F.desc("followers"), "id"], limit
    )
    return top_artists.join(artist_counts, "genre").select(
        "genre", "rank", "id", "name", "followers", "genre_artists"
    )


def _cross_tabulate(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross-tabulate two tables of distinct ``(id, value)`` rows over their common ids.

    Each observed value pair gets its joint count (``both``), its marginal counts (``with_left``
    and ``with_right``) and the total number of common ids (``ids``).
    """
    left_col = left.columns[1]
    right_col = right.columns[1]
    common_ids = left.select("id").distinct().join(right.select("id").distinct(), "id")
    pairs = skew_join(left, right, "id").groupBy(left_col, right_col)
    counts = pairs.agg(F.count("*").alias("both"))
    for df, key, alias in (
        (left, left_col, "with_left"),
        (right, right_col, "with_right"),
    ):
        totals = (
            skew_join(df, common_ids, "id", "left_semi")
            .groupBy(key)
            .count()
            .toDF(key, alias)
        )
        counts = skew_join(counts, totals, key, "left")
    return counts.withColumn("ids", common_ids.select(F.count("*")).scalar())


def build_genre_crosswalk(artists: DataFrame, facts: DataFrame) -> DataFrame:
    """Map each catalogue genre to the closest graph genre by Jaccard similarity of artist sets."""
    catalog_genres = artists.select("id", F.explode("genres").alias("catalog_genre"))
    crosstab = _cross_tabulate(
        get_distinct_values(catalog_genres, "catalog_genre"),
        get_distinct_values(facts, "genre").toDF("id", "graph_genre"),
    )
    union_size = F.col("with_left") + F.col("with_right") - F.col("both")
    scored = crosstab.select(
        "catalog_genre",
        "graph_genre",
        F.col("both").alias("shared_artists"),
        (F.col("both") / union_size).alias("similarity"),
    )
    return first_per_group(
        scored, ["catalog_genre"], [F.desc("similarity"), "graph_genre"]
    )


def compute_instrument_affinity(facts: DataFrame) -> DataFrame:
    """Compute the share of each genre's artists who play each instrument, and its lift.

    Lift is relative to all artists that have both a genre and an instrument.
    """
    crosstab = _cross_tabulate(
        get_distinct_values(facts, "genre"), get_distinct_values(facts, "instrument")
    )
    share = F.col("both") / F.col("with_left")
    return crosstab.select(
        "genre",
        "instrument",
        F.col("both").alias("artists"),
        share.alias("share"),
        (share / (F.col("with_right") / F.col("ids"))).alias("lift"),
    )
