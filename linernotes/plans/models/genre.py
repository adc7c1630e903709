"""Predict an artist's graph genre from the artists it co-occurs with.

An artist's contexts are its playlists and its catalogue tags. Each context votes for the genres of
its training artists in proportion to their frequency, and the votes are averaged per artist.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.numbers import from_millionths, to_millionths
from linernotes.operators.skew import skew_join
from linernotes.operators.voting import plurality_vote
from linernotes.plans.harvest.catalog import get_catalog_genres
from linernotes.plans.harvest.playlists import get_playlist_artists
from linernotes.plans.models.holdout import is_held_out
from linernotes.plans.view.landings import get_distinct_values
from linernotes.sources.scratch import materialise

# Vote weight of a catalogue tag relative to a playlist.
TAG_WEIGHT = 8


def _build_contexts(playlists: DataFrame, catalog: DataFrame) -> DataFrame:
    playlist_contexts = get_playlist_artists(playlists).select(
        "id", F.xxhash64("playlist_id"), F.lit(False)
    )
    tag_contexts = get_catalog_genres(catalog).select(
        "id", F.xxhash64(F.lit("tag"), "genre"), F.lit(True)
    )
    return playlist_contexts.union(tag_contexts).toDF("id", "context", "is_tag")


def _context_weight() -> Column:
    return F.when(F.col("is_tag"), TAG_WEIGHT).otherwise(1)


def _compute_context_votes(contexts: DataFrame, training: DataFrame) -> DataFrame:
    """Return ``(context, choice, vote)``: each context's weighted genre shares, in millionths."""
    labelled = skew_join(contexts, training, "id")
    # The null genre row counts the artists. Adding one to it lowers confidence in small contexts.
    choices = F.explode(F.array_append("genres", None)).alias("choice")
    counts = (
        labelled.select("*", choices).groupBy("context", "is_tag", "choice").count()
    )
    smoothed_total = F.max("count").over(Window.partitionBy("context")) + 1
    vote = to_millionths(_context_weight() * (F.col("count") / smoothed_total))
    return counts.select("context", "choice", vote.alias("vote")).filter(
        F.isnotnull("choice")
    )


def predict_genres(
    playlists: DataFrame, catalog: DataFrame, facts: DataFrame
) -> DataFrame:
    """Predict a genre for each credited artist that is unlabelled or held out.

    ``hit`` indicates whether the prediction matches a known genre. Artists with no votes fall back
    to the most common genre, with confidence 0.
    """
    labels = materialise(
        get_distinct_values(facts, "genre")
        .groupBy("id")
        .agg(F.collect_list("genre").alias("genres"))
    )
    training = labels.filter(~is_held_out())
    contexts = materialise(_build_contexts(playlists, catalog))
    to_predict = materialise(skew_join(contexts, training, "id", "left_anti"))
    top_genres = plurality_vote(
        to_predict.drop("is_tag"), _compute_context_votes(contexts, training)
    ).select(
        "id",
        F.col("choice").alias("genre"),
        from_millionths(F.col("votes")).alias("votes"),
    )
    credited_artists = (
        to_predict.groupBy("id")
        .agg(
            F.sum(_context_weight()).alias("possible"),
            F.every("is_tag").alias("uncredited"),
        )
        .filter(~F.col("uncredited"))
    )
    frequencies = (
        training.select(F.explode("genres").alias("genre")).groupBy("genre").count()
    )
    most_common = frequencies.select(
        F.min_by("genre", F.struct(-F.col("count"), "genre"))
    ).scalar()
    return (
        credited_artists.join(top_genres, "id", "left")
        .join(labels, "id", "left")
        .withColumn("predicted_genre", F.coalesce("genre", most_common))
        .select(
            "id",
            "predicted_genre",
            F.coalesce(F.col("votes") / F.col("possible"), F.lit(0.0)).alias(
                "confidence"
            ),
            F.array_contains("genres", F.col("predicted_genre")).alias("hit"),
        )
    )
