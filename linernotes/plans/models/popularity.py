"""Predict artist popularity from followers, genres and playlist credit counts."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import distinct_non_empty
from linernotes.plans.harvest.catalog import follower_total, get_latest_records
from linernotes.plans.harvest.playlists import count_credits
from linernotes.plans.models.holdout import is_held_out
from linernotes.sources.scratch import materialise_with_metric

LOWEST, HIGHEST = 0.0, 100.0

# Genres are hashed to a fixed number of features, so the model's size doesn't grow with the data.
GENRE_FEATURES = 64
_RIDGE_PENALTY = 0.1
# Round predictions coarsely enough to hide floating-point noise from parallel summation.
_DECIMALS = 3


def _build_features(catalog: DataFrame, playlists: DataFrame) -> DataFrame:
    records = get_latest_records(catalog, "popularity", follower_total(), "genres")
    log_followers = F.log1p(F.greatest("followers", F.lit(0)))
    log_credits = F.log1p(F.coalesce("credits", F.lit(0)))
    followers_missing = F.col("followers").isNull().cast("double")
    genres = F.coalesce(
        distinct_non_empty(F.col("genres")), F.array().cast("array<string>")
    )
    return records.join(count_credits(playlists), "id", "left").select(
        "id",
        "popularity",
        genres.alias("genres"),
        log_followers.alias("following"),
        log_credits.alias("presence"),
        followers_missing.alias("uncounted"),
        (followers_missing * log_credits).alias("presence_alone"),
    )


def predict_popularity(
    catalog: DataFrame, playlists: DataFrame, num_genre_features: int = GENRE_FEATURES
) -> DataFrame:
    """Return ``(id, popularity, predicted)`` for artists that are held out or have null popularity.

    The ridge regression is solved in one pass. With no training data, predict the range midpoint.
    All genres are used, hashed into ``num_genre_features`` features, so collisions share a weight.
    """
    is_training = ~is_held_out() & F.col("popularity").isNotNull()
    artists, num_examples = materialise_with_metric(
        _build_features(catalog, playlists), F.count_if(is_training)
    )
    if not num_examples:
        return artists.select(
            "id", "popularity", F.lit((LOWEST + HIGHEST) / 2).alias("predicted")
        )
    hasher = HashingTF(
        inputCol="genres", outputCol="genre_counts", numFeatures=num_genre_features
    )
    feature_cols = [
        "following",
        "presence",
        "uncounted",
        "presence_alone",
        "genre_counts",
    ]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    features = assembler.transform(hasher.transform(artists))
    regression = LinearRegression(
        labelCol="popularity", solver="normal", regParam=_RIDGE_PENALTY
    )
    predictions = regression.fit(features.filter(is_training)).transform(
        features.filter(~is_training)
    )
    clipped = F.least(F.greatest("prediction", F.lit(LOWEST)), F.lit(HIGHEST))
    return predictions.select(
        "id", "popularity", F.round(clipped, _DECIMALS).alias("predicted")
    )
