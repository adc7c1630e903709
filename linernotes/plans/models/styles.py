"""Grouping playlists into styles by the catalogue genres of their artists."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.skew import skew_join
from linernotes.plans.harvest.catalog import get_catalog_genres
from linernotes.plans.harvest.playlists import get_playlist_artists
from linernotes.sources.scratch import materialise, materialise_with_count

# Genres are hashed for training, so that the centres have a fixed size. Distances use the genres.
GENRE_FEATURES = 2**12
ITERATIONS = 10
TRAINING_TASKS = 16

_SEED = 1


def _assign_clusters(
    tagged: DataFrame, styles: int, genre_features: int, iterations: int, tasks: int
) -> DataFrame:
    """Add the k-means ``cluster`` to rows whose ``genres`` repeat once per artist."""
    tagged, count = materialise_with_count(tagged)
    if not count:
        return tagged.withColumn("cluster", F.lit(0))
    # K-means samples its seeds by partition. This layout depends on the rows alone, not on files.
    laid_out = tagged.repartition(tasks, "playlist_id")
    hasher = HashingTF(
        inputCol="genres", outputCol="counts", numFeatures=genre_features
    )
    counted = hasher.transform(laid_out.sortWithinPartitions("playlist_id"))
    # Taking shares first makes proportional counts equal to the last bit.
    shares = Normalizer(p=1.0, inputCol="counts", outputCol="shares").transform(counted)
    vectors = Normalizer(inputCol="shares", outputCol="features").transform(shares)
    kmeans = KMeans(k=styles, maxIter=iterations, seed=_SEED, predictionCol="cluster")
    return kmeans.fit(vectors).transform(vectors).select(*tagged.columns, "cluster")


def _normalise_vectors(assigned: DataFrame) -> DataFrame:
    """A row per playlist and genre with its ``value``; one row of each playlist ``is_main``."""
    playlist = Window.partitionBy("playlist_id")
    count = F.col("count")
    return (
        assigned.select("playlist_id", "cluster", F.explode("genres").alias("genre"))
        .groupBy("playlist_id", "cluster", "genre")
        .count()
        .withColumn("value", count / F.sqrt(F.sum(count * count).over(playlist)))
        .withColumn(
            "is_main", F.row_number().over(playlist.orderBy(count.desc(), "genre")) == 1
        )
    )


def _compute_centroid_distances(vectors: DataFrame) -> DataFrame:
    """Each playlist's main genre, and its distance from the mean vector of its cluster."""
    sums = vectors.groupBy("cluster", "genre").agg(
        F.sum("value").alias("sum"), F.count_if("is_main").alias("playlists")
    )
    clusters = sums.groupBy("cluster").agg(
        F.sum("playlists").alias("size"), F.sum(F.col("sum") ** 2).alias("squares")
    )
    products = (
        skew_join(vectors, sums, ["cluster", "genre"], "left")
        .groupBy("playlist_id", "cluster")
        .agg(
            F.max_by("genre", "is_main").alias("main_genre"),
            F.sum(F.col("value") * F.col("sum")).alias("product"),
        )
    )
    size = F.col("size")
    squared = 1 - 2 * F.col("product") / size + F.col("squares") / size**2
    # The last decimals would only show the order in which the sums were taken.
    distance = F.sqrt(F.greatest(F.round(squared, 12), F.lit(0.0)))
    return skew_join(products, clusters, "cluster", "left").select(
        "playlist_id", "main_genre", "cluster", F.round(distance, 9).alias("distance")
    )


def cluster_playlists(
    playlists: DataFrame,
    catalog: DataFrame,
    styles: int = 12,
    genre_features: int = GENRE_FEATURES,
    iterations: int = ITERATIONS,
    training_tasks: int = TRAINING_TASKS,
) -> DataFrame:
    """Cluster the playlists that have any genre, by their artists per genre scaled to length 1.

    K-means runs for at most ``iterations`` on all playlists, with genres hashed to
    ``genre_features``. Raise ``training_tasks`` with the cluster; like a seed, it picks the start.
    """
    tagged = (
        skew_join(
            get_playlist_artists(playlists), get_catalog_genres(catalog), "id", "left"
        )
        .groupBy("playlist_id")
        .agg(F.collect_list("genre").alias("genres"))
        .filter(F.size("genres") > 0)
    )
    assigned = _assign_clusters(
        tagged, styles, genre_features, iterations, training_tasks
    )
    return _compute_centroid_distances(materialise(_normalise_vectors(assigned)))
