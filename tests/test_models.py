"""Tests that models beat baselines on held-out artists, leak no labels and are deterministic."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from linernotes.plans.harvest.sql import CREDITS_CTE, RECORDS_CTE
from linernotes.plans.models import queries
from linernotes.plans.models.entity_links import predict_entity_links
from linernotes.plans.models.genre import predict_genres
from linernotes.plans.models.holdout import is_held_out
from linernotes.plans.models.popularity import predict_popularity
from linernotes.plans.models.styles import cluster_playlists
from linernotes.sources.tables import load_tables
from tests.compare import assert_rows_equal, fetch_rows, collect_sorted_rows

ARTISTS_IN_ORDER = f"""
WITH {CREDITS_CTE}
SELECT playlist_id, list(id ORDER BY item_pos, artist_pos) FROM credits GROUP BY ALL"""
LABELS = (
    "SELECT id, list(DISTINCT genre) FROM landed_facts WHERE genre <> '' GROUP BY id"
)
POPULARITY = f"WITH {RECORDS_CTE} SELECT id, popularity FROM records"
TAGS = f"""
WITH {RECORDS_CTE}
SELECT id, list(DISTINCT genre) FROM (SELECT id, unnest(genres) AS genre FROM records)
WHERE genre <> '' GROUP BY id"""
LINKS = "SELECT o, list(s) FROM triples WHERE p = 'P1902' GROUP BY o"


def held_out(artist_id):
    return artist_id.endswith(tuple("0123456789"))


def fetch_playlist_artists(data_dir):
    return {
        playlist_id: list(dict.fromkeys(ids))
        for playlist_id, ids in fetch_rows(data_dir, ARTISTS_IN_ORDER)
    }


def fetch_credited_artist_ids(data_dir):
    return {id for ids in fetch_playlist_artists(data_dir).values() for id in ids}


def test_genre_predictions_beat_majority_class_baseline(spark, data_dir, sample_dir):
    labels = dict(fetch_rows(data_dir, LABELS))
    train_label_counts = Counter(
        genre for id in labels if not held_out(id) for genre in labels[id]
    )
    result = collect_sorted_rows(queries.predict_artist_genre(spark, data_dir))
    expected_ids = [
        id
        for id in fetch_credited_artist_ids(data_dir)
        if held_out(id) or id not in labels
    ]
    assert sorted(row[0] for row in result) == sorted(expected_ids)
    for id, genre, confidence, hit in result:
        assert genre in train_label_counts and 0 <= confidence <= 1
        assert hit == (genre in labels[id] if id in labels else None)
    if data_dir == sample_dir:
        majority_genre = train_label_counts.most_common(1)[0][0]
        assert (
            fmean(
                row[3] - (majority_genre in labels[row[0]])
                for row in result
                if row[0] in labels
            )
            > 0.3
        )


def test_held_out_genres_do_not_leak_into_model(spark, sample_dir):
    playlists, catalog, facts = load_tables(
        spark, sample_dir, "playlists", "artist_catalog", "landed_facts"
    )
    without_holdout = predict_genres(
        playlists.repartition(5), catalog, facts.filter(~is_held_out())
    )
    assert_rows_equal(
        predict_genres(playlists, catalog, facts).drop("hit"),
        without_holdout.drop("hit"),
    )


def test_popularity_predictions_beat_mean_baseline(spark, data_dir, sample_dir):
    popularity = dict(fetch_rows(data_dir, POPULARITY))
    result = collect_sorted_rows(queries.predict_artist_popularity(spark, data_dir))
    expected = {
        id: value for id, value in popularity.items() if held_out(id) or value is None
    }
    assert_rows_equal([row[:2] for row in result], expected.items())
    assert all(0 <= row[2] <= 100 for row in result)
    if data_dir == sample_dir:
        train_mean = fmean(
            value for id, value in popularity.items() if id not in expected
        )
        y_true, y_pred = zip(*[row[1:] for row in result if row[1] is not None])
        assert math.dist(y_true, y_pred) < 0.6 * math.dist(
            y_true, [train_mean] * len(y_true)
        )


def test_held_out_popularity_does_not_leak_into_model(spark, sample_dir):
    catalog, playlists = load_tables(spark, sample_dir, "artist_catalog", "playlists")
    masked = catalog.withColumn(
        "popularity", F.when(~is_held_out(), F.col("popularity"))
    )
    results = [
        predict_popularity(df, playlists) for df in (catalog, masked.repartition(5))
    ]
    assert_rows_equal(*[result.drop("popularity") for result in results])


def test_clusters_playlists_by_genre(spark, data_dir, sample_dir):
    tags = dict(fetch_rows(data_dir, TAGS))
    genres = sorted({genre for artist_tags in tags.values() for genre in artist_tags})
    counts = {
        playlist_id: Counter(genre for id in ids for genre in tags.get(id, ()))
        for playlist_id, ids in fetch_playlist_artists(data_dir).items()
    }
    playlists, top_genres, clusters, distances = zip(
        *collect_sorted_rows(queries.cluster_playlists_by_genre(spark, data_dir))
    )
    vectors = np.array(
        [[counts[playlist][genre] for genre in genres] for playlist in playlists], float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = np.array(
        [vectors[np.equal(clusters, cluster)].mean(axis=0) for cluster in clusters]
    )

    assert sorted(playlists) == sorted(
        playlist for playlist in counts if counts[playlist]
    )
    assert list(top_genres) == [genres[index] for index in vectors.argmax(axis=1)]
    assert set(clusters) <= set(range(12))
    assert len(set(zip(map(tuple, vectors), clusters))) == len(set(map(tuple, vectors)))
    assert distances == pytest.approx(
        np.linalg.norm(vectors - centroids, axis=1), abs=1e-8
    )
    if data_dir == sample_dir:
        assert (
            np.square(distances).sum()
            < 0.5 * np.square(vectors - vectors.mean(axis=0)).sum()
        )


def test_playlist_clusters_are_independent_of_partitioning(spark, sample_dir):
    playlists, catalog = load_tables(spark, sample_dir, "playlists", "artist_catalog")
    assert_rows_equal(
        *[
            cluster_playlists(df, catalog)
            for df in (playlists, playlists.repartition(7))
        ]
    )


def test_entity_links_meet_accuracy_and_precision_thresholds(
    spark, data_dir, sample_dir
):
    links = dict(fetch_rows(data_dir, LINKS))
    result = collect_sorted_rows(queries.learn_artist_entity_links(spark, data_dir))
    expected_ids = [
        id
        for id, _ in fetch_rows(data_dir, POPULARITY)
        if held_out(id) or id not in links
    ]
    assert sorted(row[0] for row in result) == sorted(expected_ids)
    for id, entity, confidence, correct in result:
        assert confidence is None if entity is None else 0 <= confidence <= 1
        assert correct == (entity in links[id] if id in links else None)
    if data_dir == sample_dir:
        labelled_rows = [row for row in result if row[0] in links]
        assert fmean(row[3] for row in labelled_rows) > 0.85
        assert fmean(row[3] for row in labelled_rows if row[1] is not None) > 0.95


def test_held_out_links_do_not_leak_into_model(spark, sample_dir):
    catalog, triples = load_tables(spark, sample_dir, "artist_catalog", "triples")
    without_holdout = triples.filter(
        "NOT (p = 'P1902' AND o RLIKE '[0-9]$')"
    ).repartition(5)
    assert_rows_equal(
        *[
            predict_entity_links(catalog, df).drop("correct")
            for df in (triples, without_holdout)
        ]
    )


def test_embeddings_are_unit_norm_and_beat_random_baseline(spark, data_dir, sample_dir):
    vectors = dict(collect_sorted_rows(queries.artist_embeddings(spark, data_dir)))
    assert vectors.keys() == fetch_credited_artist_ids(data_dir)
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)
    if data_dir == sample_dir:
        # The catalogue is not a model input, so its tags provide an independent evaluation.
        tags = [
            (id, set(genres))
            for id, genres in fetch_rows(data_dir, TAGS)
            if id in vectors
        ]
        matrix = np.array([vectors[id] for id, _ in tags])
        nearest = (matrix @ matrix.T - 2 * np.eye(len(tags))).argmax(axis=1)
        neighbour_hit_rate = fmean(
            bool(genres & tags[other][1]) for (_, genres), other in zip(tags, nearest)
        )
        random_hit_rate = fmean(
            bool(genres & other) for _, genres in tags for _, other in tags
        )
        assert neighbour_hit_rate > 3 * random_hit_rate
