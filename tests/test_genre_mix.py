"""Tests that the playlist genre aggregation runs in tasks of bounded size."""

from linernotes.plans.reports.playlists import compute_genre_shares
from tests.compare import assert_rows_equal
from tests.costs import stages_run


def test_task_count_scales_with_credit_count(spark):
    artists_expr = "transform(array('a', 'b', 'a', 'c'), id -> named_struct('id', id))"
    items_expr = f"array(named_struct('track', named_struct('artists', {artists_expr}))) AS items"
    playlists = spark.range(50, numPartitions=1).selectExpr(
        "string(id) AS playlist_id", items_expr
    )
    catalog = spark.createDataFrame(
        [(1, "a", ["pop"]), (2, "b", ["pop", "jazz"])], ["reply_id", "id", "genres"]
    )
    with stages_run(spark) as stages:
        actual = compute_genre_shares(playlists, catalog, credits_per_task=10).collect()
    top_genres = [(1, "pop", 3, 0.75), (2, "jazz", 1, 0.25)]
    assert_rows_equal(
        list(map(tuple, actual)),
        [(str(n), *row) for n in range(50) for row in top_genres],
    )
    assert max(stages, key=lambda stage: stage.stageId()).numTasks() == 21
