"""Tests for looking up the artists in requested playlists."""

from linernotes.plans.harvest.requests import get_requested_playlist_artists
from linernotes.sources.tables import load_table
from tests.awkward import URIS, playlist, write_tables
from tests.compare import assert_rows_equal


def test_shuffles_only_ids_and_deduplicates_playlists(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [playlist(URIS[0], ["b", "a"], [None, "b"]), playlist(URIS[1], ["c"])]
    playlists = load_table(
        session, write_tables(tmp_path, {"playlists": rows}), "playlists"
    )
    requests = session.createDataFrame(
        [(1, f"{URIS[0]}, x"), (2, URIS[0])], ["request_id", "body"]
    )
    playlist_artists = get_requested_playlist_artists(requests, playlists)
    plan = playlist_artists._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "items" not in plan.partition("Exchange")[0]
    assert_rows_equal(playlist_artists, [(URIS[0], "a"), (URIS[0], "b")])
