"""Test building the view from landing directories and refreshing the materialised view."""

import json

import pytest
from linernotes.plans.view import sql
from linernotes.plans.view.stored import MaterialisedView
from linernotes.sources.tables import load_tables
from linernotes.sources.topics import FolderTopic
from linernotes.streaming.artists import forward_new_ids
from tests.compare import assert_matches_sql
from tests.crashes import crash_after_commit


def write_json_lines(path, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(record) + "\n" for record in records))


def get_view_paths(root):
    return [f"{root}/{name}" for name in ("artists", "facts", "view")]


def test_incremental_refresh_matches_full_rebuild_after_crash_and_replay(
    spark, tmp_path, awkward_dir
):
    artists_df, facts_df = load_tables(
        spark, awkward_dir, "landed_artists", "landed_facts"
    )
    view = MaterialisedView(spark, str(tmp_path))

    def get_batch(batch_id):
        return artists_df.filter(f"line_id % 3 = {batch_id}"), facts_df.filter(
            f"file_id % 3 = {batch_id}"
        )

    view.merge(*get_batch(0))
    with crash_after_commit(1):
        view.merge(*get_batch(1))
    view.merge(*get_batch(2))
    assert_matches_sql(view.read(), sql.ARTIST_VIEW, awkward_dir)

    assert view.merge(*get_batch(1)).collect() == []
    assert_matches_sql(view.read(), sql.ARTIST_VIEW, awkward_dir)
