"""Tests for harvest jobs on real directories and for harvest queries with no SQL equivalent."""

import gzip
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from linernotes.plans.enrich.jobs import enrich_files
from linernotes.plans.harvest import queries, sql
from linernotes.plans.harvest.catalog import CatalogTable, follower_total
from linernotes.sources.tables import load_table, table_path
from linernotes.sources.topics import FolderTopic
from tests.awkward import URIS, make_artist_triples, playlist, make_record, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_rows,
    collect_sorted_rows,
)
from tests.crashes import crash_after_commit

ARTIST_RECORD = make_record("a", "Ann Łęcka", 5)


@pytest.fixture
def inputs(tmp_path):
    """Return paths to an empty inbox, two playlists and a catalogue with only artist ``a``."""
    snapshots = {
        "playlists": [
            playlist(URIS[0], ["b", "a"], [None, "b"]),
            playlist(URIS[1], ["c"]),
        ],
        "artist_catalog": [
            (1, *make_record("a", "Old name").values()),
            (2, *ARTIST_RECORD.values()),
        ],
        "triples": make_artist_triples("Q1", "b"),
    }
    base_dir = write_tables(tmp_path, snapshots)
    (tmp_path / "inbox").mkdir()
    return [
        f"{base_dir}/inbox",
        table_path(base_dir, "playlists"),
        table_path(base_dir, "artist_catalog"),
    ]


def get_output_paths(base_dir):
    return [
        f"{base_dir}/{name}"
        for name in ("ids?partitions=1", "artists?partitions=1", "state")
    ]


def wait_for_poll(query):
    """Block until a micro-batch that started after this call has completed."""

    def get_last_batch_id():
        return query.lastProgress.batchId if query.lastProgress else -1

    target_batch_id = get_last_batch_id() + 2
    while get_last_batch_id() < target_batch_id:
        assert not query.awaitTermination(0.1)


def read_published_messages(spark, base_dir, topic):
    messages = (
        FolderTopic(spark, f"{base_dir}/{topic}").read().orderBy("msg_offset").collect()
    )
    assert all(message.msg_key is None for message in messages)
    return [message.msg_value for message in messages]


def test_catalog_merge_handles_overlapping_repeated_and_interrupted_loads(
    spark, tmp_path, awkward_dir
):
    replies = load_table(spark, awkward_dir, "artist_catalog")
    catalog = CatalogTable(spark, str(tmp_path))
    catalog.merge(replies.filter("reply_id >= 80"))
    with crash_after_commit(1):
        catalog.merge(replies.filter("reply_id < 30"))
    for condition in ("reply_id BETWEEN 25 AND 90", "reply_id >= 80"):
        catalog.merge(replies.filter(condition))
    columns = [
        "id",
        "reply_id",
        "name",
        "popularity",
        follower_total(),
        "genres",
        "replies",
    ]
    assert_matches_sql(
        catalog.read().select(*columns), sql.MERGE_CATALOG_REPLIES, awkward_dir
    )


def test_catalog_batches_contain_each_id_once_and_only_last_is_partial(spark, data_dir):
    batches_by_request = defaultdict(dict)
    for request_id, batch_no, count, ids in collect_sorted_rows(
        queries.catalog_request_batches(spark, data_dir)
    ):
        assert 0 < count == len(ids) <= 49
        batches_by_request[request_id][batch_no] = ids
    for batches in batches_by_request.values():
        assert set(batches) == set(range(len(batches)))
        assert all(len(batches[batch_no]) == 49 for batch_no in range(len(batches) - 1))
    batched_ids = [
        (request_id, id)
        for request_id, request_batches in batches_by_request.items()
        for ids in request_batches.values()
        for id in ids
    ]
    assert_rows_equal(
        batched_ids, [row[:2] for row in fetch_rows(data_dir, sql.DISTINCT_IDS)]
    )
