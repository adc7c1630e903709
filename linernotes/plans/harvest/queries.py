"""Harvest queries over a folder of snapshot tables. Jobs write to scratch and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions import json_values
from linernotes.operators import records
from linernotes.operators.skew import skew_join
from linernotes.plans.harvest import catalog, playlists, requests
from linernotes.plans.harvest.catalog import follower_total
from linernotes.schemas import ARTIST_RECORD, ORIGIN
from linernotes.sources import files
from linernotes.sources.commits import new_commit_label
from linernotes.sources.scratch import scratch_path
from linernotes.sources.tables import (
    harvest_inputs,
    load_table,
    table_path,
    load_tables,
)
from linernotes.sources.topics import FolderTopic


def _read_artist_messages(topic: FolderTopic) -> DataFrame:
    """Read the artist topic, decoding each record once even if several requests published it."""
    messages = topic.read("request_id long, reply_id long")
    decoded = catalog.decode_records(
        messages.select("reply_id", "msg_value").distinct()
    )
    artists = decoded.select("id", "reply_id", "name", "popularity", follower_total())
    return skew_join(
        messages.select("request_id", "reply_id"), artists, "reply_id", "left"
    )


def _load_requested_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.lookup_playlists(
        *load_tables(spark, data_dir, "inbox_files", "playlists")
    )


def _read_id_lists(spark: SparkSession, location: str) -> DataFrame:
    return (
        files.scan_whole_text(spark, location)
        .select(files.file_number(), "body")
        .toDF("request_id", "id_list")
    )


def validate_inbox_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every request token, so that bad requests can be fixed."""
    return requests.validate_requests(
        *load_tables(spark, data_dir, "inbox_files", "playlists")
    )


def playlist_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all playlists to one row per credit, with track and credit positions."""
    return playlists.explode_credits(load_table(spark, data_dir, "playlists"))


def catalog_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's distinct artist ids into catalogue lookup batches."""
    return requests.build_catalog_batches(
        *load_tables(spark, data_dir, "inbox_files", "playlists")
    )


def harvest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report harvest counts per request, including how many artists have records and facts."""
    table_names = ("inbox_files", "playlists", "artist_catalog", "landed_facts")
    return requests.build_run_report(*load_tables(spark, data_dir, *table_names))


def skip_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with a non-empty body."""
    return records.skip_empty_payloads(
        load_table(spark, data_dir, "inbox_files"), "body"
    )


def split_trim_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every request into trimmed tokens with their positions."""
    return requests.tokenise_requests(load_table(spark, data_dir, "inbox_files"))


def playlist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists that each request references, with their artist ids in order."""
    return _load_requested_playlists(spark, data_dir).drop("credits")


def playlist_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist ids of every playlist, with track and credit positions."""
    return playlist_artist_credits(spark, data_dir).drop("track_artists")


def union_playlist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the artist ids of each request's playlists and assign sequence numbers."""
    return requests.explode_appearances(
        requests.add_playlist_offsets(_load_requested_playlists(spark, data_dir))
    )


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's distinct artists, with their appearance count and first position."""
    return requests.aggregate_appearances(union_playlist_ids(spark, data_dir))


def last_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalogue reply for each artist."""
    replies = load_table(spark, data_dir, "artist_catalog")
    return catalog.get_latest_records(
        replies, "name", "popularity", follower_total(), "genres"
    )


def artist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalogue records of all requested artists."""
    ids = requests.get_request_artists(_load_requested_playlists(spark, data_dir))
    artists = catalog.lookup_artists(ids, load_table(spark, data_dir, "artist_catalog"))
    return artists.select(
        "id", "reply_id", "name", "popularity", follower_total(), "genres"
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the record in every catalogue reply as JSON."""
    record = json_values.json_encode(F.struct(*ARTIST_RECORD.names))
    return load_table(spark, data_dir, "artist_catalog").select(
        "reply_id", record.alias("record")
    )


def sink_json_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest records to a new JSON folder and read them back."""
    latest = catalog.get_latest_records(load_table(spark, data_dir, "artist_catalog"))
    stored = files.sink_json_create(latest, scratch_path(spark, "records"))
    return stored.select(
        "id", "reply_id", "name", "popularity", follower_total(), "genres"
    )


def sink_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id list of every request with appearances to a text file and read it back."""
    location = scratch_path(spark, "ids")
    files.sink_text_files(
        requests.build_id_list_parts(_load_requested_playlists(spark, data_dir)),
        location,
    )
    return _read_id_lists(spark, location)
