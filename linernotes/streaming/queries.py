"""Run the streaming services to completion over a directory of snapshot tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from linernotes.plans.harvest.catalog import follower_total
from linernotes.plans.harvest.requests import tokenise_requests
from linernotes.plans.view.stored import MaterialisedView
from linernotes.schemas import MESSAGE_KEY, TABLES
from linernotes.sources.commits import AppendTable
from linernotes.sources.scratch import scratch_path
from linernotes.sources.tables import (
    SNAPSHOT_YEAR,
    harvest_inputs,
    stream_parquet,
    load_table,
    table_path,
)
from linernotes.sources.topics import FolderTopic
from linernotes.streaming import (
    artists,
    bursts,
    jumps,
    lost_records,
    trending,
)


def _drain_stream(stream: DataFrame) -> DataFrame:
    """Write all available rows to Spark's built-in Parquet sink and read them back."""
    work_dir = scratch_path(stream.sparkSession, "subscriber")
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        f"{work_dir}/rows", "parquet", checkpointLocation=f"{work_dir}/state"
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{work_dir}/rows")


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the id topic and return its deduplicated messages."""
    return _drain_stream(
        FolderTopic(spark, table_path(data_dir, "id_messages")).first_deliveries()
    )


def inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox and return the tokens of every request."""
    requests = stream_parquet(
        spark, table_path(data_dir, "inbox_files"), TABLES["inbox_files"]
    )
    return _drain_stream(tokenise_requests(requests))


def stream_new_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new artist ids forwarded for enrichment."""
    work_dir = scratch_path(spark, "new-ids")
    output = FolderTopic(spark, f"{work_dir}/ids")
    id_topic, facts_path = (
        table_path(data_dir, name) for name in ("id_messages", "landed_facts")
    )
    artists.forward_new_ids(
        spark, id_topic, facts_path, output.path, work_dir, interval=None
    ).awaitTermination()
    return output.read().select(F.col("msg_value").alias("id"))


def stream_latest_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of the latest record for each artist."""
    work_dir = scratch_path(spark, "latest")
    topic = table_path(data_dir, "artist_messages")
    table_dir = f"{work_dir}/table"
    artists.track_latest_artists(
        spark, topic, table_dir, work_dir, interval=None
    ).awaitTermination()
    return artists.read_latest_artists(spark, table_dir)


def topics_to_artist_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialised view maintained directly from the artist and fact topics."""
    work_dir = scratch_path(spark, "view")
    topics = [
        table_path(data_dir, name) for name in ("artist_messages", "fact_messages")
    ]
    artists.maintain_view(
        spark, *topics, f"{work_dir}/view", work_dir, interval=None
    ).awaitTermination()
    return MaterialisedView(spark, f"{work_dir}/view").read()


def stream_follower_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose follower count differs from the previous count by at least 20%."""
    work_dir = scratch_path(spark, "followers")
    topic = table_path(data_dir, "artist_messages")
    jumps.track_followers(spark, topic, work_dir, interval=None).awaitTermination()
    return jumps.FollowerChangeLog(spark, work_dir).jumps()


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most harvested artists in each 24-hour sliding window."""
    work_dir = scratch_path(spark, "trending")
    topic = table_path(data_dir, "id_messages")
    trending.track_trending(spark, topic, work_dir, interval=None).awaitTermination()
    return trending.TrendingChart(spark, work_dir).read(
        load_table(spark, data_dir, "artist_catalog")
    )


def stream_lost_artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id message, flagged as lost if no record followed within ten minutes."""
    work_dir = scratch_path(spark, "lost")
    topics = [table_path(data_dir, name) for name in ("id_messages", "artist_messages")]
    lost_records.track_lost_records(
        spark, *topics, work_dir, interval=None
    ).awaitTermination()
    return lost_records.RecordDeliveryTracker(spark, work_dir).read()


def stream_harvest_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message bursts (session windows) in each partition of the id topic."""
    work_dir = scratch_path(spark, "bursts")
    topic = table_path(data_dir, "id_messages")
    bursts.track_bursts(spark, topic, work_dir, interval=None).awaitTermination()
    return bursts.BurstLog(spark, work_dir).read()
