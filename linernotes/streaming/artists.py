"""Streaming services that keep artist data up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.text import is_artist_id
from linernotes.operators.groups import last_record_per_key
from linernotes.operators.lookup import LookupTable
from linernotes.operators.messages import artist_records, csv_payload_rows
from linernotes.operators.records import extract_struct_field
from linernotes.operators.skew import repartition_if_needed
from linernotes.plans.view.build import VERSION_COLUMNS
from linernotes.plans.view.stored import MaterialisedView
from linernotes.schemas import MESSAGE_KEY
from linernotes.sources.commits import BUCKET, BUCKETS, BucketedTables, hash_bucket
from linernotes.sources.landed import read_facts
from linernotes.sources.topics import open_topic
from linernotes.streaming.batches import (
    IMMEDIATE_TRIGGER,
    subscribe_topics,
    filter_by_topic,
    start_foreach_batch,
    start_stateful,
)

_LATEST_SCHEMA = (
    "id string, sent_at timestamp, name string, popularity long, followers long"
)


def forward_new_ids(
    spark: SparkSession,
    id_topic: str,
    landed_facts: str,
    output_topic: str,
    state: str,
    interval: str | None = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Publish each valid artist id the first time it is seen, unless it already has facts."""
    facts = read_facts(spark, landed_facts, "declared")
    ids_with_facts = LookupTable(facts.select("id").distinct(), "id")
    output = open_topic(spark, output_topic)
    # Unlike dropDuplicates, an aggregation combines a hot key's messages before the shuffle. In a
    # stream, now() is the micro-batch timestamp, so an id is new if its min and max are equal.
    seen_ids = (
        open_topic(spark, id_topic)
        .stream()
        .filter(is_artist_id(F.col("msg_value")))
        .select(F.col("msg_value").alias("id"), F.now().alias("batch_time"))
        .groupBy("id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def publish_new_ids(batch_df: DataFrame, label: str) -> None:
        new_ids = batch_df.filter("is_new")
        unmatched_ids = new_ids.join(
            ids_with_facts.matching(new_ids), "id", "left_anti"
        )
        output.publish(unmatched_ids.select(F.col("id").alias("msg_value")), label)

    return start_stateful(seen_ids, state, publish_new_ids, interval)


def read_latest_artists(spark: SparkSession, table: str) -> DataFrame:
    """Read the artist records maintained by ``track_latest_artists``."""
    return BucketedTables(spark, table).read("records", _LATEST_SCHEMA).drop(BUCKET)


def track_latest_artists(
    spark: SparkSession,
    artist_topic: str,
    table: str,
    state: str,
    buckets: int = BUCKETS,
    interval: str | None = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Upsert each artist's latest record by ``sent_at``, ignoring older records that arrive late.

    The output is the ``records`` Parquet table in the ``table`` directory.
    """
    tables = BucketedTables(spark, table, buckets=buckets)
    messages = open_topic(spark, artist_topic).stream()
    records = artist_records(messages, "name", "popularity", "followers")
    flattened_df = extract_struct_field(records, "followers", "total")
    latest_df = last_record_per_key(flattened_df, ["id"], ["sent_at", *MESSAGE_KEY])

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if tables.begin(label):
            df = batch_df.withColumn(
                BUCKET, hash_bucket("id", tables.settings["buckets"])
            )
            tables.update(
                label, records=tables.upserted("records", _LATEST_SCHEMA, df, ["id"])
            )

    return start_stateful(latest_df, state, upsert_batch, interval)


def maintain_view(
    spark: SparkSession,
    artist_topic: str,
    fact_topic: str,
    stored_view: str,
    state: str,
    buckets: int = BUCKETS,
    interval: str | None = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Update a materialised view directly from the artist and fact topics, in any arrival order."""
    view = MaterialisedView(spark, stored_view, buckets)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        records = artist_records(
            repartition_if_needed(filter_by_topic(batch_df, "artists")),
            *VERSION_COLUMNS
        )
        facts = csv_payload_rows(
            repartition_if_needed(filter_by_topic(batch_df, "facts"))
        )
        # Within the followers struct, only the total distinguishes record versions.
        count_only = F.col("followers").withField("href", F.lit(None).cast("string"))
        followers = F.when(F.col("followers.total").isNotNull(), count_only)
        view.merge(records.withColumn("followers", followers), facts, label)

    messages = subscribe_topics(spark, artists=artist_topic, facts=fact_topic)
    return start_foreach_batch(messages, state, merge_batch, interval)
