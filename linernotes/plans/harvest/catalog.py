"""Build artist records from catalogue replies, keeping the latest reply for each artist."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.functions.arrays import pushdown_barrier, distinct_non_empty
from linernotes.functions.json_values import json_encode
from linernotes.operators.groups import last_record_per_key
from linernotes.operators.skew import skew_join
from linernotes.schemas import ARTIST_RECORD, TABLES
from linernotes.sources.commits import (
    BUCKET,
    BUCKETS,
    BucketedTables,
    collect_buckets,
    hash_bucket,
    new_commit_label,
)
from linernotes.sources.scratch import materialise

_CATALOG_SCHEMA = TABLES["artist_catalog"]


def follower_total() -> Column:
    """Return ``followers.total`` aliased as ``followers``."""
    return F.col("followers.total").alias("followers")


def get_latest_records(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each artist's latest ``id``, ``reply_id`` and the given columns (all by default)."""
    replies = catalog.select("id", "reply_id", *columns) if columns else catalog
    return last_record_per_key(
        replies.filter(F.col("id").isNotNull()), ["id"], ["reply_id"]
    )


def get_catalog_genres(catalog: DataFrame) -> DataFrame:
    """Return distinct ``(id, genre)`` pairs from the latest records, skipping null/empty genres."""
    records = get_latest_records(catalog, "genres")
    return records.select(
        "id", F.explode(distinct_non_empty(F.col("genres"))).alias("genre")
    )


def lookup_artists(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest record for each distinct id found in the catalogue.

    The ids are materialised so that their size is known, which lets a small set filter the
    catalogue before any shuffle.
    """
    requested_ids = materialise(ids.select("id").distinct())
    return get_latest_records(skew_join(catalog, requested_ids, "id", "left_semi"))


def encode_records(records: DataFrame) -> DataFrame:
    """Return ``(id, reply_id, msg_value)`` with each full record as JSON, including null fields."""
    record = F.struct(*ARTIST_RECORD.names)
    return records.select("id", "reply_id", json_encode(record).alias("msg_value"))


def decode_records(messages: DataFrame) -> DataFrame:
    """Parse the ``msg_value`` JSON written by ``encode_records`` and add its fields as columns."""
    decoded = messages.withColumn(
        "_record", pushdown_barrier(F.from_json("msg_value", ARTIST_RECORD))
    )
    return decoded.select(*messages.columns, "_record.*")


class CatalogTable:
    """A folder whose ``records`` Parquet table holds each artist's latest record and reply count.

    Loads may arrive out of order, overlap or be replayed, because the ``seen`` table tracks every
    reply id. Both tables are bucketed by id, and a load rewrites only the affected buckets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = BUCKETS
    ) -> None:
        self._tables = BucketedTables(spark, folder, buckets=buckets)

    def merge(self, replies: DataFrame) -> None:
        """Upsert a batch of replies."""
        self._tables.begin(label := new_commit_label())
        bucket = hash_bucket("id", self._tables.settings["buckets"])
        batch = replies.filter(F.col("id").isNotNull()).select(
            *_CATALOG_SCHEMA.names, bucket.alias(BUCKET)
        )
        affected_buckets = collect_buckets(batch)
        seen = self._tables.read("seen", "id string, reply_id long", affected_buckets)
        seen = seen.union(batch.select(*seen.columns)).distinct()
        latest = get_latest_records(
            self._tables.read("records", _CATALOG_SCHEMA, affected_buckets).union(batch)
        )
        reply_counts = seen.groupBy("id").agg(F.count("*").alias("replies"))
        self._tables.update(label, seen=seen, records=latest.join(reply_counts, "id"))

    def read(self) -> DataFrame:
        """Read the ``records`` table, which has one row per artist."""
        schema = StructType(list(_CATALOG_SCHEMA)).add("replies", "long")
        return self._tables.read("records", schema).drop(BUCKET)
