"""Detect published artist ids with no matching record within the timeout.

A stream-stream outer join needs a watermark, drops late messages and pairs every id of a popular
artist with every record. Instead, each id message stores one match, which later batches update.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.dates import to_microseconds
from linernotes.operators.asof import asof_join
from linernotes.operators.messages import artist_records, id_appearances
from linernotes.operators.skew import skew_join, repartition_if_needed
from linernotes.schemas import MESSAGE_KEY
from linernotes.sources.commits import BUCKET, collect_buckets
from linernotes.sources.scratch import materialise, materialise_with_metric
from linernotes.streaming.batches import (
    IMMEDIATE_TRIGGER,
    PERIOD,
    TimePartitionedTables,
    subscribe_topics,
    filter_by_topic,
    start_foreach_batch,
)

RECORD_TIMEOUT = timedelta(minutes=10)

_APPEARANCE_COLUMNS = (*MESSAGE_KEY, "id", "sent_at")
_SENT_RECORD_SCHEMA = "id string, sent_at timestamp"
_MATCH_SCHEMA = """partition_id long, msg_offset long, id string, sent_at timestamp,
    record_sent_at timestamp"""


class RecordDeliveryTracker:
    """Track record send times and the earliest matching record for each id message."""

    def __init__(
        self, spark: SparkSession, state: str, period: timedelta = PERIOD
    ) -> None:
        self._tables = TimePartitionedTables(spark, state, max(period, RECORD_TIMEOUT))

    def update(self, messages: DataFrame, batch_label: str) -> None:
        """Match a batch's new ids to records, and rematch stored ids that its records may affect."""
        tables = self._tables
        period = self._tables.period_of("sent_at")
        if not tables.begin(batch_label):
            return
        parsed = artist_records(
            repartition_if_needed(filter_by_topic(messages, "artists"))
        )
        new_records = materialise(
            parsed.select("id", "sent_at", period.alias(BUCKET)).distinct()
        )
        lookback = F.explode(
            F.sequence(tables.period_of("sent_at", RECORD_TIMEOUT), period)
        )
        stored = tables.read(
            "answers",
            _MATCH_SCHEMA,
            collect_buckets(new_records.withColumn(BUCKET, lookback)),
        )
        affected = skew_join(
            stored, new_records.select("id").distinct(), "id", "left_semi"
        )
        new_ids = id_appearances(filter_by_topic(messages, "ids"))
        ids_to_match, periods = materialise_with_metric(
            new_ids.union(affected.select(*_APPEARANCE_COLUMNS)).distinct(),
            F.collect_set(period),
        )
        records = tables.read(
            "records", _SENT_RECORD_SCHEMA, {*periods, *(p + 1 for p in periods)}
        )
        joined = asof_join(
            ids_to_match,
            records.union(new_records).drop(BUCKET),
            "id",
            "sent_at",
            "forward",
        )
        delay_us = F.unix_micros("match.sent_at") - F.unix_micros("sent_at")
        record_sent_at = F.when(
            delay_us <= to_microseconds(RECORD_TIMEOUT), F.col("match.sent_at")
        ).alias("record_sent_at")
        matches = materialise(
            joined.select(*_APPEARANCE_COLUMNS, record_sent_at, period.alias(BUCKET))
        )
        tables.update(
            batch_label,
            records=tables.upserted(
                "records", _SENT_RECORD_SCHEMA, new_records, ["id", "sent_at"]
            ),
            answers=tables.upserted("answers", _MATCH_SCHEMA, matches, MESSAGE_KEY),
        )

    def read(self) -> DataFrame:
        """Return each id message with its record's send time, flagged ``lost`` while unmatched."""
        matches = self._tables.read("answers", _MATCH_SCHEMA).drop("sent_at", BUCKET)
        return matches.withColumn("lost", F.col("record_sent_at").isNull())


def track_lost_records(
    spark: SparkSession,
    id_topic: str,
    artist_topic: str,
    state: str,
    period: timedelta = PERIOD,
    interval: str | None = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Monitor both harvest topics for unmatched ids; read results with ``RecordDeliveryTracker``."""
    messages = subscribe_topics(spark, ids=id_topic, artists=artist_topic)
    return start_foreach_batch(
        messages, state, RecordDeliveryTracker(spark, state, period).update, interval
    )
