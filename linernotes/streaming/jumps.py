"""Detect large changes in an artist's follower count between consecutive records."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linernotes.operators.groups import last_record_per_key
from linernotes.operators.messages import artist_records
from linernotes.operators.ordering import Ordering, max_before, with_running_aggregates
from linernotes.operators.records import extract_struct_field
from linernotes.operators.skew import skew_join, repartition_if_needed
from linernotes.schemas import MESSAGE_KEY
from linernotes.sources.commits import BUCKET, BUCKETS, collect_buckets, hash_bucket
from linernotes.sources.scratch import materialise, materialise_with_metric
from linernotes.sources.topics import open_topic
from linernotes.streaming.batches import (
    IMMEDIATE_TRIGGER,
    PERIOD,
    TimePartitionedTables,
    start_foreach_batch,
)

_ORDER_COLUMNS = ("sent_at", *MESSAGE_KEY)
_CHANGE_SCHEMA = """partition_id long, msg_offset long, id string, sent_at timestamp,
    followers_before long, followers long"""
_LATEST_SCHEMA = "id string, followers long"


class FollowerChangeLog:
    """Time-partitioned log of current and previous follower counts, plus each artist's latest count.

    Late records are inserted in event-time order and subsequent changes are recomputed. A batch
    never reads partitions older than that of its earliest message.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        period: timedelta = PERIOD,
        buckets: int = BUCKETS,
    ) -> None:
        self._tables = TimePartitionedTables(spark, state, period, buckets=buckets)

    def update(self, messages: DataFrame, batch_label: str) -> None:
        """Upsert the follower counts from a micro-batch of artist messages."""
        tables = self._tables
        period = tables.period_of("sent_at")
        id_bucket = hash_bucket("id", tables.settings["buckets"])
        counts = extract_struct_field(
            artist_records(repartition_if_needed(messages), "followers"),
            "followers",
            "total",
        )
        incoming, first_period = materialise_with_metric(counts.dropna(), F.min(period))
        if not tables.begin(batch_label) or first_period is None:
            return
        min_times = incoming.groupBy("id").agg(F.min("sent_at").alias("since"))
        recent = skew_join(
            tables.read_from("steps", _CHANGE_SCHEMA, first_period), min_times, "id"
        )
        affected = recent.filter(F.col("sent_at") >= F.col("since"))
        latest = tables.read(
            "latest",
            _LATEST_SCHEMA,
            collect_buckets(min_times.withColumn(BUCKET, id_bucket)),
        )

        # The baseline is the count before the first affected row, or the latest if none is affected.
        first_affected = F.min_by(
            F.struct("followers_before"), F.struct(*_ORDER_COLUMNS)
        ).alias("opening")
        baseline = F.nvl2("opening", "opening.followers_before", "followers").alias(
            "settled"
        )
        baselines = latest.join(
            affected.groupBy("id").agg(first_affected), "id", "left"
        )
        with_previous = with_running_aggregates(
            incoming.union(affected.select(*incoming.columns)).distinct(),
            Ordering(["id"], _ORDER_COLUMNS),
            previous=max_before(F.struct(*_ORDER_COLUMNS, "followers")),
        )
        changes = materialise(
            skew_join(
                with_previous, baselines.select("id", baseline), "id", "left"
            ).select(
                *incoming.columns,
                F.coalesce("previous.followers", "settled").alias("followers_before"),
                period.alias(BUCKET),
            )
        )
        latest_updates = last_record_per_key(
            changes, ["id"], _ORDER_COLUMNS
        ).withColumn(BUCKET, id_bucket)
        tables.update(
            batch_label,
            steps=tables.upserted("steps", _CHANGE_SCHEMA, changes, MESSAGE_KEY),
            latest=tables.upserted("latest", _LATEST_SCHEMA, latest_updates, ["id"]),
        )

    def jumps(self, threshold: Fraction = Fraction(1, 5)) -> DataFrame:
        """Return rows with a positive previous count and a relative change of at least ``threshold``."""
        previous = F.col("followers_before").cast("decimal(20, 0)")
        abs_change = F.abs(F.col("followers") - previous)
        is_jump = (previous > 0) & (
            abs_change * threshold.denominator >= previous * threshold.numerator
        )
        return self._tables.read("steps", _CHANGE_SCHEMA).drop(BUCKET).filter(is_jump)


def track_followers(
    spark: SparkSession,
    artist_topic: str,
    state: str,
    period: timedelta = PERIOD,
    buckets: int = BUCKETS,
    interval: str | None = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Start tracking follower changes on the artist topic; read them with ``FollowerChangeLog``."""
    change_log = FollowerChangeLog(spark, state, period, buckets)
    return start_foreach_batch(
        open_topic(spark, artist_topic).stream(), state, change_log.update, interval
    )
