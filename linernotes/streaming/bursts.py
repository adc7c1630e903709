"""Reconstruct harvest runs by sessionising the id topic into bursts of messages.

Messages are pre-aggregated into time slots as long as the session gap. A slot never spans two
bursts, so sessionisation runs over at most 1,440 rows per partition per day, regardless of volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.dates import to_microseconds, period_index
from linernotes.functions.text import null_if_empty
from linernotes.operators.skew import skew_join
from linernotes.sources.commits import BUCKET, collect_buckets
from linernotes.sources.scratch import materialise, materialise_with_metric
from linernotes.sources.topics import open_topic
from linernotes.streaming.batches import (
    IMMEDIATE_TRIGGER,
    PERIOD,
    TimePartitionedTables,
    start_stateful,
)

SESSION_GAP = timedelta(seconds=60)

_PARTIAL_AGG_SCHEMA = "partition_id long, slot long, id string, first timestamp, last timestamp, messages long"
_BURST_SCHEMA = """partition_id long, started_at timestamp, ended_at timestamp,
    messages long, distinct_ids long"""


def _merge_partial_aggregates(partial_aggs: DataFrame) -> DataFrame:
    return partial_aggs.groupBy("partition_id", "slot", "id", BUCKET).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("messages").alias("messages"),
    )


def _sessionise(partial_aggs: DataFrame) -> DataFrame:
    slots = partial_aggs.groupBy("partition_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    slot_window = Window.partitionBy("partition_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(slot_window))
    session_start = F.when(gap <= to_microseconds(SESSION_GAP), None).otherwise(
        F.col("first")
    )
    slot_sessions = slots.withColumn("start", session_start).select(
        "partition_id", "slot", F.max("start").over(slot_window).alias("started_at")
    )
    return (
        skew_join(partial_aggs, slot_sessions, ["partition_id", "slot"], "left")
        .groupBy("partition_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )


class BurstLog:
    """Stores each topic partition's bursts, bucketed by the period in which they end.

    A late message may extend a burst or merge two bursts.
    """

    def __init__(
        self, spark: SparkSession, state: str, period: timedelta = PERIOD
    ) -> None:
        self._tables = TimePartitionedTables(spark, state, period)

    def update(self, messages: DataFrame, label: str) -> None:
        """Ingest new id messages and recompute bursts from the earliest affected one onwards."""
        tables = self._tables
        first_period = messages.agg(
            F.min(tables.period_of("sent_at", SESSION_GAP))
        ).first()[0]
        if not tables.begin(label) or first_period is None:
            return
        new_aggs = messages.select(
            "partition_id",
            period_index(F.col("sent_at"), SESSION_GAP),
            null_if_empty(F.col("msg_value")),
            "sent_at",
            "sent_at",
            F.lit(1),
            tables.period_of("sent_at").alias(BUCKET),
        )
        changed_buckets = collect_buckets(new_aggs)
        merged_aggs = materialise(
            _merge_partial_aggregates(
                tables.read("pieces", _PARTIAL_AGG_SCHEMA, changed_buckets).union(
                    new_aggs
                )
            )
        )

        batch_starts = messages.groupBy("partition_id").agg(
            F.min("sent_at").alias("since")
        )
        is_affected = F.unix_micros("ended_at") + to_microseconds(
            SESSION_GAP
        ) >= F.unix_micros("since")
        existing_bursts = tables.read_from("bursts", _BURST_SCHEMA, first_period)
        joined_df = existing_bursts.join(batch_starts, "partition_id", "left")
        affected_bursts = joined_df.filter(is_affected).select(
            "partition_id", "started_at", BUCKET
        )
        grouped_starts = batch_starts.union(affected_bursts.drop(BUCKET)).groupBy(
            "partition_id"
        )
        recompute_from, min_period = materialise_with_metric(
            grouped_starts.agg(F.min("since").alias("since")),
            F.min(tables.period_of("since")),
        )
        unchanged_buckets = {
            bucket
            for bucket in tables.buckets("pieces") - changed_buckets
            if bucket >= min_period
        }
        combined_aggs = merged_aggs.unionByName(
            tables.read("pieces", _PARTIAL_AGG_SCHEMA, unchanged_buckets)
        )
        candidate_aggs = skew_join(combined_aggs, recompute_from, "partition_id")
        recomputed_bursts = _sessionise(
            candidate_aggs.filter(F.col("first") >= F.col("since"))
        )
        # A null placeholder row forces a period to be overwritten even if its only burst moved out.
        bursts = (
            recomputed_bursts.withColumn(BUCKET, tables.period_of("ended_at"))
            .union(
                joined_df.filter(F.isnull("since") | ~is_affected)
                .select(*existing_bursts.columns)
                .dropna()
            )
            .unionByName(
                affected_bursts.select(BUCKET).distinct(), allowMissingColumns=True
            )
        )
        tables.update(label, pieces=merged_aggs, bursts=bursts)

    def read(self) -> DataFrame:
        """Read all bursts, including each partition's currently open burst."""
        return self._tables.read("bursts", _BURST_SCHEMA).drop(BUCKET).dropna()


def track_bursts(
    spark: SparkSession,
    id_topic: str,
    state: str,
    period: timedelta = PERIOD,
    interval: str | None = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Track the size and timing of harvest runs on the id topic. Read results with ``BurstLog``."""
    messages = open_topic(spark, id_topic).first_deliveries()
    return start_stateful(
        messages, state, BurstLog(spark, state, period).update, interval
    )
