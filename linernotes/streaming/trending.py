"""Rank the most harvested artists over a 24-hour sliding window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.dates import to_microseconds, period_index
from linernotes.functions.numbers import floor_div
from linernotes.operators.groups import top_per_group
from linernotes.operators.records import skip_empty_payloads
from linernotes.plans.harvest.catalog import lookup_artists
from linernotes.sources.commits import BUCKET, BucketedTables
from linernotes.sources.topics import open_topic
from linernotes.streaming.batches import IMMEDIATE_TRIGGER, start_stateful

# Windows span 24 hours and slide by one slot.
SLOT_DURATION = timedelta(hours=6)
SLOTS_PER_WINDOW = 4
TOP_N = 20

_WINDOW_TOTAL_SCHEMA = "first_slot long, id string, appearances long"
_WINDOWS_PER_BUCKET = 120


class TrendingChart:
    """Top-N artists per window. The underlying counts are kept in Spark's state store."""

    def __init__(self, spark: SparkSession, state: str) -> None:
        self._tables = BucketedTables(spark, state)

    def update(self, totals: DataFrame, batch_label: str) -> None:
        """Upsert changed totals and rerank. Totals never decrease, so no other id can enter the top N."""
        if self._tables.begin(batch_label):
            updates = totals.withColumn(
                BUCKET, floor_div(F.col("first_slot"), _WINDOWS_PER_BUCKET)
            )
            candidates = self._tables.upserted(
                "chart", _WINDOW_TOTAL_SCHEMA, updates, ["first_slot", "id"]
            )
            order_by = [F.desc("appearances"), "id"]
            chart = top_per_group(candidates, ["first_slot"], order_by, TOP_N)
            self._tables.update(batch_label, chart=chart)

    def read(self, catalog: DataFrame) -> DataFrame:
        """Return each window's ranking, joined with artist names from the catalogue."""
        chart = self._tables.read("chart", f"{_WINDOW_TOTAL_SCHEMA}, rank int")
        names = lookup_artists(chart, catalog.select("id", "reply_id", "name"))
        with_names = chart.join(names, "id", "left")
        start = F.timestamp_micros(F.col("first_slot") * to_microseconds(SLOT_DURATION))
        return with_names.select(
            start.alias("window_start"), "rank", "id", "name", "appearances"
        )


def track_trending(
    spark: SparkSession,
    id_topic: str,
    state: str,
    interval: str | None = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Start ranking the most harvested artists per window; read results with ``TrendingChart``."""
    slot = period_index(F.col("sent_at"), SLOT_DURATION)
    windows = F.explode(F.sequence(slot - (SLOTS_PER_WINDOW - 1), slot))
    totals = (
        skip_empty_payloads(open_topic(spark, id_topic).first_deliveries(), "msg_value")
        .select(windows.alias("first_slot"), F.col("msg_value").alias("id"))
        .groupBy("first_slot", "id")
        .agg(F.count("*").alias("appearances"))
    )
    return start_stateful(totals, state, TrendingChart(spark, state).update, interval)
