"""Helpers for processing streams as labelled micro-batches and updating tables incrementally."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.dates import to_microseconds
from linernotes.functions.numbers import floor_div
from linernotes.sources.commits import BucketedTables
from linernotes.sources.scratch import cached, short_lived_tables
from linernotes.sources.topics import open_topic

# Trigger interval that starts a micro-batch as soon as messages are available.
IMMEDIATE_TRIGGER = "0 seconds"

PERIOD = timedelta(days=1)


def start_foreach_batch(
    stream: DataFrame,
    state: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, label)`` for each micro-batch.

    A batch replayed after a restart has the same rows and label, so commits under that label
    happen exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_tables(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def previous_label(label: str) -> str:
    """Return the commit label of the previous micro-batch."""
    query_id, _, batch_id = label.rpartition("-")
    return f"{query_id}-{int(batch_id) - 1}"


def start_stateful(
    stream: DataFrame,
    state: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a stateful query that calls ``handler(batch_df, label)`` with new and updated rows."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Force evaluation, because Spark commits streaming state as rows are computed. This is
        # needed even for a replayed batch, whose output is already committed and would be skipped.
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, label)

    return start_foreach_batch(stream, state, process_batch, interval, "update")


def subscribe_topics(spark: SparkSession, **locations: str) -> DataFrame:
    """Union several topics into one stream, with each keyword name in the ``topic`` column."""
    streams = [
        open_topic(spark, location).stream().withColumn("topic", F.lit(name))
        for name, location in locations.items()
    ]
    return reduce(DataFrame.unionByName, streams)


def filter_by_topic(batch_df: DataFrame, topic: str) -> DataFrame:
    """Return one topic's messages from a ``subscribe_topics`` micro-batch."""
    return batch_df.filter(F.col("topic") == topic).drop("topic")


class TimePartitionedTables(BucketedTables):
    """Tables with one bucket per time period, so updates leave older partitions untouched.

    A batch rewrites every period its messages fall in, so use short periods for high-volume topics.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: timedelta, **settings: object
    ) -> None:
        super().__init__(spark, folder, period=to_microseconds(period), **settings)

    def period_of(
        self, timestamp: Column | str, lookback: timedelta = timedelta()
    ) -> Column:
        """Return the bucket containing ``timestamp`` minus ``lookback``."""
        return floor_div(
            F.unix_micros(timestamp) - to_microseconds(lookback),
            self.settings["period"],
        )

    def read_from(self, name: str, schema: str, first_period: int) -> DataFrame:
        """Read the rows in ``first_period`` and all later periods."""
        return self.read(
            name,
            schema,
            {bucket for bucket in self.buckets(name) if bucket >= first_period},
        )
