"""Topic delivery metrics, point-in-time lookups and stale record detection."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import names_where
from linernotes.functions.dates import to_microseconds
from linernotes.functions.numbers import floor_div
from linernotes.functions.text import is_filled
from linernotes.operators.asof import asof_join
from linernotes.operators.messages import distinct_messages, id_appearances
from linernotes.operators.ordering import (
    Ordering,
    max_before,
    rows_before,
    serial_chunk,
    with_running_aggregates,
)
from linernotes.plans.harvest.catalog import follower_total, get_latest_records
from linernotes.plans.view.current import get_current_records
from linernotes.schemas import MESSAGE_KEY
from linernotes.vocabulary import GRAPH_BATCH_SIZE


def audit_deliveries(
    topics: Mapping[str, DataFrame], lateness: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Count redelivered, missing, empty and late messages per topic partition.

    A message is late if one with a smaller offset was sent more than ``lateness`` after it.
    """
    deliveries = reduce(
        DataFrame.union,
        [
            df.select(
                F.lit(topic).alias("topic"),
                *MESSAGE_KEY,
                F.unix_micros("sent_at").alias("sent"),
                (~is_filled(F.col("msg_value"))).alias("empty"),
            )
            for topic, df in topics.items()
        ],
    )
    partition_cols = ["topic", "partition_id"]
    messages = with_running_aggregates(
        deliveries.groupBy(*deliveries.columns).count(),
        Ordering(partition_cols, ["msg_offset"], serial_chunk("msg_offset")),
        latest=max_before(F.col("sent")),
    )
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return messages.groupBy(*partition_cols).agg(
        F.count("*").alias("messages"),
        F.sum(F.col("count") - 1).alias("redelivered"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - F.count("*") + 1).alias("missing_offsets"),
        F.count_if("empty").alias("empty_values"),
        F.count_if(F.col("latest") - F.col("sent") > to_microseconds(lateness)).alias(
            "late_messages"
        ),
    )


def join_records_as_of(id_messages: DataFrame, landed_artists: DataFrame) -> DataFrame:
    """Join each published appearance to the latest landed artist record as of its send time."""
    records = landed_artists.filter(F.col("id").isNotNull()).select(
        "id",
        F.col("landed_at").alias("sent_at"),
        "line_id",
        "popularity",
        follower_total(),
    )
    return asof_join(id_appearances(id_messages), records, "id", "sent_at").select(
        *MESSAGE_KEY, "id", "match.line_id", "match.popularity", "match.followers"
    )


def compute_window_fill_times(
    id_messages: DataFrame, size: int = GRAPH_BATCH_SIZE
) -> DataFrame:
    """Compute the fill times of full windows and the number of pending ids per partition.

    Fill time is the interval between a window's earliest and latest messages.
    """
    indexed = with_running_aggregates(
        distinct_messages(id_messages, F.unix_micros("sent_at").alias("sent")),
        Ordering(["partition_id"], ["msg_offset"], serial_chunk("msg_offset")),
        position=rows_before(),
    )
    fill_seconds = (F.max("sent") - F.min("sent")) / to_microseconds(
        timedelta(seconds=1)
    )
    windows = indexed.groupBy("partition_id", floor_div(F.col("position"), size)).agg(
        F.when(F.count("*") == size, fill_seconds).alias("seconds"),
        (F.count("*") % size).alias("waiting"),
    )
    return windows.groupBy("partition_id").agg(
        F.count("seconds").alias("full_windows"),
        F.avg("seconds").alias("mean_fill_seconds"),
        F.max("seconds").alias("max_fill_seconds"),
        F.sum("waiting").alias("waiting_ids"),
    )


def find_stale_records(catalog: DataFrame, landed_artists: DataFrame) -> DataFrame:
    """Find catalogue artists whose latest landed record is 'missing' or 'outdated'.

    The ``differing`` column lists the fields that do not match the catalogue.
    """
    fields = ("followers", "genres", "name", "popularity")
    values = F.struct(follower_total(), *fields[1:])
    latest = get_latest_records(catalog, values.alias("latest"))
    landed = get_current_records(landed_artists, values.alias("landed"))
    changed_fields = names_where(
        {
            field: ~F.col("latest")[field].eqNullSafe(F.col("landed")[field])
            for field in fields
        }
    )
    status = F.when(F.col("landed").isNull(), "missing").otherwise("outdated")
    return (
        latest.join(landed, "id", "left")
        .filter(~F.col("latest").eqNullSafe(F.col("landed")))
        .select(
            "id", "reply_id", status.alias("status"), changed_fields.alias("differing")
        )
    )
