"""Message topics backed by Kafka or by a directory of Parquet files.

Consumers receive the columns of ``schemas.MESSAGE``. Producers supply ``msg_value`` and optionally
``msg_key``. Any other columns are sent as message headers.
"""

from abc import ABC, abstractmethod
from collections import Counter
from functools import partial
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.functions.numbers import floor_div
from linernotes.operators.ordering import IDS_PER_PARTITION
from linernotes.operators.skew import skew_join
from linernotes.schemas import MESSAGE, MESSAGE_KEY
from linernotes.sources import filesystem
from linernotes.sources.commits import AppendTable, hash_bucket
from linernotes.sources.scratch import materialise, short_lived_tables
from linernotes.sources.tables import stream_parquet

PARTITIONS = 8

_KAFKA_SCHEME = "kafka://"
_PAYLOAD_COLUMNS = ("msg_key", "msg_value")


class Topic(ABC):
    """A partitioned, ordered message log that can be consumed as a stream."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offset."""

    def first_deliveries(self) -> DataFrame:
        """Stream the topic, deduplicating redelivered messages by offset in Spark's state store."""
        return self.stream().dropDuplicates(list(MESSAGE_KEY))

    @abstractmethod
    def publish(
        self, messages: DataFrame, label: str, sender: str | None = None
    ) -> None:
        """Publish the messages. ``label`` identifies the batch so a backend can detect retries.

        Messages with the same value in the ``sender`` column go to one partition, ordered by
        ``seq``, which must be consecutive. They may be evaluated twice, so persist them first.
        Without a sender, messages are written from their current Spark partitions with no shuffle.
        """


def _ensure_key_column(messages: DataFrame) -> DataFrame:
    if "msg_key" in messages.columns:
        return messages
    return messages.withColumn("msg_key", F.lit(None).cast("string"))


class FolderTopic(Topic):
    """A directory-backed topic. Publishing is atomic and idempotent.

    The first publish fixes the number of ``partitions``, and offsets are contiguous. A stream reads
    whole commits in order, unless an option limits the files per batch. A Parquet snapshot of a
    topic can be streamed in the same way.
    """

    def __init__(self, spark: SparkSession, path: str, **options: str) -> None:
        self.spark = spark
        self.path = path
        self.partitions = int(options.pop("partitions", PARTITIONS))
        self.options = options

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, MESSAGE, **self.options)

    def read(self, headers: str | None = None) -> DataFrame:
        """Read all published messages, with the extra columns declared in the ``headers`` DDL."""
        extra_fields = StructType.fromDDL(headers).fields if headers else []
        return AppendTable(
            self.spark, self.path, StructType(MESSAGE.fields + extra_fields)
        ).read()

    def publish(
        self, messages: DataFrame, label: str, sender: str | None = None
    ) -> None:
        table = AppendTable(self.spark, self.path, MESSAGE)
        metadata_path = f"{self.path}/_last_send"
        if table.has(label):
            return
        next_offsets = [0] * self.partitions
        if last_publish := filesystem.read_metadata(self.spark, metadata_path):
            # A publish interrupted before its commit has no rows, so it advances no offsets.
            offsets_df = (
                table.read(last_publish["label"])
                .groupBy("partition_id")
                .max("msg_offset")
            )
            max_offsets = dict(offsets_df.collect())
            next_offsets = [
                max_offsets.get(i, start - 1) + 1
                for i, start in enumerate(last_publish["before"])
            ]
        filesystem.write_note(
            self.spark, metadata_path, {"label": label, "before": next_offsets}
        )
        base_offset = F.lit(next_offsets).cast("array<long>")[F.col("partition_id")]
        envelope = {"msg_offset": base_offset + F.col("msg_offset"), "sent_at": F.now()}
        with short_lived_tables(self.spark):
            assign_offsets = (
                partial(_assign_offsets_by_sender, sender=sender)
                if sender
                else _assign_offsets_by_task
            )
            table.append(
                _ensure_key_column(
                    assign_offsets(messages, len(next_offsets))
                ).withColumns(envelope),
                label,
            )


def _assign_offsets_by_task(messages: DataFrame, partitions: int) -> DataFrame:
    """Assign each task an offset range in one topic partition, without shuffling the messages.

    Supports any number of tasks. Messages are materialised to make their order stable, and only
    per-task counts are collected to the driver.
    """
    indexed_df = materialise(
        messages.withColumn("_serial", F.monotonically_increasing_id())
    )
    task_id = floor_div(F.col("_serial"), IDS_PER_PARTITION)
    task_counts = Counter(dict(indexed_df.groupBy(task_id).count().collect()))
    start_offsets = [0] * partitions
    for i in range(max(task_counts, default=0)):
        start_offsets.append(start_offsets[i] + task_counts[i])
    offset = (
        F.lit(start_offsets)[task_id.cast("int")] + F.col("_serial") % IDS_PER_PARTITION
    )
    assigned_df = indexed_df.withColumns(
        {"partition_id": task_id % partitions, "msg_offset": offset}
    )
    return assigned_df.drop("_serial")


def _assign_offsets_by_sender(
    messages: DataFrame, partitions: int, sender: str
) -> DataFrame:
    """Assign each sender a range in one partition, so any task can derive offsets from ``seq``."""
    senders = messages.groupBy(
        sender, hash_bucket(sender, partitions).alias("partition_id")
    ).agg((F.max("seq") - F.min("seq") + 1).alias("span"), F.max("seq").alias("last"))
    end_offset = F.sum("span").over(Window.partitionBy("partition_id").orderBy(sender))
    shift = (end_offset - F.col("last") - 1).alias("_shift")
    offset_ranges = materialise(senders.select(sender, "partition_id", shift))
    joined_df = skew_join(messages, offset_ranges, sender, "left")
    offset = (F.col("seq") + F.col("_shift")).alias("msg_offset")
    return joined_df.select(*messages.columns, "partition_id", offset)


class KafkaTopic(Topic):
    """A topic backed by Spark's Kafka connector. Retrying a publish produces duplicates.

    A sender's messages stay in one partition and in order only if the ``partitions`` option is set
    to the topic's partition count. Otherwise the producer assigns partitions.
    """

    def __init__(
        self, spark: SparkSession, servers: str, name: str, **options: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.partitions = int(options.pop("partitions", 0))
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(
        self, messages: DataFrame, label: str, sender: str | None = None
    ) -> None:
        options = {"topic": self.name, "kafka.acks": "all", **self.options}
        kafka_df = to_kafka_rows(messages, sender, self.partitions)
        kafka_df.write.format("kafka").options(**options).save()


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema, decoding keys and values as UTF-8."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka_rows(
    messages: DataFrame, sender: str | None, partitions: int
) -> DataFrame:
    """Convert messages to Kafka sink rows. If ``partitions`` is 0, the producer partitions them."""

    def encode_utf8(name: str) -> Column:
        return F.col(name).cast("string").cast("binary")

    headers = [
        F.struct(F.lit(name).alias("key"), encode_utf8(name).alias("value"))
        for name in messages.columns
        if name not in _PAYLOAD_COLUMNS
    ]
    columns = [
        encode_utf8("msg_key").alias("key"),
        encode_utf8("msg_value").alias("value"),
    ]
    if headers:
        columns.append(F.array(*headers).alias("headers"))
    if sender and partitions:
        messages = messages.repartition(sender).sortWithinPartitions(sender, "seq")
        columns.append(hash_bucket(sender, partitions).cast("int").alias("partition"))
    return _ensure_key_column(messages).select(*columns)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from a ``kafka://servers/name`` URI or a directory path.

    Pass options as a query string, e.g. ``?partitions=64&maxOffsetsPerTrigger=1000000``.
    """
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    if address.startswith(_KAFKA_SCHEME):
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name, **options)
    return FolderTopic(spark, address, **options)
