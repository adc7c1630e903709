"""Test file I/O, table commits, topics and scratch tables."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linernotes.sources import files, filesystem, task_files, topics
from linernotes.sources.commits import (
    BUCKET,
    AppendTable,
    BucketedTables,
    collect_buckets,
    hash_bucket,
)
from linernotes.sources.scratch import materialise, scratch_path, short_lived_tables
from tests.awkward import START, TEXTS
from tests.compare import assert_rows_equal, read_json_lines, collect_sorted_rows
from tests.costs import stages_run
from tests.crashes import crash_after_commit

KEY_VALUE_SCHEMA = "key string, value long"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark):
    outer_df = materialise(spark.range(3))
    with short_lived_tables(spark):
        scoped_files = materialise(spark.range(3)).inputFiles()
    assert not any(filesystem.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}), "table")


def test_json_sink_writes_utf8_preserves_nulls_and_rejects_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("Łódź", None)], KEY_VALUE_SCHEMA)
    assert_rows_equal(files.sink_json_create(df, f"{tmp_path}/out"), df)
    assert read_json_lines(tmp_path / "out") == [{"key": "Łódź", "value": None}]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.sink_json_create(df, f"{tmp_path}/out")


def test_text_sink_concatenates_parts_verbatim_in_order(spark, tmp_path):
    parts = [(f"{n}.txt", 2, ", %0A") for n in range(len(TEXTS))]
    parts += [(f"{n}.txt", 1, text) for n, text in enumerate(TEXTS)]
    output_dir = tmp_path / "out"
    files.sink_text_files(
        spark.createDataFrame(parts, ["name", "order", "text"]), str(output_dir)
    )
    expected = [(file_number, f"{text}, %0A") for file_number, text in enumerate(TEXTS)]
    assert_rows_equal(
        [(int(file.stem), file.read_bytes().decode()) for file in output_dir.iterdir()],
        expected,
    )
    actual_df = files.scan_whole_text(spark, str(output_dir))
    assert_rows_equal(actual_df.select(files.file_number(), "body"), expected)


def test_failed_task_leaves_no_file_at_final_path(tmp_path):
    with pytest.raises(OSError), task_files.created(f"{tmp_path}/data.bin") as file:
        file.write(b"half")
        raise OSError("staged loss of the task")
    assert not (tmp_path / "data.bin").exists()
    with task_files.created(f"{tmp_path}/data.bin") as file:
        file.write(b"whole")
    assert (tmp_path / "data.bin").read_bytes() == b"whole"


def make_failing_df(spark):
    return spark.range(0, 4, numPartitions=4).filter("assert_true(id < 3) IS NULL")


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    files.sink_parquet_overwrite(spark.range(7, 8), f"{tmp_path}/table")
    with pytest.raises(Exception, match="is not true"):
        files.sink_parquet_overwrite(make_failing_df(spark), f"{tmp_path}/table")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/table"), [(7,)])


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id long")
    with pytest.raises(Exception, match="is not true"):
        table.append(make_failing_df(spark), "first")
    assert table.read().collect() == []

    for label, row_id in (("first", 1), ("second", 2), ("first", 3)):
        table.append(spark.range(row_id, row_id + 1), label)
    assert_rows_equal(table.read("second"), [(2,)])
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_update_rewrites_only_affected_buckets_and_is_idempotent_after_crash(
    spark, tmp_path
):
    def upsert_sums(label, *rows, buckets=50):
        tables = BucketedTables(spark, str(tmp_path), buckets=buckets)
        bucket_col = hash_bucket("key", tables.settings["buckets"])
        batch_df = spark.createDataFrame(rows, KEY_VALUE_SCHEMA).withColumn(
            BUCKET, bucket_col
        )
        if tables.begin(label):
            combined_df = tables.read(
                "sums", KEY_VALUE_SCHEMA, collect_buckets(batch_df)
            ).union(batch_df)
            sums_df = combined_df.groupBy("key", BUCKET).agg(
                F.sum("value").alias("value")
            )
            tables.update(label, sums=sums_df)
        return set(tmp_path.glob("sums/*/part-*"))

    initial_files = upsert_sums("1", ("a", 1), ("b", 2), (None, 3))
    with crash_after_commit(1):
        upsert_sums("2", ("a", 10))
    upsert_sums("2", ("a", 10))
    assert (
        len(initial_files) == 3
        and len(initial_files & upsert_sums("3", ("a", 100), buckets=7)) == 2
    )
    actual_df = spark.read.parquet(f"{tmp_path}/sums").drop(BUCKET)
    assert_rows_equal(actual_df, [("a", 111), ("b", 2), (None, 3)])


def make_sequenced_messages(spark, num_messages, num_senders):
    return spark.range(0, num_messages, numPartitions=4).selectExpr(
        f"id % {num_senders} AS sender",
        f"id DIV {num_senders} AS seq",
        "string(id) AS msg_value",
    )


def test_folder_topic_preserves_sender_order_with_contiguous_offsets(spark, tmp_path):
    def publish_and_read(label, predicate, partitions, sender="sender"):
        topic = topics.open_topic(spark, f"{tmp_path}/topic?partitions={partitions}")
        topic.publish(
            make_sequenced_messages(spark, 60, 5)
            .filter(predicate)
            .orderBy(F.desc("seq")),
            label,
            sender,
        )
        return topic.read("sender long, seq long").orderBy("msg_offset").collect()

    publish_and_read("early", "seq < 4", 2)
    with crash_after_commit(1):
        publish_and_read("abandoned", "true", 2)
    publish_and_read("nothing", "false", 2)
    publish_and_read("loose", "seq >= 8", 9, sender=None)
    publish_and_read("late", "seq BETWEEN 4 AND 7", 9)
    published = publish_and_read("early", "seq < 4", 2)

    offsets_by_partition = [
        [m.msg_offset for m in published if m.partition_id == partition]
        for partition in (0, 1)
    ]
    assert (
        all(offsets == list(range(len(offsets))) for offsets in offsets_by_partition)
        and sum(map(len, offsets_by_partition)) == 60
    )
    for sender in range(5):
        sender_messages = [m for m in published if m.sender == sender and m.seq < 8]
        assert [m.seq for m in sender_messages] == list(range(8)) and len(
            {m.partition_id for m in sender_messages}
        ) == 1


def test_write_parallelism_exceeds_topic_partitions_without_sender(spark, tmp_path):
    topic = topics.FolderTopic(spark, f"{tmp_path}/topic", partitions="2")
    messages_df = spark.range(70, numPartitions=7).filter("id NOT BETWEEN 20 AND 34")
    with stages_run(spark) as stages:
        topic.publish(messages_df.selectExpr("string(id) AS msg_value"), "send")
    assert any(
        stage.numTasks() == 7 and stage.outputRecords() == 55 for stage in stages
    )
    published = topic.read().orderBy("msg_offset").collect()
    assert sorted(int(m.msg_value) for m in published) == [*range(20), *range(35, 70)]
    offsets_by_partition = [
        [m.msg_offset for m in published if m.partition_id == partition]
        for partition in (0, 1)
    ]
    assert offsets_by_partition == [list(range(30)), list(range(25))]


def test_long_sequence_is_written_to_one_partition_by_multiple_tasks(spark, tmp_path):
    topic = topics.FolderTopic(spark, f"{tmp_path}/topic")
    topic.publish(make_sequenced_messages(spark, 250_000, 1), "send", "sender")
    published_df = topic.read("seq long")
    counts_df = published_df.selectExpr(
        "count(DISTINCT partition_id)", "count_if(msg_offset = seq)"
    )
    assert_rows_equal(counts_df, [(1, 250_000)])
    assert published_df.select(F.input_file_name()).distinct().count() > 1


def test_open_topic_parses_kafka_url_options(spark):
    topic = topics.open_topic(
        spark, "kafka://a:9092,b:9092/ids?partitions=6&kafka.linger.ms=1"
    )
    assert (topic.name, topic.partitions) == ("ids", 6)
    assert topic.options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.linger.ms": "1",
    }


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = spark.createDataFrame([(7, "Łódź")], "seq long, msg_value string")
    kafka_df = topics.to_kafka_rows(messages_df, "seq", partitions=1)
    assert collect_sorted_rows(kafka_df) == [
        (None, "Łódź".encode(), (("seq", b"7"),), 0)
    ]
    consumed_df = kafka_df.withColumns(
        {"offset": F.lit(2**40), "timestamp": F.lit(START)}
    )
    assert_rows_equal(
        topics.from_kafka_rows(consumed_df), [(0, 2**40, START, None, "Łódź")]
    )
