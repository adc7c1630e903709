"""Readers and writers for text, JSON and Parquet files."""

import sys
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.skew import fan_out
from linernotes.sources import filesystem, task_files
from linernotes.sources.commits import new_commit_label
from linernotes.sources.scratch import materialise, short_lived_tables

# Pickle by value so executors can run these functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_whole_text(spark: SparkSession, location: str) -> DataFrame:
    """Read each non-empty file as a ``(path, modified_at, body)`` row. The location must exist.

    A file is opened only if ``body`` is used and no filter on ``modified_at`` prunes it.
    """
    return spark.read.load(location, "binaryFile", recursiveFileLookup=True).select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def file_name(key: str, extension: str) -> Column:
    """Build a safe, unique file name per key. Integers are used as is; other keys are hashed."""
    key_str = F.col(key).cast("string")
    stem = F.when(key_str.rlike(r"\A-?[0-9]{1,19}\z"), key_str).otherwise(
        F.sha1(key_str)
    )
    return F.concat(stem, F.lit(extension))


def file_number() -> Column:
    """Extract the integer key from the ``path`` of a file named by ``file_name``."""
    return F.regexp_extract("path", r"/(-?[0-9]+)\.\w+\z", 1).try_cast("long")


def sink_text_files(chunks: DataFrame, location: str) -> None:
    """Write one UTF-8 file per ``name`` to a new directory, concatenating ``text`` by ``order``.

    No delimiters or escaping are added. Chunks are streamed, so a file may exceed a task's memory.
    The directory becomes visible only once all its files are complete.
    """
    spark = chunks.sparkSession
    parent, _, dir_name = filesystem.resolve_output_folder(spark, location).rpartition(
        "/"
    )
    staging_dir = f"{parent}/.{dir_name}.{new_commit_label()}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, file_rows in groupby(rows, itemgetter("name")):
            with task_files.created(f"{staging_dir}/{name}") as file:
                file.writelines((row["text"] or "").encode() for row in file_rows)
        return iter(())

    filesystem.make_folder(spark, staging_dir)
    sorted_df = (
        fan_out(chunks, "name")
        .sortWithinPartitions("name", "order")
        .select("name", "text")
    )
    sorted_df.mapInArrow(write_partition, "nothing int").collect()
    filesystem.rename(spark, staging_dir, location)


def sink_parquet_overwrite(
    df: DataFrame, location: str, *partition_by: str
) -> DataFrame:
    """Overwrite an entire Parquet table and read it back.

    The new rows are materialised in the checkpoint directory first, so a failure to compute them
    leaves the existing table intact. The table is unreadable only during the final copy.
    """
    with short_lived_tables(df.sparkSession):
        return overwrite_from_stored(materialise(df), location, *partition_by)


def overwrite_from_stored(
    staged_df: DataFrame, location: str, *partition_by: str
) -> DataFrame:
    """Overwrite an entire Parquet table with already materialised rows and read it back."""
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    output_df = (
        staged_df.hint("rebalance", *partition_by) if partition_by else staged_df
    )
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(location, mode="overwrite", partitionBy=list(partition_by))
    return staged_df.sparkSession.read.schema(staged_df.schema).parquet(location)


def sink_json_create(
    df: DataFrame, location: str, keep_nulls: bool = True
) -> DataFrame:
    """Write UTF-8 JSON Lines to a new directory and read it back. Fails if the location exists."""
    df.write.json(location, mode="errorifexists", ignoreNullFields=not keep_nulls)
    return df.sparkSession.read.json(location, schema=df.schema, mode="FAILFAST")
