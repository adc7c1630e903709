"""Materialise intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss and truncates lineage. Unlike an RDD checkpoint, it is
also columnar and exposes its actual size to the optimiser, which keeps size estimates accurate in
iterative plans.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linernotes.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linernotes-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    return f"{_get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes until exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def owned_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a cleanup function that deletes the tables materialised within this context."""
    table_paths: list[str] = []

    def delete_tables() -> None:
        while table_paths:
            fs, path = filesystem.resolve_hadoop_path(spark, table_paths.pop())
            fs.delete(path, True)

    token = _scoped_paths.set(table_paths)
    try:
        yield delete_tables
    finally:
        _scoped_paths.reset(token)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised within this context on exit."""
    with owned_tables(spark) as delete_tables:
        try:
            yield
        finally:
            delete_tables()


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back to avoid recomputation."""
    path = scratch_path(rows.sparkSession, "table")
    rows.write.option(_SUCCESS_MARKER, False).parquet(path)
    _scoped_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialise the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialised_df = materialise(rows.observe(observation, metric.alias("measure")))
    return materialised_df, observation.get["measure"]


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the DataFrame and count its rows in the same pass."""
    return materialise_with_metric(rows, F.count("*"))
