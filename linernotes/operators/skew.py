"""Partitioning and join helpers that mitigate skew from hot keys and row explosion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def fan_out(df: DataFrame, *keys: Column | str, at_least: int = 1) -> DataFrame:
    """Repartition before a step that multiplies rows or is expensive per row.

    Adaptive query execution sizes tasks by their input and would give such a step too few. Callers
    that know the workload size can set a minimum partition count with ``at_least``.
    """
    return df.repartition(max(get_shuffle_partitions(df.sparkSession), at_least), *keys)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive parsing, only if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates the size of exploded rows from their source arrays, which can be far too low.
    """
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A side just aggregated by the join key, as lookup tables
    usually are, doesn't qualify. Adding the key's hash to the join keys forces a new shuffle on
    both sides. A side that turns out to be small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    hashed_left, hashed_right = (
        side.withColumn(_KEY_HASH, key_hash) for side in (left, right)
    )
    return hashed_left.join(hashed_right, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)
