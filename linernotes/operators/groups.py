"""Per-group deduplication and top-N selection. Every operator reduces groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_record_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Nulls are not filled from other rows."""
    value_cols = [name for name in df.columns if name not in keys]
    last_record = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(last_record.alias("_last")).select(*keys, "_last.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Spark also applies a ``row_number`` limit in each map task, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``."""
    return top_per_group(df, keys, order_by, 1).drop("rank")
