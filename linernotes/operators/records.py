"""Reshaping and deduplicating records whose full schema is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns`` and sort the rest by name, so column order doesn't depend on the source."""
    remaining_cols = sorted(name for name in df.columns if name not in columns)
    return df.select(
        *["`{}`".format(name.replace("`", "``")) for name in remaining_cols]
    )


def dedup_projected(df: DataFrame, drop_cols: Sequence[str] = ()) -> DataFrame:
    """Drop ``drop_cols`` and deduplicate on all remaining columns, including nested values."""
    return drop_columns(df, drop_cols).distinct()


def extract_struct_field(df: DataFrame, column: str, field: str) -> DataFrame:
    """Replace a struct column with one of its fields, keeping the column's name and position."""
    return df.withColumn(column, F.col(column)[field])


def skip_empty_payloads(df: DataFrame, column: str) -> DataFrame:
    """Filter out rows where the string or array column is null or empty."""
    if isinstance(df.schema[column].dataType, ArrayType):
        return df.filter(F.size(column) > 0)
    return df.filter(F.col(column) != "")
