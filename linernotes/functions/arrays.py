"""Column helpers for building, filtering and chunking arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.text import is_filled


def sorted_set(value: Column | str) -> Column:
    """Aggregate distinct non-null values into an ascending array. Strings sort by code point."""
    return F.sort_array(F.collect_set(value))


def ordered_list(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate values into an array in ascending ``order_by`` order, keeping nulls and duplicates."""
    entry = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]


def distinct_non_empty(values: Column) -> Column:
    """Deduplicate an array and drop null and empty elements."""
    return F.array_distinct(F.filter(values, is_filled))


def chunk_array(values: Column, size: int) -> Column:
    """Split an array into chunks of ``size`` elements. The last chunk may be shorter."""
    starts = F.when(
        F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(size))
    )
    return F.transform(starts, lambda start: F.slice(values, start, size))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown. Use as a top-level column.

    Spark inlines an expression into every filter pushed below it, but stops at a generator.
    """
    return F.explode(F.array(value))
