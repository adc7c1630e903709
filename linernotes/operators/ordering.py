"""Running aggregates, row numbers and batches over ordered groups of any size.

A plain window sorts a whole group in one task. These operators split each group into ordered chunks
and aggregate each chunk to one row. A small window over those rows computes the carry-over from
other chunks, which is then combined with a second window within the chunk.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.arrays import ordered_list
from linernotes.functions.numbers import floor_div
from linernotes.sources.scratch import materialise

ROWS_PER_CHUNK = 16_384
# monotonically_increasing_id() stores the row offset within a partition in its low 33 bits.
IDS_PER_PARTITION = 1 << 33

_CHUNK_COLUMN = "_chunk"


class Ordering(NamedTuple):
    """A window specification: non-null grouping keys ``by`` and ascending sort keys ``order``.

    ``chunk`` must be non-decreasing in the sort order. If omitted, a distributed sort assigns
    chunks of bounded size, at the cost of materialising the rows once.
    """

    by: Sequence[str]
    order: Sequence[Column | str]
    chunk: Column | None = None


def serial_chunk(serial_col: str) -> Column:
    """Assign chunks of bounded size for an ordering whose first sort key is a unique integer."""
    return floor_div(F.col(serial_col), ROWS_PER_CHUNK)


class RunningAggregate(NamedTuple):
    """An aggregate over the rows of a group that either precede or follow the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[Column | str], Column] = F.asc

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        """Apply the aggregate to ``value`` as a window function."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def rows_before() -> RunningAggregate:
    """Build a running count of the preceding rows, which is the 0-based row number."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def _with_chunk_id(df: DataFrame, ordering: Ordering) -> DataFrame:
    if ordering.chunk is not None:
        return df.withColumn(_CHUNK_COLUMN, ordering.chunk)
    # A sort picks its range boundaries by sampling, so materialise the chunks before reading twice.
    chunk_id = floor_div(F.monotonically_increasing_id(), ROWS_PER_CHUNK)
    return materialise(
        df.orderBy(*ordering.by, *ordering.order).withColumn(_CHUNK_COLUMN, chunk_id)
    )


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, named after its keyword."""
    chunked = _with_chunk_id(df, ordering)
    chunk_key = [*ordering.by, _CHUNK_COLUMN]
    carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    chunk_totals = chunked.groupBy(*chunk_key).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in carry_aggs.items()]
    )
    carry_over = chunk_totals.withColumns(
        {
            name: agg.over(F.col(name), ordering.by, [_CHUNK_COLUMN])
            for name, agg in carry_aggs.items()
        }
    )
    result_cols = [
        agg.combine(
            F.col(carry_col), agg.over(agg.value, chunk_key, ordering.order)
        ).alias(name)
        for carry_col, (name, agg) in zip(carry_aggs, aggregates.items())
    ]
    return chunked.join(carry_over, chunk_key, "left").select(*df.columns, *result_cols)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row number using a single distributed sort.

    Only the row count of each sorted partition is collected to the driver.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition = floor_div(F.col(name), IDS_PER_PARTITION)
    offset = F.col(name) % IDS_PER_PARTITION
    sizes = Counter(dict(sorted_df.groupBy(partition).count().collect()))
    partition_starts = accumulate(
        (sizes[i] for i in range(max(sizes, default=0))), initial=0
    )
    return sorted_df.withColumn(
        name, F.lit(list(partition_starts))[partition.cast("int")] + offset
    )


def fixed_size_batches(
    df: DataFrame, ordering: Ordering, value_col: str, batch_size: int
) -> DataFrame:
    """Split each group into ``(batch_no, values)`` of ``batch_size``; the last may be shorter."""
    numbered = with_running_aggregates(df, ordering, _position=rows_before())
    batch_no = floor_div(F.col("_position"), batch_size).alias("batch_no")
    return numbered.groupBy(*ordering.by, batch_no).agg(
        ordered_list(value_col, "_position").alias("values")
    )
