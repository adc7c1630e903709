"""As-of join: match each row to the nearest record in time with the same key."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.ordering import (
    Ordering,
    max_before,
    min_after,
    with_running_aggregates,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    time_col: str,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Add a ``match`` struct to each left row: the nearest right row with the same key, or null.

    ``key_col`` and ``time_col`` must be non-null on both sides. A backward join finds the latest
    right row at or before the left row; a forward join finds the earliest at or after it. Ties on
    time are broken by the other columns in order: largest for backward, smallest for forward.

    Both sides are unioned into one timeline per key, which avoids a many-to-many join.
    """
    value_cols = [name for name in right.columns if name not in (key_col, time_col)]
    timeline = left.unionByName(
        right.select(
            key_col, time_col, F.struct(time_col, *value_cols).alias("_record")
        ),
        allowMissingColumns=True,
    )
    record = F.col("_record")
    if direction == "backward":
        nearest = max_before(record)
        tiebreaker = record.isNull()
    else:
        nearest = min_after(record)
        tiebreaker = record.isNotNull()
    # The hash allows left rows with the same key and time to be split across chunks.
    ordering = Ordering([key_col], [time_col, tiebreaker, F.xxhash64(*left.columns)])
    matched = with_running_aggregates(timeline, ordering, match=nearest)
    return matched.filter(record.isNull()).select(*left.columns, "match")
