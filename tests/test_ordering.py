"""Tests for running aggregates, batching and as-of joins across chunks, against pure Python."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from linernotes.operators.asof import asof_join
from linernotes.operators.ordering import (
    Ordering,
    fixed_size_batches,
    max_before,
    min_after,
    rows_before,
    serial_chunk,
    sum_before,
    with_position,
    with_running_aggregates,
)
from tests.awkward import START
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("by_ranges", [False, True])
def test_running_aggregates_span_chunk_boundaries(spark, by_ranges):
    rng = Random(0)
    serials = sorted(rng.sample(range(-90_000, 90_000), 120))
    rows = [
        (rng.choice("aaab"), n, rng.choice([None, None, -4, 1, 9])) for n in serials
    ]
    result = with_running_aggregates(
        spark.createDataFrame(rows, "group string, serial long, value long"),
        Ordering(["group"], ["serial"], None if by_ranges else serial_chunk("serial")),
        position=rows_before(),
        total=sum_before(F.col("value")),
        highest=max_before(F.col("value")),
        lowest=min_after(F.col("value")),
    )

    def compute_expected(group, serial):
        preceding = [v for g, n, v in rows if g == group and n < serial]
        following = [
            v for g, n, v in rows if g == group and n > serial and v is not None
        ]
        non_null = [v for v in preceding if v is not None]
        return (
            len(preceding),
            sum(non_null),
            max(non_null, default=None),
            min(following, default=None),
        )

    assert_rows_equal(result, [(*row, *compute_expected(*row[:2])) for row in rows])


@pytest.mark.parametrize("count", [0, 200_000])
def test_positions_are_consecutive_across_sorted_partitions(spark, count):
    df = spark.range(count).withColumn(
        "ballast", F.sha2(F.col("id").cast("string"), 256)
    )
    indexed = with_position(df, [F.desc("id")], "position")
    assert indexed.filter(F.col("position") + F.col("id") == count - 1).count() == count
    assert not count or len(indexed.inputFiles()) > 1


def test_only_last_batch_is_partial(spark):
    serials = list(range(0, 375_000, 1_000))
    df = spark.createDataFrame(
        [("a", n) for n in reversed(serials)], "group string, serial long"
    )
    ordering = Ordering(["group"], ["serial"], serial_chunk("serial"))
    expected = [
        ("a", batch_no, serials[60 * batch_no : 60 * batch_no + 60])
        for batch_no in range(7)
    ]
    assert_rows_equal(fixed_size_batches(df, ordering, "serial", 60), expected)


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_nearest_record_regardless_of_time_gap(spark, direction):
    rng = Random(1)
    timestamps = [
        START + timedelta(minutes=m) for m in (0, 9, 10, 11, 70, 5_000, 5_001, 90_000)
    ]
    probes = [
        (key, probe_ts, n) for n in range(2) for key in "abc" for probe_ts in timestamps
    ]
    records = [(rng.choice("ab"), rng.choice(timestamps[1:-1]), n) for n in range(9)]
    joined = asof_join(
        spark.createDataFrame(probes, "key string, at timestamp, copy int"),
        spark.createDataFrame(records, "key string, at timestamp, number int"),
        "key",
        "at",
        direction,
    )

    def find_nearest(key, probe_ts):
        candidates = [
            (ts, number) for record_key, ts, number in records if record_key == key
        ]
        if direction == "backward":
            return max(
                (r for r in candidates if r[0] <= probe_ts), default=(None, None)
            )[1]
        return min((r for r in candidates if r[0] >= probe_ts), default=(None, None))[1]

    expected = [(*probe, find_nearest(*probe[:2])) for probe in probes]
    assert_rows_equal(joined.select("key", "at", "copy", "match.number"), expected)
