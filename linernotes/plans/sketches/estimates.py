"""Approximate distinct counts, heavy hitters, quantiles and membership using mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import distinct_non_empty
from linernotes.functions.dates import utc_day, week_start
from linernotes.operators.bloom import probe_filter
from linernotes.operators.records import skip_empty_payloads
from linernotes.plans.harvest.catalog import follower_total, get_latest_records

# 2^14 registers take at most 16 KB and have a standard error below 1 percent.
_LOG_REGISTERS = 14
# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256
# The count error of a frequent-items sketch with n counters is at most this factor * rows / n.
_COUNTER_ERROR = 3.5


def _extract_ids(id_messages: DataFrame) -> DataFrame:
    non_empty = skip_empty_payloads(id_messages, "msg_value")
    return non_empty.select(F.col("msg_value").alias("id"), "sent_at")


def build_daily_sketches(id_messages: DataFrame) -> DataFrame:
    """Return ``(day, sketch)`` with a HyperLogLog sketch of the ids sent on each UTC day."""
    by_day = _extract_ids(id_messages).groupBy(utc_day(F.col("sent_at")).alias("day"))
    return by_day.agg(F.hll_sketch_agg("id", _LOG_REGISTERS).alias("sketch"))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct id counts from ``build_daily_sketches`` output."""
    periods = F.create_map(
        *(F.lit("day"), F.col("day").cast("string")),
        *(F.lit("week"), week_start(F.col("day")).cast("string")),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ids")
    by_period = sketches.select(F.explode(periods).alias("level", "period"), "sketch")
    overall = sketches.select(F.lit("all"), F.lit("all"), estimate)
    return by_period.groupBy("level", "period").agg(estimate).union(overall)


def find_heavy_hitters(
    id_messages: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find the ids that account for at least ``min_share`` of all deliveries.

    Counts are accurate to within ``error`` times the total. Ids up to ``2 * error`` below
    ``min_share`` may be returned as false positives.
    """
    num_counters = math.ceil(_COUNTER_ERROR / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("id"), F.lit(num_counters)
    )
    partial_sketches = (
        _extract_ids(id_messages)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
    )
    # Group by a constant so empty input yields no rows; Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return merged.select(F.inline(top_items).alias("id", "deliveries"), "total").filter(
        F.col("deliveries") >= (min_share - error) * F.col("total")
    )


def estimate_follower_quantiles(
    catalog: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile follower counts per catalogue genre."""
    records = get_latest_records(catalog, follower_total(), "genres").dropna(
        subset="followers"
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "followers", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    return (
        records.select(
            F.explode(distinct_non_empty(F.col("genres"))).alias("genre"), "followers"
        )
        .groupBy("genre")
        .agg(
            F.count("*").alias("artists"),
            *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )


def flag_known_ids(id_messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return ``(id, maybe_known)`` per distinct published id, using a Bloom filter of known ids."""
    return probe_filter(
        _extract_ids(id_messages).select("id").distinct(),
        "id",
        bloom_filter,
        "maybe_known",
    )
