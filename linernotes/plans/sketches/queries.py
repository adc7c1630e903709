"""Approximate queries over a directory of snapshot tables."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.sketches import estimates, jobs
from linernotes.sources.scratch import scratch_path
from linernotes.sources.tables import load_table, table_path


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct artists harvested per day, per week and overall."""
    messages_path = table_path(data_dir, "id_messages")
    return estimates.estimate_distinct_counts(
        jobs.sketch_days(spark, messages_path, scratch_path(spark, "days"))
    )


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent ids in the id topic, which are good candidates for caching."""
    return estimates.find_heavy_hitters(load_table(spark, data_dir, "id_messages"))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of follower counts per catalogue genre."""
    return estimates.estimate_follower_quantiles(
        load_table(spark, data_dir, "artist_catalog")
    )


def graph_id_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published ids as graph lookup candidates using only the stored Bloom filter."""
    graph_path = table_path(data_dir, "triples")
    bloom_filter = jobs.summarise_graph_ids(
        spark, graph_path, scratch_path(spark, "known")
    )
    return estimates.flag_known_ids(
        load_table(spark, data_dir, "id_messages"), bloom_filter
    )
