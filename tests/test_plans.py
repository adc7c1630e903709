"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from linernotes.operators.cooccurrence import ordered_pairs
from linernotes.operators.groups import top_per_group
from linernotes.operators.skew import skew_join
from linernotes.operators.triples import triple_pattern
from linernotes.plans.enrich.biography import entity_eligibility_flags
from linernotes.plans.graph.snapshot import load_graph
from linernotes.plans.harvest.catalog import lookup_artists
from linernotes.plans.reports import queries as reports
from linernotes.plans.view import queries as view
from linernotes.sources.scratch import materialise
from linernotes.sources.tables import read_table, load_table, table_path


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, how):
    small_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS key"
    )
    lookup = skewed.groupBy("key").count()
    with settings(spark, small_thresholds):
        joined = skew_join(skewed, lookup, "key", how)
        assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_top_per_group_applies_limit_before_shuffle(spark):
    ranked = top_per_group(
        spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], [F.desc("id")], 3
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(ranked))


def test_artist_view_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    spark, sample_dir
):
    plan = get_physical_plan(view.artist_view(spark, sample_dir))
    assert not re.search(
        "images|external_urls|pseudonym|Python|Cartesian|NestedLoop", plan
    )


def test_artist_message_windows_are_chunked(spark, sample_dir):
    plan = get_physical_plan(reports.appearances_with_record_asof(spark, sample_dir))
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and all("_chunk" in window for window in windows)


def test_triple_pattern_prunes_partitions_and_pushes_down_filter(
    spark, tmp_path, awkward_dir
):
    load_graph(spark, table_path(awkward_dir, "triples"), str(tmp_path))
    humans = triple_pattern(read_table(spark, str(tmp_path), "triples"), "P31", "Q5")
    assert re.search(
        r"PartitionFilters: \[[^]]*P31.*PushedFilters: \[[^]]*Q5",
        get_physical_plan(humans),
    )


def test_artist_view_uses_six_shuffles(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(view.artist_view(spark, sample_dir)).count(
                "Exchange hashpartitioning"
            )
            == 6
        )


def is_filtered_before_shuffle(df):
    """Check whether a broadcast semi join filters the first file scan before any shuffle."""
    above_scan = get_physical_plan(df).partition("FileScan")[0]
    return re.search(
        "BroadcastHashJoin.*LeftSemi", above_scan.rpartition("Exchange")[2]
    )


def test_small_id_set_filters_graph_and_catalog_before_aggregation(spark, sample_dir):
    lookup_ids = materialise(spark.createDataFrame([("Q1", "a")], ["s", "id"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        assert is_filtered_before_shuffle(
            entity_eligibility_flags(
                load_table(spark, sample_dir, "triples"), lookup_ids
            )
        )
        catalog = load_table(spark, sample_dir, "artist_catalog")
        assert is_filtered_before_shuffle(lookup_artists(lookup_ids, catalog))


def test_pair_counts_are_partially_aggregated_before_shuffle(spark):
    baskets = spark.range(3).selectExpr("sequence(id, 900) AS items")
    plan = get_physical_plan(ordered_pairs(baskets, "items").groupBy("a", "b").count())
    assert re.search(r"Exchange hashpartitioning\(a#.*\n.*partial_count", plan)
