"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from linernotes.operators.bloom import build_filter, probe_filter
from linernotes.plans.harvest.sql import RECORDS_CTE
from linernotes.plans.sketches import estimates, queries
from linernotes.sources.files import sink_parquet_overwrite
from tests.compare import fetch_rows, collect_sorted_rows

DISTINCT_IDS = """
SELECT level,
       if(level = 'all', 'all', date_trunc(replace(level, 'all', 'day'), sent_at)::DATE::TEXT),
       count(DISTINCT msg_value)
FROM (SELECT *, unnest(['day', 'week', 'all']) AS level FROM id_messages WHERE msg_value <> '')
GROUP BY ALL"""

GENRE_FOLLOWERS = f"""
WITH {RECORDS_CTE}
SELECT genre, list(total ORDER BY total)
FROM (SELECT DISTINCT id, unnest(genres) AS genre, followers.total AS total FROM records)
WHERE genre <> '' AND total IS NOT NULL GROUP BY genre"""

KNOWN_IDS = """
SELECT DISTINCT msg_value, msg_value IN (SELECT o FROM triples WHERE p = 'P1902')
FROM id_messages WHERE msg_value <> ''"""


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimated = collect_sorted_rows(queries.approx_distinct_artists(spark, data_dir))
    exact = {
        (level, period): count
        for level, period, count in fetch_rows(data_dir, DISTINCT_IDS)
    }
    assert {row[:2]: row[2] for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        artist_id for artist_id, n in exact_counts.items() if n >= 0.002 * total
    } <= {row[0] for row in actual}
    for artist_id, estimated_count, reported_total in actual:
        assert exact_counts[artist_id] >= 0.001 * total and reported_total == total
        assert abs(estimated_count - exact_counts[artist_id]) <= max(1, 0.0005 * total)


def test_finds_all_heavy_hitters(spark, data_dir):
    counts_sql = (
        "SELECT msg_value, count(*) FROM id_messages WHERE msg_value <> '' GROUP BY ALL"
    )
    actual = collect_sorted_rows(queries.approx_heavy_artists(spark, data_dir))
    assert_heavy_hitters(actual, dict(fetch_rows(data_dir, counts_sql)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "string(CASE WHEN id % 3 = 0 THEN -floor(sqrt(id)) % 400 ELSE id END) AS msg_value"
    messages_df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        value_expr, "now() AS sent_at"
    )
    actual = collect_sorted_rows(estimates.find_heavy_hitters(messages_df))
    assert actual
    assert_heavy_hitters(
        actual, dict(collect_sorted_rows(messages_df.groupBy("msg_value").count()))
    )


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    followers = dict(fetch_rows(data_dir, GENRE_FOLLOWERS))
    actual = collect_sorted_rows(queries.approx_follower_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        genre: len(v) for genre, v in followers.items()
    }
    for genre, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(followers[genre], value),
                bisect_right(followers[genre], value),
            )
            assert any(
                abs(rank + 1 - probability * count) <= 0.005 * count + 1
                for rank in ranks
            )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    is_known = dict(fetch_rows(data_dir, KNOWN_IDS))
    passed = dict(collect_sorted_rows(queries.graph_id_prefilter(spark, data_dir)))
    false_positive_flags = [passed[key] for key in is_known if not is_known[key]]
    assert passed.keys() == is_known.keys() and all(
        passed[key] for key in is_known if is_known[key]
    )
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_stored_bloom_filter_meets_size_and_error_bounds(spark, tmp_path, count):
    values_df = spark.range(100_000).select(
        "id", F.col("id").cast("string").alias("value")
    )
    is_known = F.col("id") < count
    bloom_df = sink_parquet_overwrite(
        build_filter(values_df.filter(is_known), "value"), str(tmp_path)
    )
    passed_df = probe_filter(values_df, "value", bloom_df, "passed").filter("passed")
    true_positives, false_positives = passed_df.agg(
        F.count_if(is_known), F.count_if(~is_known)
    ).first()
    assert true_positives == count and false_positives < 0.01 * (100_000 - count)
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) <= 4 * count + 4_096
