"""Exact similarity joins that compare only candidates sharing a blocking key."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.numbers import floor_div
from linernotes.operators.skew import prevent_broadcast, fan_out, skew_join
from linernotes.sources.scratch import materialise

_TEXT_SEGMENTS = 6


def jaccard_self_join(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of ``(set_id, items)`` rows with Jaccard similarity of at least ``threshold``.

    Returns ``(a, b, shared, similarity)`` once per pair. Uses prefix filtering (Xiao, Wang, Lin and
    Yu, 2008): with items sorted by ascending frequency, similar sets must have overlapping
    prefixes, so very frequent items rarely generate candidates.
    """

    def ceil_multiply(size: Column, ratio: Fraction) -> Column:
        return -floor_div(-size.cast("long") * ratio.numerator, ratio.denominator)

    set_items = sets.select("set_id", F.explode("items").alias("item"))
    frequencies = set_items.groupBy("item").agg(F.count("*").alias("sets"))
    items_by_frequency = F.sort_array(F.collect_list(F.struct("sets", "item")))["item"]
    sorted_sets = materialise(
        skew_join(set_items, frequencies, "item", "left")
        .groupBy("set_id")
        .agg(items_by_frequency.alias("items"))
    )

    def explode_prefix(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        size = F.size("items")
        prefix_length = (size - ceil_multiply(size, min_overlap_ratio) + 1).cast("int")
        return sorted_sets.select(
            F.col("set_id").alias(side),
            size.alias(f"size_{side}"),
            F.posexplode(F.slice("items", 1, prefix_length)).alias(
                f"skipped_{side}", "item"
            ),
        )

    overlap_ratio = threshold / (1 + threshold)
    size_a, size_b = F.col("size_a"), F.col("size_b")
    max_overlap = F.least(size_a - F.col("skipped_a"), size_b - F.col("skipped_b"))
    required_overlap = ceil_multiply(size_a + size_b, overlap_ratio)
    candidates = (
        skew_join(
            explode_prefix("a", 2 * overlap_ratio),
            prevent_broadcast(explode_prefix("b", threshold)),
            "item",
        )
        .filter((size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b"))))
        .filter(max_overlap >= required_overlap)
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    for side in ("a", "b"):
        candidates = skew_join(
            candidates, sorted_sets.toDF(side, f"items_{side}"), side, "left"
        )
    overlap = F.col("shared")
    return (
        candidates.withColumn(
            "shared", F.size(F.array_intersect("items_a", "items_b")).cast("long")
        )
        .filter(overlap >= required_overlap)
        .select(
            "a",
            "b",
            "shared",
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )


def _with_edit_keys(texts: DataFrame, column: str, min_length: int) -> DataFrame:
    """Deduplicate strings and generate their blocking keys.

    Two strings share a key if they are equal, or have at least ``min_length`` characters and edit
    distance 1. The shorter string is split into segments, one of which contains the edit, so the
    prefix and suffix around that segment are the same in both strings.
    """
    length = F.length(column)
    shorter_length = F.col("shorter")
    segment = F.col("segment")
    lengths = F.when(length > min_length, F.array(length, length - 1)).otherwise(
        F.array(length)
    )
    segments = F.sequence(
        F.lit(0), F.when(length < min_length, 0).otherwise(_TEXT_SEGMENTS - 1)
    )
    prefix_len = (shorter_length * segment / _TEXT_SEGMENTS).cast("int")
    suffix_len = shorter_length - (
        shorter_length * (segment + 1) / _TEXT_SEGMENTS
    ).cast("int")
    blocking_key = F.when(length < min_length, F.xxhash64(column)).otherwise(
        F.xxhash64(
            shorter_length,
            segment,
            F.left(column, prefix_len),
            F.right(column, suffix_len),
        )
    )
    return (
        fan_out(texts.toDF(column).distinct())
        .withColumn("shorter", F.explode(lengths))
        .withColumn("segment", F.explode(segments))
        .select(column, blocking_key.alias("key"))
    )


def fuzzy_match_texts(left: DataFrame, right: DataFrame, min_length: int) -> DataFrame:
    """Fuzzy-join two single-column DataFrames into distinct ``(left, right, distance)`` rows.

    Equal strings have distance 0. Strings of at least ``min_length`` characters also match at
    Levenshtein distance 1: a single insertion, deletion or substitution.
    """
    keyed_left = _with_edit_keys(left, "left", min_length)
    keyed_right = _with_edit_keys(right, "right", min_length)
    candidates = (
        skew_join(keyed_left, prevent_broadcast(keyed_right), "key")
        .drop("key")
        .distinct()
    )
    meets_min_length = F.least(F.length("left"), F.length("right")) >= min_length
    distance = F.col("distance")
    return candidates.withColumn("distance", F.levenshtein("left", "right", 1)).filter(
        (distance == 0) | ((distance == 1) & meets_min_length)
    )
