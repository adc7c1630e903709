"""Exact co-occurrence counts for pairs and triples of items in baskets.

Identical baskets are deduplicated and weighted. Equivalent items, which occur in exactly the same
baskets, are also counted once; this covers most items in very large baskets. Each remaining pair is
counted entirely by the task that owns its rarer item, so only baskets and frequent pairs are
shuffled.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import sorted_set
from linernotes.operators.groups import top_per_group
from linernotes.operators.skew import (
    prevent_broadcast,
    fan_out,
    skew_join,
    repartition_if_needed,
)
from linernotes.sources.scratch import materialise

# Pickle by value so executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_SIZE = 256

# Target input size of a pair-counting task, in tiles. A tile is a pair of chunks, and counts here
# as one input item for each pair of values in it.
_TILES_PER_BUCKET = 64


def ordered_pairs(
    df: DataFrame, array_col: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Explode each row into one row per pair ``a`` < ``b`` of its sorted array of distinct values.

    The array is split into chunks, and chunk pairs are distributed across tasks. This generates
    the pairs of a long array in parallel without shuffling the pairs themselves.
    """
    other_cols = [name for name in df.columns if name != array_col]

    def explode_offsets(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size(array_col), F.lit(chunk_size)))

    tiles = (
        df.filter(F.size(array_col) > 1)
        .withColumn("_left", explode_offsets(F.lit(1)))
        .withColumn("_right", explode_offsets(F.col("_left")))
        .withColumns(
            {side: F.slice(array_col, side, chunk_size) for side in ("_left", "_right")}
        )
        .drop(array_col)
    )
    return (
        fan_out(tiles, "_left", "_right")
        .withColumn("a", F.explode("_left"))
        .select(*other_cols, "a", F.explode("_right").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )


def _count_pairs_in_bucket(
    suffixes: pa.Table, num_buckets: int, min_support: int
) -> pa.Table:
    """Count the frequent pairs whose first item is in this bucket, one first item at a time."""
    arrays = suffixes["tail"].combine_chunks()
    items = arrays.flatten().to_numpy()
    ends = np.cumsum(arrays.value_lengths().to_numpy())
    weights = suffixes["weight"].to_numpy()
    owned_idx = np.flatnonzero(items % num_buckets == suffixes["lane"][0].as_py())
    owned_idx = owned_idx[np.argsort(items[owned_idx])]
    results = []
    for positions in np.split(owned_idx, np.flatnonzero(np.diff(items[owned_idx])) + 1):
        baskets = np.searchsorted(ends, positions, "right")
        lengths = ends[baskets] - positions - 1
        tail_idx = np.repeat(ends[baskets] - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        partners, inverse = np.unique(items[tail_idx], return_inverse=True)
        support = np.bincount(inverse, np.repeat(weights[baskets], lengths)).astype(
            np.int64
        )
        frequent = np.flatnonzero(support >= min_support)
        results.append(
            (
                np.full(len(frequent), items[positions[0]]),
                partners[frequent],
                support[frequent],
            )
        )
    return pa.table(
        [np.concatenate(parts) for parts in zip(*results)], ["a", "b", "shared"]
    )


def frequent_pairs(
    df: DataFrame, array_col: str, min_support: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return ``(a, b, shared)`` for pairs ``a`` < ``b`` with total ``weight`` >= ``min_support``.

    ``df`` must be materialised and hold sorted arrays of distinct integers. These are partitioned
    into buckets (the ``lane`` column). A bucket receives each array only once, as the suffix
    starting at the first value it owns, however many of the values it owns.
    """
    df = df.filter(F.size(array_col) > 1)
    size = F.size(array_col).cast("long")
    shuffle_size = (
        df.agg(F.sum(size * F.least(size, F.lit(chunk_size)))).first()[0] or 0
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        shuffle_size // (2 * _TILES_PER_BUCKET * chunk_size**2) + 1, cores
    )
    start = F.array_position("_lanes", F.col("lane")).cast("int")
    suffixes = (
        repartition_if_needed(df)
        .withColumn(
            "_lanes", F.transform(array_col, lambda x: (x % num_buckets).cast("int"))
        )
        .withColumn(
            "lane",
            F.explode(F.array_distinct(F.slice("_lanes", 1, F.size(array_col) - 1))),
        )
        .select(
            "lane", "weight", F.slice(array_col, start, F.size(array_col)).alias("tail")
        )
    )

    def count_pairs(bucket: pa.Table) -> pa.Table:
        return _count_pairs_in_bucket(bucket, num_buckets, min_support)

    bucketed = suffixes.repartitionById(num_buckets, "lane").groupBy("lane")
    return bucketed.applyInArrow(count_pairs, "a long, b long, shared long")


class Baskets:
    """Frequent itemset mining over ``(basket, items)`` rows with distinct items.

    An itemset is frequent if at least ``min_support`` baskets contain it. The ``items`` attribute
    lists the frequent items as ``(item_no, item, baskets)``; results refer to them by ``item_no``.
    """

    def __init__(
        self, baskets: DataFrame, min_support: int, chunk_size: int = CHUNK_SIZE
    ) -> None:
        self.min_shared = min_support
        self.strip = chunk_size
        basket_items = baskets.select("basket", F.explode("items").alias("item"))
        hashes = [
            F.bit_xor(F.xxhash64("basket", F.lit(seed))).alias(seed) for seed in "ab"
        ]
        digest = F.struct(*hashes)
        frequent_items = (
            basket_items.groupBy("item")
            .agg(F.count("*").alias("baskets"), digest.alias("digest"))
            .filter(F.col("baskets") >= min_support)
        )
        # Number items by ascending support. Equivalent items are represented by their lowest
        # number, ``first_twin``.
        by_support = frequent_items.orderBy("baskets", "item")
        numbered = materialise(
            by_support.withColumn("item_no", F.monotonically_increasing_id())
        )
        canonical = numbered.groupBy("digest").agg(F.min("item_no").alias("first_twin"))
        self._twins = materialise(
            skew_join(numbered, canonical, "digest", "left").drop("digest")
        )
        self.items = self._twins.select("item_no", "item", "baskets")
        self._baskets = materialise(
            skew_join(basket_items, self._twins, "item", "left")
            .groupBy("basket")
            .agg(
                sorted_set("item_no").alias("item_nos"),
                sorted_set("first_twin").alias("firsts"),
            )
            .groupBy("item_nos", "firsts")
            .agg(F.count("*").alias("weight"))
            .withColumn("basket", F.monotonically_increasing_id())
        )

    def _members(self, baskets: DataFrame, item_col: str) -> DataFrame:
        return baskets.select("basket", "weight", F.explode("item_nos").alias(item_col))

    def _holding(self, pairs: DataFrame, baskets: DataFrame) -> DataFrame:
        """Find the baskets containing each pair, starting from those containing its rarer item."""
        return self._extend(
            self._members(fan_out(baskets, "basket"), "a"), pairs, baskets, "b"
        )

    def _extend(
        self, matches: DataFrame, itemsets: DataFrame, baskets: DataFrame, item_col: str
    ) -> DataFrame:
        """Given baskets matching an itemset except for ``item_col``, keep those matching it all."""
        keys = [column for column in itemsets.columns if column != item_col]
        items = prevent_broadcast(self._members(baskets, item_col))
        return skew_join(matches, itemsets, keys).join(
            items, ["basket", item_col], "left_semi"
        )

    def pairs(self, nearest: int | None = None) -> DataFrame:
        """Return ``(a, b, shared)`` for the frequent pairs, where ``a`` is the rarer item.

        If ``nearest`` is set, a pair may be omitted when it cannot rank in the top ``nearest`` by
        similarity for either item. Ties go to the smaller item.
        """
        weighted = self._baskets.select("firsts", "weight")
        canonical_pairs = frequent_pairs(
            weighted, "firsts", self.min_shared, self.strip
        )
        item_mapping = self._twins.select("first_twin", "item_no")
        non_canonical = self._twins.filter(F.col("item_no") != F.col("first_twin"))
        equivalent_pairs = non_canonical.select(
            "first_twin", "first_twin", "baskets"
        ).distinct()
        counts = materialise(canonical_pairs.union(equivalent_pairs))

        def expand_pairs(left_items: DataFrame, right_items: DataFrame) -> DataFrame:
            with_left = skew_join(counts, left_items.toDF("a", "left"), "a")
            return (
                skew_join(with_left, right_items.toDF("b", "right"), "b")
                .filter((F.col("a") != F.col("b")) | (F.col("left") < F.col("right")))
                .select(F.least("left", "right"), F.greatest("left", "right"), "shared")
                .toDF("a", "b", "shared")
            )

        if nearest is None:
            return expand_pairs(item_mapping, item_mapping)
        # Equivalent items always tie on similarity, so only the first few can be nearest neighbours.
        ranked = top_per_group(item_mapping, ["first_twin"], ["item_no"], nearest + 1)
        top_items = materialise(ranked.drop("rank"))
        other_items = item_mapping.join(top_items, item_mapping.columns, "left_anti")
        return expand_pairs(top_items, item_mapping).union(
            expand_pairs(other_items, top_items)
        )

    def triples(self, pairs: DataFrame) -> DataFrame:
        """Return ``(a, b, c, shared)`` for the frequent triples, given all the frequent pairs.

        Uses Apriori pruning: only triples whose three pairs are frequent are counted (Agrawal and
        Srikant, 1994).
        """
        pairs = pairs.select("a", "b")
        paths = skew_join(pairs, pairs.toDF("b", "c"), "b")
        candidates = materialise(
            skew_join(paths, pairs.toDF("a", "c"), ["a", "c"], "left_semi")
        )
        pair_baskets = self._holding(
            candidates.select("a", "b").distinct(), self._baskets
        )
        triple_baskets = self._extend(pair_baskets, candidates, self._baskets, "c")
        counts = triple_baskets.groupBy("a", "b", "c").agg(
            F.sum("weight").alias("shared")
        )
        return counts.filter(F.col("shared") >= self.min_shared)

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """For each column ``x`` of item numbers, add ``item_x`` and its support ``baskets_x``."""
        for name in columns:
            item_lookup = self.items.toDF(name, f"item_{name}", f"baskets_{name}")
            df = skew_join(df, item_lookup, name, "left")
        return df


def nearest_items(
    baskets: DataFrame, min_support: int, limit: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each item's nearest neighbours as ``(item, rank, partner, shared, similarity)``.

    Uses Jaccard similarity: the number of baskets with both items over the number with either.
    """
    prepared = Baskets(baskets, min_support, chunk_size)
    pairs = prepared.describe(prepared.pairs(nearest=limit), "a", "b")
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("shared")
    directions = [
        F.struct(F.col(item).alias("item"), F.col(partner).alias("partner"))
        for item, partner in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    scored = pairs.select(
        F.inline(F.array(*directions)),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )
    ranked = top_per_group(scored, ["item"], [F.desc("similarity"), "partner"], limit)
    return ranked.select("item", "rank", "partner", "shared", "similarity")
