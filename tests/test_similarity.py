"""Test co-occurrence counts and similarity joins against brute-force results."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest

from linernotes.operators.cooccurrence import Baskets, nearest_items
from linernotes.operators.similarity import fuzzy_match_texts, jaccard_self_join
from tests.compare import assert_rows_equal, is_one_edit_apart, collect_sorted_rows
from tests.costs import stages_run

BASKET_SCHEMA = "basket int, items array<string>"


def make_skewed_baskets():
    """Build small baskets sharing a hot item, four large ones (two identical) and an empty one."""
    rng = Random(0)
    items = [f"i{n:02d}" for n in range(60)]
    small_baskets = [
        ["hot", *rng.sample(items[:25], rng.randrange(6))] for _ in range(70)
    ]
    large_baskets = [items, items, items[10:50], ["hot", *items[::2]]]
    return small_baskets + small_baskets[:5] + large_baskets + [[]]


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("strip", [10, 1_000])
def test_frequent_pairs_and_triples(spark, strip):
    rows = make_skewed_baskets()
    baskets = Baskets(
        spark.createDataFrame(list(enumerate(rows)), BASKET_SCHEMA), 4, strip
    )
    pairs_df = baskets.pairs()
    for itemsets_df, columns in ((pairs_df, "ab"), (baskets.triples(pairs_df), "abc")):
        result_df = baskets.describe(itemsets_df, *columns).select(
            "shared", *[f"item_{c}" for c in columns]
        )
        actual = [
            (sorted(items), support)
            for support, *items in collect_sorted_rows(result_df)
        ]
        assert_rows_equal(
            actual,
            [
                entry
                for entry in count_itemsets(rows, len(columns)).items()
                if entry[1] >= 4
            ],
        )


@pytest.mark.parametrize("strip", [10, 1_000])
def test_nearest_items_match_brute_force(spark, strip):
    rows = make_skewed_baskets()
    item_counts = Counter(item for basket in rows for item in basket)
    neighbours = {item: [] for item in item_counts}
    for (a, b), support in count_itemsets(rows, 2).items():
        if support >= 3:
            similarity = support / (item_counts[a] + item_counts[b] - support)
            neighbours[a].append((-similarity, b, support))
            neighbours[b].append((-similarity, a, support))
    expected = [
        (item, rank, neighbour, support, -neg_similarity)
        for item, candidates in neighbours.items()
        for rank, (neg_similarity, neighbour, support) in enumerate(
            sorted(candidates)[:3], 1
        )
    ]
    baskets_df = spark.createDataFrame(list(enumerate(rows)), BASKET_SCHEMA)
    assert_rows_equal(nearest_items(baskets_df, 3, 3, strip), expected)


def test_candidate_pairs_are_bounded_for_large_baskets(spark):
    items = [f"i{n:05d}" for n in range(20_000)]
    baskets_df = spark.createDataFrame(
        [(0, items), (1, items[1:]), (2, items[:-1])], BASKET_SCHEMA
    )
    assert Baskets(baskets_df, 3).pairs(nearest=10).count() < 11 * len(items)


def test_large_basket_pairs_are_not_shuffled(spark):
    rng = Random(3)
    rows = [[f"i{n}" for n in rng.sample(range(4_000), 400)] for _ in range(40)]
    baskets = Baskets(spark.createDataFrame(list(enumerate(rows)), BASKET_SCHEMA), 4)
    with stages_run(spark) as stages:
        pair_count = baskets.pairs().count()
    assert pair_count == sum(
        support >= 4 for support in count_itemsets(rows, 2).values()
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100_000


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_jaccard_self_join_threshold_is_inclusive(spark, threshold):
    rng = Random(2)
    sets = [set(rng.sample("abcdefghijkl", rng.randrange(1, 13))) for _ in range(90)]
    sets_df = spark.createDataFrame(
        [(n, list(s)) for n, s in enumerate(sets)], BASKET_SCHEMA
    )
    actual = collect_sorted_rows(
        jaccard_self_join(sets_df.toDF("set_id", "items"), threshold)
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert_rows_equal(
        [(min(a, b), max(a, b), *rest) for a, b, *rest in actual], expected
    )


def test_fuzzy_match_finds_single_edit_at_any_position(spark):
    short_texts = [
        "".join(chars)
        for length in range(3, 8)
        for chars in product("a😀", repeat=length)
    ]
    long_text = "".join(Random(3).choices("abc", k=3_000))
    texts = [
        *short_texts,
        long_text,
        long_text[1:],
        long_text[:-1] + "z",
        long_text[:1_700] + "z" + long_text[1_700:],
    ]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [
        (a, b, int(a != b))
        for a, b in product(texts, repeat=2)
        if a == b or (min(len(a), len(b)) >= 4 and is_one_edit_apart(a, b))
    ]
    assert_rows_equal(fuzzy_match_texts(texts_df, texts_df, 4), expected)
