"""Artist co-occurrence in playlists and near-duplicate playlist detection."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.cooccurrence import Baskets, nearest_items
from linernotes.operators.similarity import jaccard_self_join
from linernotes.operators.skew import fan_out, skew_join
from linernotes.plans.harvest.playlists import distinct_credited_ids
from linernotes.sources.scratch import materialise, materialise_with_count


def _baskets(playlists: DataFrame) -> DataFrame:
    return playlists.select(
        F.col("playlist_id").alias("basket"), distinct_credited_ids().alias("items")
    )


def find_related_artists(
    playlists: DataFrame, min_shared: int = 3, limit: int = 10
) -> DataFrame:
    """Return each artist's nearest neighbours by Jaccard similarity of their playlist sets."""
    neighbours = nearest_items(_baskets(playlists), min_shared, limit)
    return neighbours.toDF("id", "rank", "related_id", "shared_playlists", "similarity")


def find_frequent_itemsets(playlists: DataFrame, min_support: int = 20) -> DataFrame:
    """Find artist pairs and triples in at least ``min_support`` playlists, with their lift."""
    non_empty, num_baskets = materialise_with_count(
        _baskets(playlists).filter(F.size("items") > 0)
    )
    baskets = Baskets(non_empty, min_support)

    def score_itemsets(itemsets: DataFrame, suffixes: str) -> DataFrame:
        ids = F.sort_array(F.array(*[f"item_{suffix}" for suffix in suffixes]))
        lift = F.col("shared") / num_baskets
        for suffix in suffixes:
            lift = lift / (F.col(f"baskets_{suffix}") / num_baskets)
        return baskets.describe(itemsets, *suffixes).select(
            ids[0].alias("id_a"),
            ids[1].alias("id_b"),
            F.coalesce(F.get(ids, 2), F.lit("")).alias("id_c"),
            F.lit(len(suffixes)).alias("set_size"),
            F.col("shared").alias("support"),
            lift.alias("lift"),
        )

    pairs = materialise(baskets.pairs())
    return score_itemsets(pairs, "ab").union(
        score_itemsets(baskets.triples(pairs), "abc")
    )


def find_near_duplicates(
    playlists: DataFrame, threshold: Fraction = Fraction(4, 5), min_artists: int = 5
) -> DataFrame:
    """Find all playlist pairs whose artist sets have a Jaccard similarity of ``threshold`` or more.

    Identical artist sets are deduplicated before comparison and only expanded into playlist pairs
    in the result.
    """
    artists = F.sort_array(distinct_credited_ids())
    hashed = materialise(
        playlists.select("playlist_id", artists.alias("items"))
        .filter(F.size("items") >= min_artists)
        .withColumn("set_id", F.unhex(F.sha2(F.to_json("items"), 256)))
    )
    set_counts = hashed.groupBy("set_id", "items").count()
    self_pairs = set_counts.filter(F.col("count") > 1).select(
        "set_id", "set_id", F.size("items"), F.lit(1.0)
    )
    set_pairs = jaccard_self_join(set_counts.drop("count"), threshold).union(self_pairs)
    playlist_lookup = hashed.select("set_id", "playlist_id")
    with_first = fan_out(
        skew_join(set_pairs, playlist_lookup.toDF("a", "first"), "a"), "first"
    )
    return (
        skew_join(with_first, playlist_lookup.toDF("b", "second"), "b")
        .filter((F.col("a") != F.col("b")) | (F.col("first") < F.col("second")))
        .select(
            F.least("first", "second").alias("playlist_a"),
            F.greatest("first", "second").alias("playlist_b"),
            F.col("shared").alias("shared_artists"),
            "similarity",
        )
    )
