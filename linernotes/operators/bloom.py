"""A Bloom filter stored as a DataFrame, so it can be built and probed in parallel at any size.

All bits for a value are in one 64-bit word (Putze, Sanders and Singler, 2007). With four values
per word, the filter uses two bytes per value and has a false positive rate of about 1 in 250.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.numbers import floor_div
from linernotes.operators.skew import skew_join
from linernotes.sources.scratch import materialise_with_count

_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6
_WORDS_PER_BLOCK = 64


def _word_index(value_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(n_blocks * _WORDS_PER_BLOCK))


def _bit_mask(value_col: str) -> Column:
    digest = F.xxhash64(F.lit("bits"), value_col)
    positions = [
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_VALUE)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def build_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter over a column's values, as ``(blocks, block_no, words)`` rows."""
    values, count = materialise_with_count(df.select(value_col).distinct())
    n_blocks = count // (_VALUES_PER_WORD * _WORDS_PER_BLOCK) + 1
    words = values.groupBy(_word_index(value_col, n_blocks).alias("word_no")).agg(
        F.bit_or(_bit_mask(value_col)).alias("word")
    )
    words_by_offset = F.map_from_entries(
        F.collect_list(F.struct(F.col("word_no") % _WORDS_PER_BLOCK, "word"))
    )
    sparse = words.groupBy(
        floor_div(F.col("word_no"), _WORDS_PER_BLOCK).alias("block_no")
    ).agg(words_by_offset.alias("by_place"))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(_WORDS_PER_BLOCK - 1)),
        lambda offset: F.coalesce(F.try_element_at("by_place", offset), F.lit(0)),
    )
    return sparse.select(
        F.lit(n_blocks).cast("long").alias("blocks"), "block_no", dense.alias("words")
    )


def probe_filter(
    df: DataFrame, value_col: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false only if the value is definitely not in the filter."""
    first_block = bloom.select("blocks").first()
    n_blocks = first_block["blocks"] if first_block else 1
    words = bloom.select(
        "block_no", F.posexplode("words").alias("place", "_word")
    ).select(
        (F.col("block_no") * _WORDS_PER_BLOCK + F.col("place")).alias("_word_no"),
        "_word",
    )
    probes = df.withColumns(
        {"_word_no": _word_index(value_col, n_blocks), "_bits": _bit_mask(value_col)}
    )
    is_set = F.col("_word").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    return skew_join(probes, words, "_word_no", "left").select(
        *df.columns, is_set.alias(output_col)
    )
