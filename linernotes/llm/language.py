"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Each language has a Bloom filter of its n-grams, and all filters share the same hash functions. Each
slot is stored as a bitmask with one bit per language, so ANDing an n-gram's slots gives every
language whose filter contains it. Hits are counted per language and corrected for false positives,
and the language with the most hits is predicted.

An n-gram is added to a language's filter only if it meets a minimum relative frequency. This bounds
the filter size regardless of corpus size, while the counts still cover all training documents.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.texts import (
    FRAGMENT_BYTES,
    normalise_to_bytes,
    long_id,
    mix,
    apply_text_udf,
    batch_slices,
    clean_utf8_text,
)
from linernotes.sources.scratch import materialise

UNDETERMINED = "und"
ORDERS = (3, 5)
# Minimum relative frequency of an n-gram. Caps each language at 1 / LEAST_SHARE n-grams.
LEAST_SHARE = 2e-6
# Quotations leak common n-grams into every language. Exclude an n-gram from a language if its
# relative frequency in another language is higher by more than this factor.
DOMINANCE = 4
# At one bit per language per slot, this caps the filter at 128 MB.
MOST_LANGUAGES = 256

_SLOT_BITS = 22
_HASHES = 2
_GRAM_BITS = 8 * max(ORDERS)
_COUNTS_HELD = 1 << 20
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


class LanguageFilter(NamedTuple):
    """Language labels, their false-positive rates, and one row of bitmasks per eight languages."""

    languages: list[str]
    false_positive_rates: np.ndarray
    masks: np.ndarray


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded n-grams of the normalised texts in bounded chunks, with per-text counts."""
    data, offsets = normalise_to_bytes(texts)
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    for order in ORDERS:
        is_valid_start = np.ones(len(data), bool)
        for distance_from_end in range(1, order):
            is_valid_start[
                np.maximum(offsets[1:] - distance_from_end, offsets[:-1])
            ] = False
        ends = np.maximum(offsets[1:] - order + 1, offsets[:-1])
        for start, stop in pairwise([*range(0, len(data), FRAGMENT_BYTES), len(data)]):
            grams = windows[start:stop] & np.uint64((1 << 8 * order) - 1)
            yield grams[is_valid_start[start:stop]], ends.clip(start, stop) - offsets[
                :-1
            ].clip(start, stop)


def _hash_to_slots(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mix(grams).view(np.int64)
    return [hashes >> i * _SLOT_BITS & (1 << _SLOT_BITS) - 1 for i in range(_HASHES)]


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by("key", use_threads=False)
    return groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts, keyed by the language index and n-gram packed into one integer."""
    buffered_counts: list[pa.Table] = []
    for batch in batches:
        for chunk in batch_slices(batch["text"]):
            prefixes = batch["number"][chunk].to_numpy() << _GRAM_BITS
            for grams, grams_per_text in _extract_ngrams(batch["text"][chunk]):
                keys = grams.view(np.int64) | np.repeat(prefixes, grams_per_text)
                buffered_counts.append(
                    pa.table(
                        np.unique(keys, return_counts=True), names=["key", "count"]
                    )
                )
            if sum(map(len, buffered_counts)) > _COUNTS_HELD:
                buffered_counts = [_sum_counts(buffered_counts)]
                if len(buffered_counts[0]) > _COUNTS_HELD // 2:
                    yield from buffered_counts.pop().to_batches()
    if buffered_counts:
        yield from _sum_counts(buffered_counts).to_batches()


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _SLOT_BITS, bool)
    bits[np.concatenate(_hash_to_slots(grams["gram"].to_numpy().view(np.uint64)))] = (
        True
    )
    return pa.table(
        {"number": grams["number"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def train_language_filter(docs: DataFrame) -> LanguageFilter:
    """Train on the ``text`` of every row with a non-null ``lang``. Duplicate rows each count."""
    examples_df = docs.select(
        F.col("lang").cast("string"), clean_utf8_text().alias("text")
    )
    labelled_df = examples_df.filter(F.col("lang").isNotNull())
    lang_rows = (
        labelled_df.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect()
    )
    languages = sorted(lang for (lang,) in lang_rows)
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"a filter holds at most {MOST_LANGUAGES} languages")
    lang_index_col = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    counts_df = materialise(
        labelled_df.select(lang_index_col.alias("number"), "text")
        .mapInArrow(_count_ngrams, "key long, count long")
        .groupBy(
            F.shiftright("key", _GRAM_BITS).alias("number"),
            F.col("key").bitwiseAND((1 << _GRAM_BITS) - 1).alias("gram"),
        )
        .agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("number").agg(F.sum("count").alias("total"))
    selected_grams_df = (
        counts_df.join(F.broadcast(totals_df), "number")
        .withColumn("share", F.col("count") / F.col("total"))
        .filter(F.col("share") >= LEAST_SHARE)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") * DOMINANCE >= F.col("greatest"))
        .select("number", "gram")
    )
    fp_rates = np.zeros(len(languages))
    masks = np.zeros(((len(languages) + 7) // 8, 1 << _SLOT_BITS), np.uint8)
    filters_df = selected_grams_df.groupBy("number").applyInArrow(
        _build_bloom_filter, "number long, bits binary"
    )
    for lang_index, packed_bits in filters_df.collect():
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        masks[lang_index // 8] |= bits << lang_index % 8
        fp_rates[lang_index] = bits.mean() ** _HASHES
    return LanguageFilter(languages, fp_rates, masks)


def _estimate_match_rates(model: LanguageFilter, texts: pa.Array) -> np.ndarray:
    """Estimate the fraction of each text's n-grams in each language, corrected for false positives."""
    hits = np.zeros((len(texts), len(model.masks), 8))
    totals = np.zeros(len(texts))
    for grams, grams_per_text in _extract_ngrams(texts):
        slots, bin_offsets = _hash_to_slots(grams), np.repeat(
            np.arange(len(texts)) * 256, grams_per_text
        )
        for group_index, masks in enumerate(model.masks):
            match_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
            histogram = np.bincount(
                bin_offsets + match_masks, minlength=len(texts) * 256
            )
            hits[:, group_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
        totals += grams_per_text
    fp_rates = model.false_positive_rates
    hit_rates = (
        hits.reshape(len(texts), -1)[:, : len(fp_rates)]
        / np.maximum(totals, 1)[:, None]
    )
    return ((hit_rates - fp_rates) / (1 - fp_rates)).clip(0, 1)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, using only that row's full text.

    ``score`` is the fraction of the text's n-grams that match the language, corrected for false
    positives. Ties go to the language that sorts first. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model has no languages.
    """
    if not model.languages:
        return docs.select(
            long_id(), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageFilter(*broadcast_model.value)
        scores = _estimate_match_rates(local_model, texts)
        has_letters = pc.match_substring_regex(texts, r"\pL")
        predicted_langs = pa.array(local_model.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letters, predicted_langs, UNDETERMINED),
                pc.if_else(has_letters, scores.max(1), 0.0),
            ],
            ["lang_pred", "score"],
        )

    prediction = apply_text_udf(predict, "lang_pred string, score double").alias(
        "prediction"
    )
    return docs.select(long_id(), prediction).select("doc_id", "prediction.*")
