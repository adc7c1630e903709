"""Benchmark decontamination using fuzzy matching on word-level edit distance.

An item allowed k edits is split into k + 1 pieces, so every occurrence contains at least one piece
unchanged (Wu and Manber, 1992). Exact piece matches are found by hashing, and the surrounding words
are verified with bit-parallel edit distance (Myers, 1999). There are no false negatives.

Matching ignores case and punctuation. The benchmark is broadcast in size-bounded blocks, and the
corpus is scanned map-side once per block. A single block requires no shuffle of the corpus.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.texts import (
    concatenated_ranges,
    long_id,
    apply_text_udf,
    clean_utf8_text,
    word_hashes,
)
from linernotes.operators.skew import skew_join
from linernotes.sources.scratch import materialise

ERROR_PERCENT = 20
LEAST_WORDS = 5
PASSAGE_WORDS = 10
BLOCK_BYTES = 32 << 20

# An n-gram of this length that exceeds this count within a block is benchmark template text.
_PHRASE_WORDS, _MOST_REPEATS = 4, 32
_LEAST_OWN_WORDS_PER_PIECE = 2
_HITS_PER_BATCH = 1 << 16
_CHAIN = np.uint64(0xD6E8FEB86659FD93)
_SIEVE_BITS_PER_PIECE = 3
_LEAST_SIEVE_BITS = 20
_MATCHES = "array<struct<distance: long, item_id: long>>"
_MATCHES_TYPE = pa.list_(pa.struct({"distance": pa.int64(), "item_id": pa.int64()}))

# An item's index in the benchmark and its id, which may be null or duplicated.
BenchmarkItem = tuple[int, int | None]


class PieceIndex(NamedTuple):
    """Search index for a block of patterns: their word hashes and their pieces, sorted by hash."""

    items: list[BenchmarkItem]
    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    piece_lengths: list[int]
    piece_hashes: np.ndarray
    piece_patterns: np.ndarray
    piece_starts: np.ndarray
    sieve: np.ndarray


def least_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any span of the text."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _hash_ngrams(
    words: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of all word n-grams of that length."""
    hashes = words
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _CHAIN + words[length:]


def _non_template_mask(words: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are not part of any high-frequency template n-gram."""
    mask = np.ones(len(words), bool)
    for length, ngram_hashes in _hash_ngrams(words, [_PHRASE_WORDS]):
        unique_hashes, counts = np.unique(ngram_hashes, return_counts=True)
        template_starts = np.flatnonzero(
            np.isin(ngram_hashes, unique_hashes[counts > _MOST_REPEATS])
        )
        for shift in range(length):
            mask[template_starts + shift] = False
    return mask


def _split_patterns(
    words: np.ndarray, offsets: np.ndarray, n_pieces: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split patterns into pieces and return each piece's pattern index, start and length.

    Any non-overlapping split is correct, but a piece inside a template phrase such as "which of the
    following" would make every item a candidate wherever that phrase occurs. Pieces therefore start
    at non-template words if the pattern has enough of them.
    """
    non_template = _non_template_mask(words)
    sizes = np.diff(offsets)
    counts = np.diff(np.searchsorted(np.flatnonzero(non_template), offsets))
    eligible = np.flatnonzero(
        non_template | np.repeat(counts < _LEAST_OWN_WORDS_PER_PIECE * n_pieces, sizes)
    )
    bounds = np.searchsorted(eligible, offsets)
    pattern_idx = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_idx = concatenated_ranges(np.zeros_like(n_pieces), n_pieces)
    starts = eligible[
        bounds[pattern_idx]
        + piece_idx * np.diff(bounds)[pattern_idx] // n_pieces[pattern_idx]
    ]
    available_lengths = np.minimum(
        np.diff(starts, append=len(words)), offsets[pattern_idx + 1] - starts
    )
    max_lengths = -(-sizes[pattern_idx] // n_pieces[pattern_idx])
    return (
        pattern_idx,
        starts - offsets[pattern_idx],
        np.minimum(available_lengths, max_lengths),
    )


def index_patterns(
    patterns: Sequence[tuple[BenchmarkItem, str]], error_percent: int, least_words: int
) -> PieceIndex:
    """Build the search index, splitting each pattern that allows k edits into k + 1 pieces."""
    words, offsets = word_hashes(pa.array([text for _, text in patterns], pa.string()))
    sizes = np.diff(offsets)
    max_edits = sizes * error_percent // 100
    n_pieces = np.where(sizes >= max(least_words, 1), max_edits + 1, 0)
    pattern_idx, starts, lengths = _split_patterns(words, offsets, n_pieces)
    distinct_lengths = np.unique(lengths).tolist()
    hashes = np.empty(len(pattern_idx), np.uint64)
    for length, ngram_hashes in _hash_ngrams(words, distinct_lengths):
        hashes[lengths == length] = ngram_hashes[
            (offsets[pattern_idx] + starts)[lengths == length]
        ]
    prefilter_bits = max(
        len(hashes).bit_length() + _SIEVE_BITS_PER_PIECE, _LEAST_SIEVE_BITS
    )
    prefilter = np.zeros(1 << prefilter_bits, bool)
    prefilter[hashes.view(np.int64) & len(prefilter) - 1] = True
    order = np.argsort(hashes)
    pieces = (hashes[order], pattern_idx[order], starts[order])
    items = [item for item, _ in patterns]
    return PieceIndex(
        items, words, offsets, max_edits, distinct_lengths, *pieces, prefilter
    )


def _find_piece_hits(
    index: PieceIndex, words: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word positions and piece indices of exact piece matches, in bounded batches."""
    hit_arrays = [np.empty((0, 3), np.int64)]
    for _, ngram_hashes in _hash_ngrams(words, index.piece_lengths):
        positions = np.flatnonzero(
            index.sieve[ngram_hashes.view(np.int64) & len(index.sieve) - 1]
        )
        first_idx = np.searchsorted(index.piece_hashes, ngram_hashes[positions])
        counts = (
            np.searchsorted(index.piece_hashes, ngram_hashes[positions], "right")
            - first_idx
        )
        hit_arrays.append(np.c_[positions, first_idx, counts][counts > 0])
    hits = np.unique(np.concatenate(hit_arrays), axis=0)
    batch_ids = np.cumsum(hits[:, 2]) // _HITS_PER_BATCH
    for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
        positions, first_idx, counts = batch.T
        yield np.repeat(positions, counts), concatenated_ranges(first_idx, counts)


def _find_candidate_spans(
    index: PieceIndex, words: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(text_idx, pattern_idx, start, stop)`` spans around piece hits, merging overlaps."""
    for positions, piece_idx in _find_piece_hits(index, words):
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        pattern_idx = index.piece_patterns[piece_idx]
        match_start = positions - index.piece_starts[piece_idx]
        max_edits = index.budgets[pattern_idx]
        match_end = (
            match_start + index.offsets[pattern_idx + 1] - index.offsets[pattern_idx]
        )
        start = np.maximum(match_start - max_edits, offsets[text_idx])
        spans = np.c_[
            text_idx,
            pattern_idx,
            start,
            np.minimum(match_end + max_edits, offsets[text_idx + 1]),
        ]
        current_span = None
        for text_idx, pattern_idx, start, stop in np.unique(spans, axis=0).tolist():
            if (
                current_span
                and current_span[:2] == (text_idx, pattern_idx)
                and start <= current_span[3]
            ):
                start = current_span[2]
                stop = max(stop, current_span[3])
            elif current_span:
                yield current_span
            current_span = (text_idx, pattern_idx, start, stop)
        if current_span:
            yield current_span


def find_benchmark_matches(index: PieceIndex, texts: pa.Array) -> pa.Array:
    """For each text, return ``(distance, item_id)`` for every item matched within its edit limit."""
    words, offsets = word_hashes(texts)
    min_distances: list[dict[BenchmarkItem, int]] = [{} for _ in range(len(texts))]
    for text_idx, pattern_idx, start, stop in _find_candidate_spans(
        index, words, offsets
    ):
        pattern_words = index.words[
            index.offsets[pattern_idx] : index.offsets[pattern_idx + 1]
        ]
        distance = least_distance(pattern_words.tolist(), words[start:stop].tolist())
        if distance <= index.budgets[pattern_idx]:
            item = index.items[pattern_idx]
            min_distances[text_idx][item] = min(
                distance, min_distances[text_idx].get(item, distance)
            )
    return pa.array(
        [
            [(distance, item_id) for (_, item_id), distance in matches.items()]
            for matches in min_distances
        ],
        _MATCHES_TYPE,
    )


def _split_passages(text: str, passage_words: int) -> Iterator[str]:
    """For each starting line, yield the shortest run of lines with at least ``passage_words`` words."""
    lines = [line for line in text.split("\n") if line.strip()]
    word_offsets = list(accumulate((len(line.split()) for line in lines), initial=0))
    for start in range(len(lines)):
        if (
            stop := bisect_left(word_offsets, word_offsets[start] + passage_words)
        ) <= len(lines):
            yield "\n".join(lines[start:stop])


def _iter_benchmark_blocks(
    benchmark: DataFrame, passage_words: int, block_bytes: int
) -> Iterator[list[tuple[BenchmarkItem, str]]]:
    """Yield blocks of distinct items and their passages, at most one item over ``block_bytes``."""
    items_df = benchmark.select(
        long_id("item_id"), clean_utf8_text().alias("text")
    ).distinct()
    block, size = [], 0
    for item_idx, (item_id, text) in enumerate(items_df.toLocalIterator()):
        for pattern in {text, *_split_passages(text, passage_words)}:
            block.append(((item_idx, item_id), pattern))
            size += len(pattern.encode()) + 1
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    least_words: int = LEAST_WORDS,
    passage_words: int = PASSAGE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")

    def match_block(block: list[tuple[BenchmarkItem, str]]) -> Column:
        index = index_patterns(block, error_percent, least_words)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
        return apply_text_udf(
            lambda texts: find_benchmark_matches(
                PieceIndex(*broadcast_index.value), texts
            ),
            _MATCHES,
            "row.text",
        )

    df = docs.select(
        F.struct("*").alias("row"), F.md5(clean_utf8_text()).alias("digest")
    )
    previous_match_dfs = []
    matches = F.array().cast(_MATCHES)
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, passage_words, block_bytes)
    ):
        # Materialise only the previous block's matches, so no worker holds two blocks at once.
        if block_idx:
            previous_match_dfs.append(
                materialise(df.select("digest", F.explode(matches).alias("match")))
            )
        matches = match_block(block)
    if previous_match_dfs:
        grouped_matches = reduce(DataFrame.union, previous_match_dfs).groupBy("digest")
        df = skew_join(
            df,
            grouped_matches.agg(F.collect_set("match").alias("earlier")),
            "digest",
            "left",
        )
        matches = F.concat(F.coalesce("earlier", F.array()), matches)
    return df.select("row", F.array_distinct(matches).alias("matches"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``(doc_id, matches)`` for every row, with matches as sorted ``(distance, item_id)`` pairs.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item matches if its word-level edit
    distance to some span of the document is at most ``error_percent`` of its word count, rounded
    down. Runs of whole lines with at least ``passage_words`` words are matched the same way (0
    disables this), because line deduplication leaves only such fragments of the most leaked items.

    Items with fewer than ``least_words`` words, including null and empty ones, are skipped because
    they would match by chance. Duplicate items count once, and ties on distance are ordered by id.
    Null or empty text has no matches. ``block_bytes`` limits memory use without affecting results.
    """
    matches_df = _with_matches(docs, benchmark, **options)
    return matches_df.select("row.doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, **options)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )
