"""Vectorised text processing within a task, using bounded slices and flat byte and word arrays."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices.
SLICE_BYTES = 1 << 20
# Slices that exceed this size because of a very long text are processed in fragments.
FRAGMENT_BYTES = 2 * SLICE_BYTES
SPACE = ord(" ")

_WHITE_SPACE = re.compile(rb"\s")
_WORD_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)],
    np.uint8,
)
_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def clean_utf8_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def long_id(column: str = "doc_id") -> Column:
    """Cast the id column to long, preserving its name."""
    return F.col(column).cast("long").alias(column)


def batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``, not counting each slice's first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    split_points = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(texts)])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: str = "text"
) -> Column:
    """Apply ``func`` to slices of texts as an Arrow UDF. It must return one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_slices(texts)]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and reruns it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(clean_utf8_text(text))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def fragment_spans(data: bytes | np.ndarray) -> Iterator[slice]:
    """Yield spans of about ``FRAGMENT_BYTES``, split before ASCII whitespace to preserve words."""
    start = 0
    while match := _WHITE_SPACE.search(data, start + FRAGMENT_BYTES):
        yield slice(start, start := match.start())
    yield slice(start, len(data))


def iter_fragments(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per span of the concatenated texts, with every text clipped to that span."""
    data, offsets = flatten_to_bytes(texts)
    for span in fragment_spans(data):
        buffers = map(pa.py_buffer, (offsets.clip(span.start, span.stop), data))
        yield pa.LargeStringArray.from_buffers(len(texts), *buffers)


def normalise_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise each text to lowercase words and flatten the result as in ``flatten_to_bytes``.

    A word is a run of letters, marks and digits. Words are separated by single spaces, and each
    text has one leading and one trailing space.
    """
    lowercased = pc.replace_substring(pc.utf8_lower(texts.cast(pa.string())), "ß", "ss")
    cleaned = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, offsets = flatten_to_bytes(pc.binary_join_element_wise("", cleaned, "", " "))
    data = _WORD_BYTES.take(data)
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ values >> np.uint64(30)) * _MIXERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIXERS[1]
    return values ^ values >> np.uint64(31)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class Words(NamedTuple):
    """Normalised words of a batch of texts; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    running_hash: np.ndarray
    unshift: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally limited to its first ``prefix_bytes``."""
        stops = (
            np.minimum(self.stops, self.starts + prefix_bytes)
            if prefix_bytes
            else self.stops
        )
        shifted = self.running_hash[stops - 1] - self.running_hash[self.starts - 1]
        return mix(shifted * self.unshift)


def folded_words(texts: pa.Array) -> Words:
    """Compute word boundaries and polynomial prefix hashes over ``normalise_to_bytes`` output."""
    data, offsets = normalise_to_bytes(texts)
    spaces = np.flatnonzero(data == SPACE)
    is_word = np.diff(spaces) > 1
    starts = spaces[:-1][is_word] + 1
    stops = spaces[1:][is_word]
    powers = np.full(len(data), _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(len(data), pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
    running_hash = np.cumsum(np.multiply(powers, data, out=powers), out=powers)
    return Words(
        starts, stops, np.searchsorted(starts, offsets), running_hash, inverses[starts]
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalised word hashes and the offsets of the texts within it."""
    hashes = []
    offsets = np.zeros(len(texts) + 1, np.int64)
    for words in map(folded_words, iter_fragments(texts)):
        hashes.append(words.hashes())
        offsets += words.offsets
    return np.concatenate(hashes), offsets
