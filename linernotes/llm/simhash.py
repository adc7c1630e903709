"""Near-duplicate detection by SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

For any ``radius`` bit positions, a covering family contains a bit mask that excludes them all.
Two fingerprints within that Hamming distance therefore collide under some mask, so there are no
false negatives.

Fingerprints are deduplicated first. Oversized buckets are split recursively before comparison,
using a new covering family over the bits not yet in their mask. Each level halves the free bits,
so a few levels reduce any group of near duplicates to buckets of bounded size. Each bucket emits a
spanning forest of its matching pairs, and distributed connected components merges the forests.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linernotes.llm.texts import fragment_spans, long_id, apply_text_udf
from linernotes.operators.components import (
    connected_components,
    map_to_leaders,
    min_component_labels,
)
from linernotes.operators.skew import fan_out, skew_join
from linernotes.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_metric,
)

SHINGLE_WORDS = 4
RADIUS = 4
BUCKET_SIZE = 512

_SEED = 42
_FINGERPRINT_BITS = 64
_BUCKET_COLUMNS = ["mask", "key"]


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the text's shingles, grouped by the fragment in which they end."""
    words, max_words = [], 0
    for span in fragment_spans(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + text[span].lower().split()
        )
        max_words = max(max_words, len(words))
        yield map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    if 0 < max_words < shingle_words:
        yield [b" ".join(words)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return np.packbits(bit_counts > n_shingles // 2).tobytes()


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        fingerprint_bytes = b"".join(
            _compute_fingerprint(text, shingle_words) for text in encoded
        )
        return pa.array(np.frombuffer(fingerprint_bytes, np.int64))

    return apply_text_udf(compute_fingerprints, "long")


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` free bits are excluded by one.

    Each free bit is assigned a non-zero vector over GF(2) of length ``radius + 1``, and mask ``v``
    includes the bits whose vector is not orthogonal to ``v``. For any ``radius`` vectors, some
    ``v`` is orthogonal to them all. Unit vectors are assigned first so that every mask adds at
    least one bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    free_bits = [
        1 << position
        for position in range(_FINGERPRINT_BITS)
        if not base_mask >> position & 1
    ]
    extensions = {
        sum(
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & v).bit_count() % 2
        )
        for v in vectors
    }
    return (np.array(sorted(extensions), np.uint64).view(np.int64) | base_mask).tolist()


def _build_spanning_forest(
    masks: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest of matching pairs. Each bucket must be complete and contiguous."""
    keys = masks & fingerprints
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    rows = np.arange(len(fingerprints))
    src_indices = []
    dst_indices = []
    for lag in count(1):
        rows = rows[rows + lag < len(fingerprints)]
        rows = rows[
            (keys[rows] == keys[rows + lag]) & (masks[rows] == masks[rows + lag])
        ]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + lag]).view(np.uint64)
            )
            <= radius
        ]
        src_indices.append(node_indices[matches])
        dst_indices.append(node_indices[matches + lag])
        if not len(rows):
            break
    roots = nodes[
        min_component_labels(
            len(nodes), np.concatenate(src_indices), np.concatenate(dst_indices)
        )
    ]
    return pa.record_batch({"src": roots[roots != nodes], "dst": nodes[roots != nodes]})


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.argmax(
            (masks == masks[-1]) & ((fingerprints ^ fingerprints[-1]) & masks == 0)
        )
        yield _build_spanning_forest(
            masks[:last_bucket_start], fingerprints[:last_bucket_start], radius
        )
        masks = masks[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_spanning_forest(masks, fingerprints, radius)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``(src, dst)`` edges that span each component of matching ``fingerprint`` values.

    ``bucket_size`` limits how much a task compares at once and does not affect connectivity.
    """
    if bucket_size < 1 << radius:
        raise ValueError(f"buckets cannot be split below {1 << radius} fingerprints")

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        mask_families = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(mask_families, pa.list_(pa.int64())).take(encoded.indices)

    distinct = materialise(fingerprints.select("fingerprint").distinct())
    initial_masks = F.array(
        *[F.lit(mask).cast("long") for mask in covering_masks(radius)]
    )
    entries = fan_out(distinct).select(
        F.explode(initial_masks).alias("mask"), "fingerprint"
    )
    forests = []
    while True:
        keyed = entries.withColumn(
            "key", F.col("mask").bitwiseAND(F.col("fingerprint"))
        )
        sizes = keyed.groupBy(*_BUCKET_COLUMNS).count()
        oversized, n_oversized = materialise_with_count(
            sizes.filter(F.col("count") > bucket_size)
        )
        within_limit = (
            keyed.join(oversized, _BUCKET_COLUMNS, "left_anti")
            if n_oversized
            else keyed
        )
        buckets = (
            within_limit.repartition(*_BUCKET_COLUMNS)
            .sortWithinPartitions(*_BUCKET_COLUMNS)
            .drop("key")
        )
        forests.append(
            buckets.mapInArrow(
                partial(_iter_spanning_forests, radius=radius), "src long, dst long"
            )
        )
        if not n_oversized:
            return materialise(reduce(DataFrame.union, forests).distinct())
        to_split = keyed.join(oversized, _BUCKET_COLUMNS, "left_semi")
        entries = materialise(
            to_split.select(
                F.explode(refine_masks("mask")).alias("mask"), "fingerprint"
            ).distinct()
        )


def _with_component_min(
    df: DataFrame, id_column: str, radius: int, bucket_size: int
) -> DataFrame:
    """Add ``first``, the minimum of ``id_column`` in each connected component of fingerprints."""
    components = connected_components(find_spanning_edges(df, radius, bucket_size))
    members = map_to_leaders(
        df.withColumn("group", F.col("fingerprint")), "group", components
    )
    min_ids = members.groupBy("group").agg(F.min(id_column).alias("first"))
    return skew_join(members, min_ids, "group", "left").drop("group")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints match if they differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are
    matched normally. Rows with null ids are also matched, but ``component_id`` is null only if
    every id in the component is null.
    """
    fingerprints = materialise(
        docs.select(long_id(), simhash(shingle_words).alias("fingerprint"))
    )
    grouped = _with_component_min(fingerprints, "doc_id", radius, bucket_size)
    return grouped.select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text. If
    several rows share that id and text, an arbitrary one is kept.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        long_id(),
        F.xxhash64("text").alias("text_hash"),
    ).alias("identity")
    fingerprints = materialise(
        docs.select(row_key, simhash(shingle_words).alias("fingerprint"))
    )
    grouped = _with_component_min(fingerprints, "identity", radius, BUCKET_SIZE)
    is_canonical = (F.col("identity") == F.col("first")).alias("stays")
    key_counts = grouped.groupBy("identity", is_canonical).count()
    duplicate_keys, n_tied_keys = materialise_with_metric(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)), F.count_if("stays")
    )
    keyed_docs = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_keys, "identity", "left_anti")
    if n_tied_keys:
        tied_docs = keyed_docs.join(
            duplicate_keys.filter("stays"), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(tied_docs.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")
