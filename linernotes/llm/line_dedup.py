"""Cross-document line deduplication using a sharded minimal perfect hash index.

Counting shuffles only 128-bit line hashes, after map-side aggregation. The hashes of duplicate lines
are partitioned into shards. In each shard, a minimal perfect hash indexes three arrays: a
fingerprint to reject unindexed lines, the document count, and the id of the document that retains
the line. Each shard is a file in shared storage and takes about 21 bytes per line.

If the whole index fits in a task's memory, lookups run map-side. Otherwise the line hashes are
shuffled by shard for lookup. Both strategies produce the same result.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from linernotes.llm.perfect_hash import PerfectHash, build_perfect_hash
from linernotes.llm.texts import long_id, batch_slices, clean_utf8_text
from linernotes.sources import task_files
from linernotes.sources.filesystem import resolve_output_folder
from linernotes.sources.scratch import materialise, materialise_with_count, scratch_path

MIN_CHARS = 20
MIN_DOCUMENTS = 3
LINES_PER_SHARD = 1 << 18
LOCAL_INDEX_BYTES = 128 << 20

_NULL_ID = -(1 << 63)
_LINE_HASH_SCHEMA = (
    "doc_id long, text_hash long, line int, high long, low long, first boolean"
)
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_CLEANED_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


class Shard(NamedTuple):
    """One partition of the duplicate line index. Arrays are indexed by perfect hash slot."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    def surplus(
        self, keys: np.ndarray, doc_ids: np.ndarray, least_documents: int
    ) -> np.ndarray:
        """Flag lines that occur in at least ``least_documents`` documents and are retained in another."""
        slots = self.perfect_hash.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= least_documents)
            & (self.keepers[slots] != doc_ids)
        )


class LineIndex(NamedTuple):
    """The location and byte sizes of the index shards. Empty shards have no file."""

    folder: str
    shard_bytes: np.ndarray
    least_chars: int

    def load(self, shard_id: int) -> Shard:
        """Read one shard."""
        with task_files.open_input_file(_shard_path(self.folder, shard_id)) as file:
            arrays = list(np.load(BytesIO(file.read())).values())
        return Shard(PerfectHash(*arrays[:3]), *arrays[3:])


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.npz"


def _id_sort_key() -> Column:
    return F.coalesce(long_id(), F.lit(_NULL_ID))


def _hash_lines(
    texts: pa.Array, least_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and hashed key of each line that meets the minimum length."""
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(key) >= 4 * least_chars or len(key.decode()) >= least_chars:
                row_indices.append(row_index)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
    keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return np.array(row_indices, np.int64), np.array(line_numbers, np.int32), keys


def _build_line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """Return one row per eligible line; ``first`` marks a key's first occurrence in its document."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch["text"]):
                row_indices, line_numbers, keys = _hash_lines(
                    batch["text"][chunk], least_chars
                )
                high, low = keys.view(np.int64).T
                is_first = np.zeros(len(row_indices), bool)
                is_first[
                    np.unique(np.c_[row_indices, high, low], axis=0, return_index=True)[
                        1
                    ]
                ] = True
                doc_keys = batch[chunk].drop_columns("text").take(row_indices)
                yield pa.record_batch(
                    [*doc_keys.columns, line_numbers, high, low, is_first],
                    names=[*doc_keys.column_names, "line", "high", "low", "first"],
                )

    return docs.select(
        _id_sort_key().alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        clean_utf8_text().alias("text"),
    ).mapInArrow(hash_batches, _LINE_HASH_SCHEMA)


def _extract_keys(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.c_[lines["high"].to_numpy(), lines["low"].to_numpy()].view(np.uint64)


def build_line_index(
    docs: DataFrame,
    folder: str,
    least_chars: int = MIN_CHARS,
    least_documents: int = MIN_DOCUMENTS,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index the lines found in at least ``least_documents`` documents, writing to a new folder."""
    folder = resolve_output_folder(docs.sparkSession, folder)

    def write_shard(lines: pa.Table) -> pa.Table:
        shard_id = lines["shard"][0].as_py()
        keys = _extract_keys(lines)
        perfect_hash = build_perfect_hash(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        counts = (
            lines["count"]
            .to_numpy()
            .clip(max=np.iinfo(np.uint32).max)
            .astype(np.uint32)
        )
        arrays = (keys[:, 1], counts, lines["keeper"].to_numpy())
        np.savez(
            buffer := BytesIO(), *perfect_hash, *[array[slot_order] for array in arrays]
        )
        with task_files.created(_shard_path(folder, shard_id)) as file:
            return pa.table(
                {"shard": [shard_id], "bytes": [file.write(buffer.getvalue())]}
            )

    line_counts_df = (
        _build_line_hashes(docs, least_chars)
        .filter("first")
        .groupBy("high", "low")
        .agg(F.count("*").alias("count"), F.max("doc_id").alias("keeper"))
    )
    duplicates_df, n_duplicates = materialise_with_count(
        line_counts_df.filter(F.col("count") >= least_documents)
    )
    shard_bytes = np.zeros(n_duplicates // lines_per_shard + 1, np.int64)
    shards = duplicates_df.withColumn(
        "shard", F.pmod("high", F.lit(len(shard_bytes)))
    ).groupBy("shard")
    for shard_id, size in shards.applyInArrow(
        write_shard, "shard long, bytes long"
    ).collect():
        shard_bytes[shard_id] = size
    return LineIndex(folder, shard_bytes, least_chars)


def _make_index_lookup(
    index: LineIndex, least_documents: int, shards_held: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a lookup that applies ``Shard.surplus`` across shards, caching up to ``shards_held``."""
    load_shard = lru_cache(shards_held)(index.load)

    def lookup(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        shard_ids = keys[:, 0].view(np.int64) % len(index.shard_bytes)
        is_duplicate = np.zeros(len(keys), bool)
        for shard_id in np.unique(shard_ids[index.shard_bytes[shard_ids] > 0]).tolist():
            in_shard = shard_ids == shard_id
            is_duplicate[in_shard] = load_shard(shard_id).surplus(
                keys[in_shard], doc_ids[in_shard], least_documents
            )
        return is_duplicate

    return lookup


def _remove_lines(
    texts: pa.Array, lines_to_drop: Iterable[list[int] | None]
) -> pa.Array:
    cleaned = []
    for text, line_numbers in zip(
        texts.cast(pa.large_binary()).to_pylist(), lines_to_drop
    ):
        drop_indices = set(line_numbers or ())
        lines = text.split(b"\n")
        if drop_indices:
            text = b"\n".join(
                line for i, line in enumerate(lines) if i not in drop_indices
            )
        cleaned.append((text, len(lines), len(drop_indices)))
    return pa.array(cleaned, _CLEANED_TYPE)


def _dedup_with_local_index(
    docs: DataFrame, index: LineIndex, least_documents: int
) -> DataFrame:
    def clean_chunk(lookup: Callable, doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        row_indices, line_numbers, keys = _hash_lines(texts, index.least_chars)
        is_duplicate = lookup(keys, doc_ids.to_numpy()[row_indices])
        offsets = np.searchsorted(row_indices[is_duplicate], np.arange(len(texts) + 1))
        lines_to_drop = pa.ListArray.from_arrays(offsets, line_numbers[is_duplicate])
        return _remove_lines(texts, lines_to_drop.to_pylist())

    @F.arrow_udf(_CLEANED_SCHEMA)
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        clean_fn = partial(
            clean_chunk,
            _make_index_lookup(index, least_documents, len(index.shard_bytes)),
        )
        for doc_ids, texts in batches:
            yield pa.concat_arrays(
                [
                    clean_fn(doc_ids[chunk], texts[chunk])
                    for chunk in batch_slices(texts)
                ]
            )

    cleaned = clean.asNondeterministic()(_id_sort_key(), clean_utf8_text())
    return docs.select(F.struct("*").alias("row"), cleaned.alias("cleaned"))


def _dedup_with_shuffle(
    docs: DataFrame, index: LineIndex, least_documents: int
) -> DataFrame:
    def find_duplicate_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = _make_index_lookup(index, least_documents, shards_held=1)
        for batch in batches:
            is_duplicate = lookup(_extract_keys(batch), batch["doc_id"].to_numpy())
            yield batch.select(["doc_id", "text_hash", "line"]).filter(is_duplicate)

    @F.arrow_udf(_CLEANED_SCHEMA)
    def clean(texts: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_lines(texts[chunk], lines_to_drop[chunk].to_pylist())
                for chunk in batch_slices(texts)
            ]
        )

    # Range partitioning avoids skew by spreading the lookups for a very common line across tasks.
    lines_to_drop_df = (
        materialise(_build_line_hashes(docs, index.least_chars).drop("first"))
        .withColumn("shard", F.pmod("high", F.lit(len(index.shard_bytes))))
        .repartitionByRange("shard", "doc_id", "text_hash")
        .sortWithinPartitions("shard")
        .mapInArrow(find_duplicate_lines, "doc_id long, text_hash long, line int")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("lines"))
    )
    keyed_df = docs.select(
        _id_sort_key().alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    cleaned = clean.asNondeterministic()(clean_utf8_text("row.text"), "lines")
    joined_df = keyed_df.join(lines_to_drop_df, ["doc_id", "text_hash"], "left")
    return joined_df.select("row", cleaned.alias("cleaned"))


def _dedup_lines(
    docs: DataFrame,
    least_chars: int = MIN_CHARS,
    least_documents: int = MIN_DOCUMENTS,
    lines_per_shard: int = LINES_PER_SHARD,
    local_index_bytes: int = LOCAL_INDEX_BYTES,
) -> DataFrame:
    folder = scratch_path(docs.sparkSession, "line-index")
    index = build_line_index(
        docs, folder, least_chars, least_documents, lines_per_shard
    )
    fits_in_memory = index.shard_bytes.sum() <= local_index_bytes
    return (_dedup_with_local_index if fits_in_memory else _dedup_with_shuffle)(
        docs, index, least_documents
    )


def deduplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate lines across documents and return ``(doc_id, text, n_lines, n_dropped)`` per row.

    A line's key is the line stripped of surrounding ASCII whitespace, with A-Z lowercased. If a key
    has at least ``least_chars`` code points and occurs in at least ``least_documents`` rows, its
    lines are retained only in the rows with the largest ``doc_id`` among them. Duplicate rows each
    count, and null ids sort lowest. A null or empty text counts as one empty line.

    ``lines_per_shard`` and ``local_index_bytes`` limit memory use and do not affect the result.
    """
    return _dedup_lines(docs, **options).select("row.doc_id", "cleaned.*")


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Clean ``text`` as in ``deduplicate_lines``, preserving all rows, columns and null texts."""
    text = F.when(F.col("row.text").isNotNull(), F.col("cleaned.text"))
    deduped_df = _dedup_lines(docs, **options).select(
        F.col("row").withField("text", text).alias("row")
    )
    return deduped_df.select("row.*")
