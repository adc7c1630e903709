"""Tokenising a corpus in the order of its ids, for the jobs that write or pack token streams.

Byte-pair encoding costs far more than looking a word up, and most words have been seen before. So
texts are cut where white space or punctuation begins, and only the words that are new to a worker
go through the ``tokenizers`` library. The ids equal those of encoding each text whole.
"""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linernotes.llm.texts import (
    SPACE,
    flatten_to_bytes,
    long_id,
    batch_slices,
    clean_utf8_text,
)
from linernotes.operators.skew import get_shuffle_partitions

END_ID = 1
# Token ids travel between jobs as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
SECTION_DOCUMENTS = 1024
MOST_SECTIONS = 1 << 18

_MARKS_PER_SECTION = 16
_NULL_ID = -(1 << 63)
_SLICE_BYTES = 4 << 20
_KNOWN_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 13
_NEWLINE = ord("\n")
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_IS_MARK = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
_SAMPLE = (
    "It's  one, of the é,\xa0 12 (cases).\n\n Of the\trest; at www.example.com! \n"
)


class EncodedDocument(NamedTuple):
    """A document's ids with the end id, and how many of them precede each inner sentence end."""

    section: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def load_tokenizer(file: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer file. A relative name lies in the folder, by default ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.getenv("TOKENIZER_DIR", ""), file)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bounds of the texts, of white space after a visible character, and of marks after a-z."""
    bound = np.zeros(len(data) + 1, bool)
    bound[1:-1] = ((data[1:] == SPACE) | (data[1:] == _NEWLINE)) & (data[:-1] > SPACE)
    # All white space beyond ASCII starts with one of these bytes.
    bound[2:-1] &= data[:-2] != 0xC2
    bound[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    bound[1:-1] |= _IS_MARK.take(data[1:]) & ((data[:-1] | 0x20) - ord("a") < 26)
    bound[offsets] = True
    return np.flatnonzero(bound)


class Encoder(NamedTuple):
    """A tokenizer, and under ``known`` the ``words`` that it has met beside their ``ids``."""

    tokenizer: Tokenizer
    by_word: bool
    known: dict[str, pa.Array]

    def _tokenised(self, words: pa.Array) -> Iterator[pa.Array]:
        for part in batch_slices(words, _BYTES_PER_CALL):
            texts = words[part].to_numpy(zero_copy_only=False).tolist()
            encoding = self.tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(offsets, np.array(encoding.ids, ID_TYPE))

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word. The many known words probe a table of these few."""
        places = pc.index_in(self.known["words"], distinct)
        rows = np.full(len(distinct), -1)
        rows[places.drop_null()] = pc.indices_nonzero(places.is_valid())
        new = distinct.filter(rows < 0)
        rows[rows < 0] = len(places) + np.arange(len(new))
        words = pa.concat_arrays([self.known["words"], new])
        ids = pa.concat_arrays([self.known["ids"], *self._tokenised(new)])
        # Common words are met early, so the latest are the ones to forget.
        kept = (
            len(words)
            if words.nbytes + ids.nbytes <= _KNOWN_BYTES
            else len(places) * 3 // 4
        )
        self.known.update(words=words[:kept], ids=ids[:kept])
        return ids.take(rows)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts end to end, the bounds of the texts in them, and sentence ends."""
        data, offsets = flatten_to_bytes(texts)
        bounds = _word_bounds(data, offsets) if self.by_word else np.unique(offsets)
        buffers = map(pa.py_buffer, (bounds.astype(np.int32), data))
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, *buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        before = ids.offsets.to_numpy()
        inner = bounds[1:-1]
        ends = before[1:-1][_ENDS_SENTENCE[data[inner - 1]] | (data[inner] == _NEWLINE)]
        return ids.values.to_numpy(), before[np.searchsorted(bounds, offsets)], ends


def build_encoder(tokenizer: Tokenizer) -> Encoder:
    """An encoder by words, or by whole texts for a tokenizer that looks across their bounds."""
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    sample = " a ".join([*added, _SAMPLE])
    nothing = {
        "words": pa.array([], pa.string()),
        "ids": pa.array([], pa.list_(pa.uint32())),
    }
    by_word, _, _ = Encoder(tokenizer, True, dict(nothing)).encode(pa.array([sample]))
    whole = tokenizer.encode(sample, add_special_tokens=False).ids
    return Encoder(tokenizer, by_word.tolist() == whole, nothing)


def partition_into_sections(
    docs: DataFrame, section_documents: int = SECTION_DOCUMENTS
) -> DataFrame:
    """``(section, doc_id, text)`` sorted by id, with each section whole in one partition.

    Sections are ranges of ids with about ``section_documents`` rows, or more if there would be
    over ``MOST_SECTIONS``. Their bounds are picked by a hash of the ids alone. Finding them reads
    no text, and neither the input's layout nor a setting nor a retry can move them. Null ids come
    first, and rows with one id are in the order of their texts.
    """
    rows = docs.select(long_id(), clean_utf8_text().alias("text"))
    size = max(section_documents, rows.count() // MOST_SECTIONS)
    marked = F.pmod(F.xxhash64("doc_id"), F.lit(size // _MARKS_PER_SECTION + 1)) == 0
    marks = rows.select("doc_id").dropna().filter(marked).distinct().toArrow()["doc_id"]
    bounds = np.sort(marks.to_numpy())[_MARKS_PER_SECTION::_MARKS_PER_SECTION].copy()

    @F.arrow_udf("long")
    def section_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, doc_ids.fill_null(_NULL_ID).to_numpy(), "right")
        )

    tasks = min(len(bounds) + 1, get_shuffle_partitions(docs.sparkSession))
    task = F.floor(F.col("section") * tasks / (len(bounds) + 1)).cast("int")
    sectioned = rows.select(section_of("doc_id").alias("section"), "doc_id", "text")
    return sectioned.repartitionById(tasks, task).sortWithinPartitions("doc_id", "text")


def map_encoded(
    docs: DataFrame,
    tokenizer: Tokenizer,
    consume: Callable[[Iterator[EncodedDocument]], Iterator[pa.RecordBatch]],
    returns: str,
    end_id: int = END_ID,
    section_documents: int = SECTION_DOCUMENTS,
) -> DataFrame:
    """Stream the tokenised documents of each task's sections through a function."""
    # A worker keeps a broadcast value between its tasks, and with it the words that it has met.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(build_encoder(tokenizer)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedDocument]:
        encoder = Encoder(*shared.value)
        end = np.array([end_id], ID_TYPE)
        for batch in batches:
            for part in batch_slices(batch["text"], _SLICE_BYTES):
                ids, offsets, ends = encoder.encode(batch["text"][part])
                for section, doc_id, (start, stop), first_end, last_end in zip(
                    batch["section"][part].to_pylist(),
                    batch["doc_id"][part].to_pylist(),
                    pairwise(offsets.tolist()),
                    np.searchsorted(ends, offsets[:-1], "right").tolist(),
                    np.searchsorted(ends, offsets[1:]).tolist(),
                ):
                    own_ids = np.concatenate([ids[start:stop], end])
                    yield EncodedDocument(
                        section, doc_id, own_ids, ends[first_end:last_end] - start
                    )

    ordered = partition_into_sections(docs, section_documents)
    return ordered.mapInArrow(lambda batches: consume(documents(batches)), returns)
