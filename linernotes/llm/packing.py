"""Order-preserving packing of documents into training sequences using dynamic programming.

Documents are concatenated into one token stream, which is then cut into sequences. The cost of a
sequence is its padding plus a penalty for the cut that ends it: zero between documents, low between
sentences and high inside a sentence. The optimal cuts are found in linear time.

Batches of consecutive documents are packed independently, which bounds memory and lets tasks run
in parallel. The trade-off is one partially filled sequence per batch of several hundred sequences.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linernotes.llm.texts import concatenated_ranges
from linernotes.llm.tokens import (
    END_ID,
    ID_TYPE,
    SECTION_DOCUMENTS,
    EncodedDocument,
    map_encoded,
)

WINDOW = 2048

_TOKENS_PER_BATCH = 1 << 22
_SEQUENCES_PER_SECTION = 1 << 32
_SEQUENCE_SCHEMA = (
    "sequence_id long, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Penalties(NamedTuple):
    """Penalties for splitting a document or a sentence, measured in padding tokens.

    A long sentence may be cut after every ``sentence_step`` tokens, so any text can be packed.
    """

    between_sentences: int = 16
    inside_sentence: int = 96
    sentence_step: int = 64


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts that minimise padding plus penalties, including the first and last positions.

    Positions must be ascending and at most ``window`` apart. Total padding for n sequences is
    ``n * window`` minus the token count, so each sequence costs ``window`` plus its cut penalty.
    The best previous cut is then a sliding-window minimum, tracked with a monotonic queue.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > window:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, window: int, penalties: Penalties
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions in a batch and their penalties."""
    boundaries = np.union1d(doc_bounds, sentence_ends)
    step = min(penalties.sentence_step, window)
    n_steps = (np.diff(boundaries) - 1) // step
    mid_sentence_cuts = np.repeat(
        boundaries[:-1], n_steps
    ) + step * concatenated_ranges(np.ones_like(n_steps), n_steps)
    positions = np.sort(np.concatenate([boundaries, mid_sentence_cuts]))
    costs = np.full(len(positions), penalties.between_sentences)
    costs[np.searchsorted(positions, mid_sentence_cuts)] = penalties.inside_sentence
    costs[np.searchsorted(positions, doc_bounds)] = 0
    return positions.tolist(), costs.tolist()


def _pack_batch(
    batch: list[EncodedDocument],
    first_sequence_id: int,
    window: int,
    penalties: Penalties,
) -> pa.RecordBatch:
    doc_bounds = np.cumsum([0, *(len(document.ids) for document in batch)])
    sentence_ends = np.concatenate(
        [doc.sentence_ends + offset for doc, offset in zip(batch, doc_bounds)]
    )
    cuts = np.array(
        find_optimal_cuts(
            *_find_candidate_cuts(doc_bounds, sentence_ends, window, penalties), window
        )
    )
    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in batch], pa.int64()
            ).take(doc_indices),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "offset": starts - cuts[np.searchsorted(cuts, starts, "right") - 1],
        }
    )
    token_stream = np.concatenate([document.ids for document in batch])
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(cuts) - 1),
            "ids": [ids.tobytes() for ids in np.split(token_stream, cuts[1:-1])],
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_bounds, cuts), pieces.to_struct_array()
            ),
        }
    )


def _batch_documents(
    documents: Iterator[EncodedDocument],
) -> Iterator[list[EncodedDocument]]:
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        n_tokens += len(document.ids)
        if n_tokens >= _TOKENS_PER_BATCH:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    window: int = WINDOW,
    penalties: Penalties = Penalties(),
    end_id: int = END_ID,
    section_documents: int = SECTION_DOCUMENTS,
) -> DataFrame:
    """Return ``(sequence_id, ids, pieces)`` for unpadded sequences of at most ``window`` tokens.

    ``ids`` holds little-endian unsigned 32-bit integers. Sorted by ``sequence_id``, which is not
    contiguous, the sequences contain all documents in ascending id order, each followed by
    ``end_id``. A piece is a span of ``length`` tokens that begins at ``start`` in its document and
    at ``offset`` in the sequence.

    A null or empty text produces only ``end_id``. Null ids sort first, rows with the same id are
    ordered by text, and duplicate rows are all packed. Cost ties go to the later cut.
    """
    if window < 1 or min(penalties) < 0 or penalties.sentence_step < 1:
        raise ValueError(
            "the window and the step must be positive, and no penalty negative"
        )

    def pack(documents: Iterator[EncodedDocument]) -> Iterator[pa.RecordBatch]:
        for section, section_docs in groupby(documents, attrgetter("section")):
            next_id = section * _SEQUENCES_PER_SECTION
            for batch in _batch_documents(section_docs):
                yield (sequences := _pack_batch(batch, next_id, window, penalties))
                next_id += len(sequences)

    return map_encoded(
        docs, tokenizer, pack, _SEQUENCE_SCHEMA, end_id, section_documents
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    bytes_per_token = ID_TYPE.itemsize
    pieces_with_ids = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            F.substring(
                "ids",
                piece["offset"] * bytes_per_token + 1,
                piece["length"] * bytes_per_token,
            ),
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces_with_ids))
