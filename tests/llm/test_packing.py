"""Test that sequence packing finds minimum-cost cuts and emits every token once, in order."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest

from linernotes.llm.packing import (
    Penalties,
    find_optimal_cuts,
    pack_sequences,
    explode_sequence_pieces,
)
from linernotes.llm.tokens import load_tokenizer
from tests.llm.corpus import make_edge_case_rows, make_documents, sort_by_id


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(25))
def test_optimal_cut_cost_matches_naive_dynamic_programming(seed):
    rng, window = Random(seed), 20
    positions = list(accumulate((rng.randint(1, 12) for _ in range(60)), initial=0))
    penalties = {position: rng.choice([0, 3, 40]) for position in positions}
    min_cost = {0: 0}
    for position in positions[1:]:
        min_cost[position] = penalties[position] + min(
            cost + window - (position - prev_position)
            for prev_position, cost in min_cost.items()
            if position - prev_position <= window
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= window
    assert (
        sum(window - (b - a) + penalties[b] for a, b in pairwise(cuts))
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize("window", [50, 2048])
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(
    spark, tokenizer, window
):
    docs_df = make_documents(spark, make_edge_case_rows())
    sequences_df = pack_sequences(docs_df, tokenizer, window, section_documents=8)
    pieces = iter(
        explode_sequence_pieces(sequences_df).orderBy("sequence_id", "offset").collect()
    )
    sequence_lengths = {}
    for doc_id, text in sort_by_id(make_edge_case_rows()):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        actual_ids = []
        while len(actual_ids) < len(expected_ids):
            piece = next(pieces)
            assert (piece.doc_id, piece.start) == (doc_id, len(actual_ids))
            assert piece.doc_tokens == len(expected_ids)
            assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
            assert 4 * piece.length == len(piece.ids) > 0
            sequence_lengths[piece.sequence_id] = piece.offset + piece.length
            actual_ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert actual_ids == expected_ids
    assert next(pieces, None) is None and max(sequence_lengths.values()) <= window
    assert window < 2048 or sum(sequence_lengths.values()) > 0.97 * window * len(
        sequence_lengths
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark, tokenizer):
    def get_sequence_lengths(*texts):
        docs_df = make_documents(spark, list(enumerate(texts)))
        penalties = Penalties(2, 5, 1)
        rows = (
            pack_sequences(docs_df, tokenizer, 8, penalties)
            .orderBy("sequence_id")
            .collect()
        )
        return [len(row.ids) // 4 for row in rows]

    assert get_sequence_lengths("a b c. d", "a. b c d") == [6, 6]
    assert get_sequence_lengths("a b c d. e f g h i") == [5, 6]
    assert get_sequence_lengths("a b c d e f g h i j") == [8, 3]
