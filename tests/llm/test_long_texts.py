"""Test that processing long texts in fragments bounds memory use without changing results."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linernotes.llm import decontamination, language, quality, simhash, texts, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

BENCHMARK_ITEM = prose(7, 30)
PATTERN_INDEX = decontamination.index_patterns(
    [((0, 1), BENCHMARK_ITEM)], error_percent=20, least_words=5
)


def fingerprints(array):
    return [
        simhash._compute_fingerprint(text.encode(), 4) for text in array.to_pylist()
    ]


def measures(array):
    return quality._compute_batch_metrics(array).to_pylist()


def terms(array):
    return toxicity._build_term_lists(array)


def leaks(array):
    return decontamination.find_benchmark_matches(PATTERN_INDEX, array).to_pylist()


def grams(array):
    ngram_counts = [Counter() for _ in array]
    for ngrams, sizes in language._extract_ngrams(array):
        assert sizes.sum() == len(ngrams)
        for counter, doc_ngrams in zip(
            ngram_counts, np.split(ngrams, np.cumsum(sizes))
        ):
            counter.update(dict(zip(*np.unique(doc_ngrams, return_counts=True))))
    return ngram_counts


KERNELS = [fingerprints, measures, terms, leaks, grams]


def set_fragment_bytes(monkeypatch, size):
    for module in (texts, language):
        monkeypatch.setattr(module, "FRAGMENT_BYTES", size)


@pytest.mark.parametrize("size", [1, 7, 300])
@pytest.mark.parametrize("kernel", KERNELS)
def test_results_are_independent_of_fragment_size(monkeypatch, kernel, size):
    edge_cases = [(text or "")[:200] for text in EDGE_CASE_TEXTS]
    array = pa.array(
        [
            "skipped",
            *edge_cases,
            "a b c",
            "a b c d",
            f"{prose(1)} {BENCHMARK_ITEM} " * 2,
            "",
        ]
    )[1:]
    expected = kernel(array)
    set_fragment_bytes(monkeypatch, size)
    assert kernel(array) == expected


@pytest.mark.parametrize("kernel", KERNELS)
def test_peak_memory_is_bounded_by_multiple_of_input_size(monkeypatch, kernel):
    array = pa.array([prose(2, 150_000)])
    set_fragment_bytes(monkeypatch, 1 << 14)
    tracemalloc.start()
    try:
        kernel(array)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * array.nbytes
