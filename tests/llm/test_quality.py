"""Test quality metrics against a reference, and unsupervised accuracy estimation in the label model."""

import re
from collections import Counter

import numpy as np
import pytest

from linernotes.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, make_documents, prose

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def make_low_quality_text(seed):
    # Synthetic text, deliberately corrupted for the test.
    words = prose(seed).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def test_base_metrics_match_reference(spark):
    words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        words,
        words[1:],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    texts = ["a a a", "a a a a", "x\nx\n \n \nx \n<x>|", *map(" ".join, boundary_cases)]
    rows = make_edge_case_rows() + list(enumerate(texts, 500))
    scored_df = score_quality(make_documents(spark, rows))
    assert_rows_equal(
        scored_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *expected_base_metrics(text)) for doc_id, text in rows],
    )
    assert scored_df.filter(
        "base_failed and kept or quality not between 0 and 1"
    ).isEmpty()


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.7, 0.95, 0.85])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.4, 0.95])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_drops_only_low_quality_documents_despite_random_rule(spark):
    rows = [(n, prose(n) if n < 150 else make_low_quality_text(n)) for n in range(180)]
    docs_df = make_documents(spark, rows)
    filtered_df = drop_low_quality(
        docs_df, [*RULES, Rule("coin", "word_chars % 2", 0.5, 0.5)]
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, docs_df.filter("doc_id < 150"))


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_documents(spark, [(n, prose(n, 50 + 10 * n)) for n in range(60)])
    assert drop_low_quality(docs_df).count() == 60
