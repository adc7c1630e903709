"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes that a text is good or bad, or abstains. Expectation-maximisation estimates each
rule's accuracy on good and bad texts from the agreement between rules, without labels. Texts are
filtered on their posterior probability of being good, so one unreliable rule cannot reject a text.

Metrics are computed in one pass. The model depends only on the votes, so it is fitted on the count
of each distinct vote pattern: at most ``3 ** len(rules)`` rows regardless of corpus size.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.texts import fragment_spans, long_id, apply_text_udf
from linernotes.sources.scratch import materialise

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Ratios are unreliable for very short texts, so all rules abstain below this word count.
MIN_WORDS_TO_VOTE = 20

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = string.whitespace.encode()
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.punctuation + string.digits).encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Priors that initialise EM: the fraction of good texts, and rule accuracy on good and bad texts.
# They also carry a pseudo-count of _PRIOR_DOCUMENTS to stabilise the fit on a small or clean corpus.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 20
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class TextMetrics(NamedTuple):
    """Per-text metrics used by the quality rules. Words are separated by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_top_word: int
    n_capitals: int
    n_non_letters: int
    n_letter_words: int
    n_exclamations: int


class Rule(NamedTuple):
    """A labelling function that thresholds a SQL expression over the metrics. Lower is better."""

    name: str
    expression: str
    good_below: float
    bad_above: float

    def vote(self) -> Column:
        """Return the vote column: 1 for good, -1 for bad, 0 to abstain."""
        value = F.when(F.col("n_words") >= MIN_WORDS_TO_VOTE, F.expr(self.expression))
        return (
            F.when(value < self.good_below, 1)
            .when(value > self.bad_above, -1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.1),
    Rule("non_letters", "n_non_letters / word_chars", 0.08, 0.2),
    Rule("letterless_words", "1 - n_letter_words / n_words", 0.05, 0.2),
    Rule("capitals", "n_capitals / word_chars", 0.1, 0.3),
    Rule("exclamations", "n_exclamations / n_words", 0.02, 0.2),
    Rule("word_length", "abs(word_chars / n_words - 6.5)", 2.5, 3.5),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    Rule("repeated_phrases", "n_repeat_words / n_words", 0.15, 0.35),
    Rule("dominant_word", "n_top_word / n_words", 0.12, 0.25),
    Rule("small_vocabulary", "1 - ln(n_distinct_words) / ln(n_words)", 0.15, 0.3),
)


class LabelModel(NamedTuple):
    """The estimated fraction of good texts and each rule's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the weights of each rule's good and bad votes.

        A rule that performs worse than chance is ignored rather than inverted.
        """
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.maximum(good_weights, 0), np.minimum(bad_weights, 0)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = [
            F.when(votes[i] > 0, good_weight)
            .when(votes[i] < 0, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        ]
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))


def _iter_words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(text[span].split() for span in fragment_spans(text))


def _count_repeated_trigram_words(word_ids: np.ndarray) -> int:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    columns = word_ids[:-2], word_ids[1:-1], word_ids[2:]
    order = np.lexsort(columns)
    prev_indices, next_indices = order[:-1], order[1:]
    for column in columns:
        is_equal = column[prev_indices] == column[next_indices]
        prev_indices = prev_indices[is_equal]
        next_indices = next_indices[is_equal]
    if not len(prev_indices):
        return 0
    is_repeated = np.zeros(len(order), bool)
    is_repeated[prev_indices] = is_repeated[next_indices] = True
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def _compute_metrics(text: bytes) -> TextMetrics:
    # Use the position of each word's first occurrence as its id.
    word_ids = np.fromiter(
        map({}.setdefault, _iter_words(text), range(len(text))), np.int32
    )
    frequencies = np.bincount(word_ids)
    lines = [line for line in text.split(b"\n") if line.strip()]
    alpha_text = text.translate(None, _NON_LETTERS)

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return TextMetrics(
        n_words=len(word_ids),
        word_chars=len(text) - count_bytes(_WHITE_SPACE + _CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(word_ids),
        n_lines=len(lines),
        n_distinct_words=np.count_nonzero(frequencies),
        n_top_word=frequencies.max(initial=0),
        n_capitals=count_bytes(_CAPITALS),
        n_non_letters=len(text) - len(alpha_text),
        n_letter_words=sum(
            len(alpha_text[span].split()) for span in fragment_spans(alpha_text)
        ),
        n_exclamations=text.count(b"!"),
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    metrics = [
        _compute_metrics(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(
        metrics, pa.struct([(name, pa.int64()) for name in TextMetrics._fields])
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts."""
    good_votes, bad_votes = patterns > 0, patterns < 0

    def smooth_rate(
        successes: np.ndarray, total: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)

    good_counts = bad_counts = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel(
            float(
                smooth_rate(
                    good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD
                )
            ),
            smooth_rate(
                good_counts @ good_votes,
                good_counts @ (good_votes | bad_votes),
                _PRIOR_ON_GOOD,
            ),
            smooth_rate(
                bad_counts @ bad_votes,
                bad_counts @ (good_votes | bad_votes),
                _PRIOR_ON_BAD,
            ),
        )
        prior, good_weights, bad_weights = model.log_odds()
        expected_good = counts / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.abs(expected_good - good_counts).sum() + np.abs(
            counts - expected_good - bad_counts
        ).sum() <= (_TOLERANCE * counts.sum()):
            break
        good_counts = expected_good
        bad_counts = counts - expected_good
    return model


def _with_quality_scores(
    docs: DataFrame, passthrough: Column, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    metrics_df = docs.select(
        passthrough.alias("carried"),
        apply_text_udf(_compute_batch_metrics, schema).alias("of"),
    )
    votes_df = materialise(metrics_df.select("carried", "of.*")).withColumn(
        "votes", F.array(*[rule.vote() for rule in rules])
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = fit_label_model(
        np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules)),
        np.array([count for _, count in pattern_counts]),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    scored_df = votes_df.withColumns(
        {"base_failed": base_failed, "quality": model.posterior(F.col("votes"))}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``TextMetrics`` fields, ``votes``, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    more than half of their words in repeated trigrams. Any other text is kept if ``quality``, its
    posterior probability of being good, is at least ``threshold``. Rows with null ids and duplicate
    rows are scored normally, and each contributes to the fit.
    """
    return _with_quality_scores(docs, long_id(), rules, threshold).withColumnRenamed(
        "carried", "doc_id"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with all input columns. No text is shuffled."""
    return (
        _with_quality_scores(docs, F.struct("*"), rules, threshold)
        .filter("kept")
        .select("carried.*")
    )
