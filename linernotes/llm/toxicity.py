"""Multi-label toxicity classification with a linear classifier chain (Read et al., 2011).

Each classifier is a logistic regression on a text's term features and the probabilities of the
preceding categories. During training those probabilities are out-of-fold predictions, so each
classifier learns how reliable its predecessors are on unseen text.

The chain is fitted on a bounded sample of labelled rows. Scoring is one pass over all documents
with no shuffle, and the model, a few thousand weights, is serialised in the task closure.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.logistic import SparseRows, fit_logistic, sigmoid
from linernotes.llm.texts import (
    folded_words,
    iter_fragments,
    long_id,
    apply_text_udf,
    clean_utf8_text,
)
from linernotes.sources.scratch import materialise

SAMPLE_ROWS = 16_000
MAX_COPIES = 16
FOLDS = 4
TERMS_PER_CLASSIFIER = 2048

# Common English keywords used to assign a category to text that is already labelled toxic.
CUE_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
CATEGORIES = (*CUE_WORDS, "veiled", "toxic")

# Terms are whole words plus word prefixes of this length, which approximate stems.
_STEM_BYTES = 6
_TERM_BITS = 31
# Added to each text's word count to smooth the term frequencies of short texts.
_SMOOTHING_WORDS = 100
# Critical value of the likelihood-ratio statistic at p = 0.001.
_MIN_CHI_SQUARED = 10.83
_RIDGE = 1.0
# Scaling up the bias and chained probability features nearly exempts them from the ridge penalty.
_CHAIN_SCALE = 10.0
_TERM_SCALE = 20.0


class CategoryClassifier(NamedTuple):
    """A category's selected terms, with weights for the terms, preceding categories and bias."""

    category: str
    terms: np.ndarray
    weights: np.ndarray


class _TermFeatures(NamedTuple):
    """A sparse document-term matrix: text index, term and scaled square root of term frequency."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_texts: int

    def inputs(self, selected_terms: np.ndarray, earlier: np.ndarray) -> SparseRows:
        """Build a feature matrix from the selected terms, preceding probabilities and a bias."""
        columns = (
            pc.index_in(self.terms, pa.array(selected_terms)).fill_null(-1).to_numpy()
        )
        idx = np.flatnonzero(columns >= 0)
        shape = (self.n_texts, len(selected_terms))
        dense = np.c_[earlier, np.ones(self.n_texts)] * _CHAIN_SCALE
        return SparseRows(self.rows[idx], columns[idx], self.values[idx], shape).beside(
            dense
        )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return packed (text index, term) keys, their counts and each text's word count."""
    words = folded_words(texts)
    word_counts = np.diff(words.offsets)
    rows = np.repeat(np.arange(len(texts)), word_counts)
    has_stem = words.stops - words.starts > _STEM_BYTES
    hashes = np.concatenate([words.hashes(), ~words.hashes(_STEM_BYTES)[has_stem]])
    terms = (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)
    keys = np.concatenate([rows, rows[has_stem]]) << _TERM_BITS | terms
    return *np.unique(keys, return_counts=True), word_counts


def _extract_term_features(texts: pa.Array) -> _TermFeatures:
    fragment_counts = map(_count_terms, iter_fragments(texts))
    keys, counts, word_counts = next(fragment_counts)
    for next_keys, next_counts, next_word_counts in fragment_counts:
        keys, inverse = np.unique(
            np.concatenate([keys, next_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, next_counts]))
        word_counts += next_word_counts
    rows, terms = np.divmod(keys, 1 << _TERM_BITS)
    values = _TERM_SCALE * np.sqrt(counts / (word_counts[rows] + _SMOOTHING_WORDS))
    return _TermFeatures(
        rows, terms.astype(np.int32), values.astype(np.float32), len(texts)
    )


def _build_term_lists(texts: pa.Array) -> pa.Array:
    features = _extract_term_features(texts)
    pairs = pa.StructArray.from_arrays(
        [features.terms, features.values], ["term", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(features.rows, np.arange(len(texts) + 1)), pairs
    )


def _select_features(
    sample: _TermFeatures, labels: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Return the indices of the top terms significantly overrepresented in positive rows."""
    weights = used[sample.rows]
    is_positive = labels[sample.rows]
    total = np.bincount(sample.terms, weights)
    positive = np.bincount(sample.terms[is_positive], weights[is_positive], len(total))
    expected = total * (positive.sum() / max(total.sum(), 1))
    terms = np.flatnonzero(positive > expected)
    total = total[terms]
    positive = positive[terms]
    expected = expected[terms]
    negative = total - positive
    g_statistic = 2 * positive * np.log(positive / expected)
    g_statistic += 2 * negative * np.log(np.maximum(negative, 1) / (total - expected))
    top_idx = np.argsort(-g_statistic, kind="stable")[:TERMS_PER_CLASSIFIER]
    return terms[top_idx[g_statistic[top_idx] >= _MIN_CHI_SQUARED]].astype(
        sample.terms.dtype
    )


def _fit_classifier(
    sample: _TermFeatures, earlier: np.ndarray, labels: np.ndarray, used: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit with sample weights ``used``; return terms, model weights and all rows' probabilities."""
    terms = _select_features(sample, labels, used)
    features = sample.inputs(terms, earlier)
    weights = fit_logistic(features, labels, used, _RIDGE)
    return terms, weights, sigmoid(features.times(weights))


def _assign_stratified_folds(
    hashes: np.ndarray, targets: np.ndarray, n_folds: int
) -> np.ndarray:
    """Assign rows to folds stratified by label set, keeping equal text hashes in the same fold."""
    _, first_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    return (np.argsort(np.lexsort(targets[first_idx].T)) % n_folds)[inverse]


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    cue_words: Mapping[str, Sequence[str]] = CUE_WORDS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Build a training sample with one column per category from binary ``toxic`` labels.

    At most ``sample_rows`` ids are sampled by hash. A toxic text is assigned every category with a
    matching cue word, or ``veiled`` if none match. Cue words never make a text toxic. Labels with
    a null id or value are ignored, and an id with conflicting labels is treated as toxic.
    """
    valid_labels = labels.select(long_id(), F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    texts = docs.select(long_id(), clean_utf8_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    category_flags = {
        category: F.col("toxic") & F.arrays_overlap(words, F.lit(list(cues)))
        for category, cues in cue_words.items()
    }
    is_veiled = F.col("toxic") & ~F.array_contains(
        F.array(F.lit(False), *category_flags), True
    )
    categorised = texts.withColumns(category_flags).withColumn("veiled", is_veiled)
    return materialise(
        categorised.select("doc_id", "text", *category_flags, "veiled", "toxic")
    )


def _collect_training_sample(
    labelled: DataFrame, categories: Sequence[str], sample_rows: int, max_copies: int
) -> pa.Table:
    """Collect terms, targets and copy counts for the distinct rows with the smallest text hashes.

    Sampling uses only the hash and targets, so only the sampled texts are shuffled.
    """
    targets = F.array(
        *[F.coalesce(F.col(name).cast("int"), F.lit(-1)) for name in categories]
    )
    hashed = labelled.select(
        F.xxhash64(clean_utf8_text()).alias("draw"), targets.alias("targets"), "text"
    )
    keys = ["draw", "targets"]
    copies = F.least(F.count("*"), F.lit(max_copies)).cast("int")
    sampled = (
        hashed.groupBy(*keys)
        .agg(copies.alias("copies"))
        .orderBy(*keys)
        .limit(sample_rows)
    )
    texts = hashed.join(F.broadcast(sampled), keys).dropDuplicates(keys)
    terms = apply_text_udf(
        _build_term_lists, "array<struct<term: int, value: float>>"
    ).alias("terms")
    return texts.orderBy(*keys).select(*keys, "copies", terms).toArrow()


def train_classifier_chain(
    labelled: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    n_folds: int = FOLDS,
    sample_rows: int = SAMPLE_ROWS,
    max_copies: int = MAX_COPIES,
) -> list[CategoryClassifier]:
    """Fit one classifier per category, in order, on ``text`` and a 0/1 label column for each.

    At most ``sample_rows`` distinct rows are sampled by text hash. Duplicates are collapsed into
    one row, weighted by their count up to ``max_copies``, and held out together. A null label
    excludes the row from that category's classifier. The input is scanned twice.
    """
    table = _collect_training_sample(labelled, categories, sample_rows, max_copies)
    pairs = pc.list_flatten(table["terms"])
    encoded = pc.struct_field(pairs, "term").dictionary_encode().combine_chunks()
    sample = _TermFeatures(
        pc.list_parent_indices(table["terms"]).cast(pa.int32()).to_numpy(),
        encoded.indices.to_numpy(),
        pc.struct_field(pairs, "value").to_numpy(),
        len(table),
    )
    all_targets = (
        pc.list_flatten(table["targets"]).to_numpy().reshape(-1, len(categories))
    )
    fold_ids = _assign_stratified_folds(table["draw"].to_numpy(), all_targets, n_folds)
    chain, oof_probs = [], np.empty((len(table), 0))
    for category, target in zip(categories, all_targets.T):
        fit = partial(_fit_classifier, sample, oof_probs, target > 0)
        sample_weights = table["copies"].to_numpy() * (target >= 0)
        terms, weights, _ = fit(sample_weights)
        chain.append(
            CategoryClassifier(category, encoded.dictionary.to_numpy()[terms], weights)
        )
        fold_probs = [
            fit(sample_weights * (fold_ids != fold))[2] for fold in range(n_folds)
        ]
        oof_probs = np.c_[oof_probs, np.choose(fold_ids, fold_probs)]
    return chain


def score_toxicity(docs: DataFrame, chain: Sequence[CategoryClassifier]) -> DataFrame:
    """Return ``doc_id`` and a ``p_<category>`` probability column for each category in the chain.

    Null or empty text is scored like text with none of the selected terms. A chain trained on no
    rows predicts 0.5 for every category.
    """
    names = [f"p_{model.category}" for model in chain]

    def predict(texts: pa.Array) -> pa.Array:
        features = _extract_term_features(texts)
        probs = np.empty((len(texts), 0))
        for model in chain:
            probs = np.c_[
                probs, sigmoid(features.inputs(model.terms, probs).times(model.weights))
            ]
        return pa.StructArray.from_arrays(list(probs.T), names)

    scores = apply_text_udf(predict, ", ".join(f"`{name}` double" for name in names))
    return docs.select(long_id(), scores.alias("scores")).select("doc_id", "scores.*")
