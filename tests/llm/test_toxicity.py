"""Test that the toxicity classifier chain generalises and trains on out-of-fold predictions.

The abusive texts are synthetic test data.
"""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linernotes.llm import toxicity
from linernotes.llm.logistic import SparseRows, fit_logistic, sigmoid
from linernotes.llm.queries import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    prose,
    add_conflicting_columns,
)


def test_logistic_regression_converges_on_selected_rows():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 6)) * (rng.random((400, 6)) < 0.5)
    labels = rng.random(400) < sigmoid(features @ np.arange(6))
    train_mask = np.arange(400) % 4 > 0
    empty_matrix = SparseRows(*np.empty((3, 0), int), (400, 0))
    weights = fit_logistic(empty_matrix.beside(features), labels, train_mask, ridge=2.0)
    gradient = (
        features[train_mask].T @ (sigmoid(features @ weights) - labels)[train_mask]
        + 2.0 * weights
    )
    assert gradient == pytest.approx(0, abs=0.05)


def test_assigns_categories_by_keyword_only_for_toxic_texts(spark):
    texts = [
        "You IDIOT!",
        "idiot scum",
        "idiotic",
        "take the trash out",
        None,
        "unlabelled",
    ]
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, None),
        (None, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    sample_df = toxicity.labelled_sample(
        make_documents(spark, list(enumerate(texts))), labels_df
    )
    category_flags = [F.col(name).cast("int") for name in toxicity.CATEGORIES]
    assert_rows_equal(
        sample_df.select("doc_id", *category_flags),
        [
            (0, 1, 0, 0, 1),
            (1, 1, 1, 0, 1),
            (2, 0, 0, 1, 1),
            (3, 0, 0, 0, 0),
            (4, 0, 0, 0, 0),
        ],
    )


def make_toxic_documents(spark, doc_ids):
    rows = []
    for doc_id in doc_ids:
        is_rude = doc_id % 5 == 0
        is_hostile = doc_id % 7 == 0
        text = (
            prose(doc_id, 60) + " blockhead" * 2 * is_rude + " or else" * 2 * is_hostile
        )
        rows.append(
            (
                doc_id,
                text,
                is_rude,
                None if doc_id % 11 == 0 else is_hostile,
                is_rude or is_hostile,
            )
        )
    schema = "doc_id long, text string, rude boolean, hostile boolean, either boolean"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def test_chain_uses_earlier_predictions_and_scores_edge_cases_as_non_toxic(spark):
    chain = toxicity.train_classifier_chain(
        make_toxic_documents(spark, range(400)), ["rude", "hostile", "either"]
    )
    assert all(chain[-1].weights[-3:-1] > 0)
    held_out_df = make_toxic_documents(spark, range(400, 470))
    scores_df = toxicity.score_toxicity(held_out_df, chain)
    predictions_df = scores_df.select(
        "doc_id", F.col("p_rude") > 0.5, F.col("p_either") > 0.5
    )
    assert_rows_equal(predictions_df, held_out_df.select("doc_id", "rude", "either"))
    edge_case_scores_df = toxicity.score_toxicity(
        make_documents(spark, make_edge_case_rows()), chain
    )
    assert edge_case_scores_df.filter("p_either < 0.5").count() == len(
        make_edge_case_rows()
    )


def test_chain_downweights_overfitted_classifier(spark):
    rng = Random(0)
    rows = [
        (f"token{n}", label, label) for n in range(80) for label in [rng.random() < 0.3]
    ]
    labelled_df = spark.createDataFrame(rows * 12, "text string, a boolean, b boolean")
    classifier_a, classifier_b = toxicity.train_classifier_chain(
        labelled_df, ["a", "b"]
    )
    assert len(classifier_a.terms) >= sum(label for _, label, _ in rows)
    assert abs(classifier_b.weights[-2]) < classifier_b.weights[:-2].mean() / 4


def test_duplicate_texts_do_not_dominate_training_sample(spark):
    labelled_df = make_toxic_documents(spark, range(400))
    held_out_df = make_toxic_documents(spark, range(400, 470))
    first_sampled_df = labelled_df.orderBy(F.xxhash64("text")).limit(1)
    duplicates_df = first_sampled_df.withColumn(
        "doc_id", F.explode(F.sequence(F.lit(1000), F.lit(3000)))
    )
    chain = toxicity.train_classifier_chain(
        labelled_df.union(duplicates_df), ["rude"], sample_rows=400
    )
    predictions_df = toxicity.score_toxicity(held_out_df, chain).select(
        "doc_id", F.col("p_rude") > 0.5
    )
    assert_rows_equal(predictions_df, held_out_df.select("doc_id", "rude"))


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = toxicity.train_classifier_chain(
        toxicity.labelled_sample(docs_df, labels_df.filter("doc_id % 4 > 0"))
    )
    scored_df = toxicity.score_toxicity(docs_df, chain).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    positive_rate = F.avg((F.col("p_toxic") > 0.5).cast("int"))
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(positive_rate).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
