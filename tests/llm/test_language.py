"""Test language identification on held-out texts and the correction for filter false positives."""

import numpy as np
import pytest

from linernotes.llm.language import (
    LanguageFilter,
    identify_languages,
    train_language_filter,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_rows,
    make_documents,
    prose,
    add_conflicting_columns,
)


def train_filter(spark, rows):
    labelled_df = spark.createDataFrame(rows, "lang string, text string")
    return train_language_filter(add_conflicting_columns(labelled_df))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, prose(n, 200, lang)) for lang in SYLLABLES for n in range(20)]
    noisy_rows = [
        ("de", prose(50, 200, "en")),
        (None, prose(51)),
        ("fr", None),
        ("fr", ""),
    ]
    return train_filter(spark, rows + rows[:3] + noisy_rows)


def test_identifies_language_of_held_out_documents_from_full_text(spark, model):
    examples = [
        (lang, prose(100 + n, 8, lang).upper()) for lang in SYLLABLES for n in range(20)
    ]
    examples.append(("fr", f"{prose(1, 40_000, 'de')} {prose(1, 160_000, 'fr')}"))
    docs_df = make_documents(spark, [(n, text) for n, (_, text) in enumerate(examples)])
    predictions_df = identify_languages(docs_df, model)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        enumerate(lang for lang, _ in examples),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        make_documents(spark, make_edge_case_rows()), model
    )
    expected = [
        (doc_id, 0.0)
        for doc_id, text in make_edge_case_rows()
        if not any(map(str.isalpha, text or ""))
    ]
    assert_rows_equal(
        predictions_df.filter("lang_pred = 'und'").select("doc_id", "score"), expected
    )
    assert predictions_df.filter("score between 0 and 1").count() == len(
        make_edge_case_rows()
    )


def test_corrects_for_false_positives_in_saturated_filter(spark, model):
    noise = np.random.default_rng(0).random(model.masks.shape) < 0.9
    saturated_filter = LanguageFilter(
        [*model.languages, "noise"],
        np.append(model.false_positive_rates, 0.81),
        model.masks | noise.astype(np.uint8) << 3,
    )
    mixed_text = f"{prose(7, 300, 'fr')} {prose(7, 150, 'en')}"
    (row,) = identify_languages(
        make_documents(spark, [(1, mixed_text)]), saturated_filter
    ).collect()
    assert row.lang_pred == "fr" and 0.5 < row.score < 0.81


def test_handles_multibyte_masks_and_tied_scores(spark):
    rows = [(letter, f"{letter * 4} " * 9) for letter in "abcdefghijk"] + [
        ("twin", "kkkk " * 9)
    ]
    docs_df = make_documents(spark, list(enumerate(text for _, text in rows)))
    predictions_df = identify_languages(docs_df, train_filter(spark, rows))
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), enumerate("abcdefghijkk")
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    predictions_df = identify_languages(
        make_documents(spark, [(1, "text")]), train_filter(spark, [])
    )
    assert_rows_equal(predictions_df, [(1, "und", 0.0)])
