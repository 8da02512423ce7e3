"""Tests for language identification on texts outside the training set."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    collect_row_counts,
    make_documents_df,
    generate_text,
    stored_rows,
)

UNCLASSIFIABLE_TEXTS = [None, "", " \n", "12 34 !?", "😀"]


def make_labelled_rows(seeds, n_words):
    return [
        (seed, generate_text(seed, n_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, text, "xx") for text in UNCLASSIFIABLE_TEXTS] + [
        (1, "no label", None)
    ]
    rows = (
        make_labelled_rows(range(80), 60)
        + make_labelled_rows([0] * 50, 60)
        + invalid_rows
    )
    return language.train_language_model(
        make_documents_df(spark, rows), max_examples=30, landmarks=60
    )


def test_kernel_counts_shared_ngrams_of_all_orders():
    texts = ["The cat, the hat", "that Cat", "Übung"]
    padded = [b" " + text.replace(",", " ").encode().lower() + b"   " for text in texts]
    exact_sets = [
        {
            text[start : start + n]
            for n in language.ORDERS
            for start in range(len(text) - 3)
        }
        for text in padded
    ]
    hashed_sets = language.ngram_sets(pa.array(texts))
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in exact_sets] for a in exact_sets
    ]
    assert np.allclose(language.presence_kernel(hashed_sets, hashed_sets), expected)


def test_classifies_unseen_texts_of_any_length(spark, model):
    rows = (
        make_labelled_rows(range(100, 130), 4)
        + make_labelled_rows(range(200, 210), 200)
        + make_labelled_rows([None, 7, 7], 60_000)
    )
    predictions = (
        language.identify_languages(make_documents_df(spark, rows), model)
        .select("lang", "lang_pred", "score")
        .collect()
    )
    assert model.languages == sorted(SYLLABLES)
    assert len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.lang and 0.2 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_is_independent_of_batching(model):
    texts = pa.array(
        ["1 " * 400_000 + generate_text(1, 50, "ru"), generate_text(2, 50, "de")]
    )
    batch_predictions = model.predict(texts).to_pylist()
    assert [prediction["lang_pred"] for prediction in batch_predictions] == ["ru", "de"]
    assert (
        batch_predictions
        == model.predict(texts[:1]).to_pylist() + model.predict(texts[1:]).to_pylist()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language.identify_languages(
        make_documents_df(spark, list(enumerate(UNCLASSIFIABLE_TEXTS))), model
    )
    assert collect_row_counts(predictions_df, "lang_pred", "score") == {
        ("und", 0.0): len(UNCLASSIFIABLE_TEXTS)
    }


def test_filter_drops_undetermined_unknown_and_excluded_languages(spark, model):
    known_rows = make_labelled_rows([300, 300], 30)
    docs_df = make_documents_df(
        spark,
        [*known_rows, (1, "完全不同的文字系统"), *enumerate(UNCLASSIFIABLE_TEXTS)],
    )
    assert collect_row_counts(
        language.filter_by_language(docs_df, model)
    ) == collect_row_counts(make_documents_df(spark, known_rows))
    assert collect_row_counts(
        language.filter_by_language(docs_df, model, wanted=["de"]), "lang"
    ) == {("de",): 2}


def test_handles_empty_training_set(spark):
    empty_model = language.train_language_model(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "words"), (2, "42")])
    assert collect_row_counts(
        language.identify_languages(docs_df, empty_model), "lang_pred"
    ) == {("und",): 2}
    assert collect_row_counts(
        language.filter_by_language(docs_df, empty_model), "doc_id"
    ) == {(1,): 1}


def test_query_is_accurate_on_held_out_documents(spark, recorded_medium):
    labels = dict(stored_rows(recorded_medium, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, recorded_medium).collect()
    match_counts = Counter(
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    )
    assert len(predictions) == len(labels) and match_counts.total() > 0.2 * len(labels)
    assert match_counts[True] >= 0.98 * match_counts.total()
