"""Tests for the GRU gradients and for language identification on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from tallyfit.llm import gru, language, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

LANGUAGES = ["aa", "bb", "cc"]
TRAINING_ROWS = [
    (generate_text(seed, 80, name), name) for name in LANGUAGES for seed in range(20)
]
INVALID_TRAINING_ROWS = [
    (None, "aa"),
    ("", "dd"),
    ("1 2 3", "dd"),
    (generate_text(0), None),
    (generate_text(0), "und"),
]


def create_labelled_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "text string, lang string"))


def predict_languages(spark, model, texts):
    docs = create_documents_df(spark, [(None, text) for text in texts])
    return [
        row[0]
        for row in docs.select(language.identify_language("text", model)).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        create_labelled_df(spark, TRAINING_ROWS + INVALID_TRAINING_ROWS), n_updates=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(4, size=(5, 7))
    classes = rng.integers(3, size=5)
    windows[0, 4:] = gru.PADDING
    _, gradient = gru.loss_and_gradient(network, windows, classes)
    for name, weights in network._asdict().items():
        delta = 1e-6 * rng.standard_normal(weights.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                network._replace(**{name: perturbed}), windows, classes
            )[0]
            for perturbed in (weights + delta, weights - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-5
        )


def test_position_prediction_uses_bidirectional_context():
    network = gru.init_network(2, 4, np.random.default_rng(0))
    middle_predictions = gru.predict_positions(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    )[1, 0]
    assert len(set(middle_predictions)) == 3


def test_window_predictions_are_independent_of_batch_position():
    rng = np.random.default_rng(0)
    network = gru.init_network(3, 12, rng)
    window = rng.integers(256, size=(1, 64))
    batch_predictions = gru.predict_positions(network, window.repeat(509, axis=0))
    assert (batch_predictions == gru.predict_positions(network, window)).all()


def test_reused_batch_predictor_matches_trained_network():
    rng = np.random.default_rng(1)
    windows_by_class = [
        rng.integers(low, low + 40, size=(50, 16)) for low in (0, 10, 20)
    ]
    network = gru.train(windows_by_class, units=12, n_updates=40, seed=0)
    predictor = gru.BatchPredictor(network, n_windows=1, n_steps=16)
    for window in rng.integers(60, size=(20, 1, 16)):
        losses = [
            gru.loss_and_gradient(network, window, np.array([class_id]))[0]
            for class_id in range(3)
        ]
        assert -np.log(predictor(window)).mean(axis=(0, 2)) == pytest.approx(
            losses, abs=0.02
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample_documents):
    true_languages = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    result = queries.language_predictions(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_languages[row.doc_id] for row in result if row.held_out
    ]
    assert (
        len(result) == len(true_languages)
        and 0.25 < len(is_correct) / len(true_languages) < 0.42
    )
    assert np.mean(is_correct) > 0.98 and all(0 <= row.score <= 1 for row in result)


def test_prediction_uses_full_text(spark, model):
    mixed_text = f"{generate_text(50, 100, 'bb')} {generate_text(51, 600, 'cc')} {generate_text(52, 100, 'bb')}"
    monolingual_texts = [generate_text(99, 40, name) for name in LANGUAGES]
    predictions = predict_languages(
        spark, model, [*monolingual_texts, mixed_text, generate_long_text()]
    )
    assert [row.lang for row in predictions] == [*LANGUAGES, "cc", "aa"]
    assert predictions[3].probabilities == pytest.approx([0, 0.28, 0.72], abs=0.06)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]
    )
    assert predictions == predictions[::-1]
    for text, row in zip(EDGE_CASE_TEXTS, predictions):
        if any(map(str.isalpha, text or "")):
            assert row.lang in LANGUAGES and sum(row.probabilities) == pytest.approx(1)
        else:
            assert row == ("und", 0.0, [])


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark, model):
    training_df = create_labelled_df(spark, TRAINING_ROWS[::-1] * 2).repartition(5)
    retrained_model = language.fit_language_model(training_df, n_updates=60)
    assert retrained_model.languages == model.languages == LANGUAGES
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_heavy_duplication_does_not_affect_per_language_sampling(spark):
    duplicates = [(generate_text(0, 80, "cc"), "cc"), ("1 2 3", "bb")] * 3000
    baseline_model, model_with_duplicates = (
        language.fit_language_model(
            create_labelled_df(spark, rows), texts_per_language=10, n_updates=5
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS + duplicates)
    )
    assert model_with_duplicates.languages == LANGUAGES
    assert all(
        map(np.array_equal, model_with_duplicates.network, baseline_model.network)
    )


def test_filter_keeps_only_rows_with_identified_language(spark, model):
    mixed_text = " ".join(generate_text(7, 200, name)[:900] for name in LANGUAGES)
    valid_rows = [
        (1, generate_text(70)),
        (1, generate_text(70)),
        (None, generate_text(71, 50, "bb")),
    ]
    docs = create_documents_df(
        spark, [*valid_rows, (2, None), (3, "12 34"), (4, mixed_text)]
    )
    filtered_df = language.filter_by_language(docs, model)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert Counter(filtered_df.collect()) == Counter(
        create_documents_df(spark, valid_rows).collect()
    )
    assert language.filter_by_language(docs, model, languages=["bb"]).count() == 1


@pytest.mark.parametrize("rows", [[], INVALID_TRAINING_ROWS])
def test_model_without_valid_training_rows_predicts_undetermined(spark, rows):
    model = language.fit_language_model(create_labelled_df(spark, rows))
    assert predict_languages(spark, model, ["words"]) == [("und", 0.0, [])]
    assert (
        language.filter_by_language(
            create_documents_df(spark, [(1, "words"), (2, "")]), model
        ).count()
        == 1
    )
    assert predict_languages(spark, model, []) == []
