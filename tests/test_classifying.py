"""Test the jobs that fit, save, load and apply classifiers against a NumPy reference."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tallyfit.jobs import classifying
from tallyfit.operators import dense
from tallyfit.plans import fitting
from tallyfit.sources.tables import table_path
from tallyfit.sources.versions import latest_output_folder
from tests import brute_force
from tests.support import assert_same_rows, create_df, read_rows, write_rows

QUERIES = [
    fitting.fit_and_score_job,
    fitting.classify_vectors_job,
    fitting.model_refresh_job,
]


def get_output_path(spark, output_dir, name):
    return str(Path(latest_output_folder(spark, str(output_dir)), name))


def expected_predictions(data_dir, width):
    rows = read_rows(data_dir, "wide_examples")
    rows = [row for row in rows if brute_force.is_finite_vector(row["features"], width)]
    labelled = [row for row in rows if row["y"] in (1, -1)]
    train, _ = brute_force.split_train_test(
        labelled, width + 1, lambda row: [1.0, *row["features"]]
    )
    weights, expected = train.fit(), []
    for row in rows:
        score = weights @ [1.0, *row["features"]]
        prediction = int(np.sign(score))
        misclassified = prediction != row["y"] if row["y"] in (1, -1) else None
        expected.append(
            (row["example_id"], row["phase"], width, score, prediction, misclassified)
        )
    return expected


def test_fit_and_score_job(result_of, data_dir):
    expected = expected_predictions(data_dir, 16)
    assert_same_rows(result_of(fitting.fit_and_score_job), expected, tolerance=1e-9)


@pytest.mark.parametrize("width", [1, 150])
def test_saved_model_reproduces_predictions_for_any_dimension(spark, tmp_path, width):
    rng = np.random.default_rng(width)
    path = table_path(str(tmp_path), "wide_examples")
    # Both vector lengths are equally frequent, so the job picks the smaller one.
    vectors = [rng.normal(size=width + i % 2).tolist() for i in range(800)]
    phases = ["train"] * 600 + ["test"] * 200
    labels = rng.choice([-1.0, 1.0], 800)
    write_rows(path, "wide_examples", zip(range(800), phases, vectors, labels))
    expected = expected_predictions(str(tmp_path), width)
    predictions = classifying.fit_and_score(spark, path, f"{tmp_path}/fit")
    assert_same_rows(predictions, expected, tolerance=1e-9)

    errors = spark.read.json(get_output_path(spark, tmp_path / "fit", "errors")).select(
        "phase", "error"
    )
    error_rates = {
        phase: np.mean([row[-1] for row in expected if row[1] == phase])
        for phase in phases
    }
    assert_same_rows(errors, error_rates.items())
    model_path = get_output_path(spark, tmp_path / "fit", "model")
    reloaded_predictions = classifying.apply_model(
        spark, model_path, path, f"{tmp_path}/again"
    )
    assert_same_rows(reloaded_predictions, expected, tolerance=1e-9)


def test_classify_vectors_job(result_of, data_dir):
    rows = read_rows(data_dir, "embeddings")
    rows = [row for row in rows if brute_force.is_finite_vector(row["embedding"], 64)]
    x = np.reshape([[1.0, *row["embedding"]] for row in rows], (-1, 65))
    labels = np.array([row["label"] for row in rows], float)
    has_label = ~np.isnan(labels)
    classes = np.unique(labels[has_label])
    scores = (
        x
        @ np.linalg.pinv(x[has_label], 1e-10)
        @ np.where(labels[has_label, None] == classes, 1, -1)
    )
    expected = []
    for row, class_scores in zip(rows, scores):
        prediction = int(classes[class_scores >= class_scores.max() - 1e-9].min())
        misclassified = None if row["label"] is None else prediction != row["label"]
        expected.append(
            (
                row["vec_id"],
                row["label"],
                64,
                class_scores.max(),
                prediction,
                misclassified,
            )
        )
    assert_same_rows(result_of(fitting.classify_vectors_job), expected, tolerance=1e-9)


def test_confusion_matrix_counts_labelled_vectors(spark, sample_dir, tmp_path):
    predictions = fitting.classify_vectors_job(
        spark, sample_dir, f"{tmp_path}/out"
    ).collect()
    counts = Counter(
        (row.label, row.predicted) for row in predictions if row.label is not None
    )
    report = spark.read.json(get_output_path(spark, tmp_path / "out", "confusion"))
    assert {(row.label, row.predicted): row.n for row in report.collect()} == counts


@pytest.mark.parametrize("values_at_once", [3, 100])
def test_near_ties_resolve_to_smallest_label_for_any_block_size(spark, values_at_once):
    rows = [(5, [0.0, 1.0]), (3, [-6e-10, 1.0]), (1, [-12e-10, 1.0]), (9, [0.0, -1.0])]
    models = create_df(spark, rows, "label int, weights array<double>")
    vectors = create_df(spark, [([2.0],), ([-4.0],)], "features array<double>")
    result = dense.classify(vectors, models, 1, values_at_once)
    assert_same_rows(result, [([2.0], 2.0, 3), ([-4.0], 4.0, 9)])


def test_model_refresh_job(result_of, data_dir):
    models = sorted(
        read_rows(data_dir, "stored_models"), key=lambda model: model["model_id"]
    )
    latest_models = {
        m["run_id"]: m for m in models if brute_force.is_finite_vector(m["weights"], 3)
    }
    points_by_run = brute_force.group_by_run(
        brute_force.read_labelled_points(data_dir, "line_examples")
    )
    expected = []
    for run_id in {*points_by_run, *latest_models}:
        (train, test), old_model = brute_force.split_train_test(
            points_by_run[run_id], 3
        ), latest_models.get(run_id)
        old_errors = test.mistakes(old_model["weights"]) if old_model else None
        refit_errors = test.mistakes(train.fit()) if train.n else None
        if old_model or train.n:
            use_refit = not old_model or bool(train.n) and refit_errors < old_errors
            weights = train.fit() if use_refit else old_model["weights"]
            old_id = old_model["model_id"] if old_model else None
            expected.append(
                (run_id, test.n, old_id, old_errors, refit_errors, use_refit, *weights)
            )
    assert_same_rows(
        result_of(fitting.model_refresh_job), expected, rel=1e-7, tolerance=2e-9
    )


def test_model_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first = fitting.model_refresh_job(spark, awkward_dir, f"{tmp_path}/first")
    models_path = get_output_path(spark, tmp_path / "first", "stored_models")
    points_path = table_path(awkward_dir, "line_examples")
    second = classifying.refresh_models(
        spark, points_path, models_path, f"{tmp_path}/second"
    )
    assert first.where("refit_won").count() > second.where("refit_won").count() == 0
    assert_same_rows(*(df.select("run_id", "w0", "w1", "w2") for df in (first, second)))
