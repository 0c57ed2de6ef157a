"""Single-machine reference implementations of the learning algorithms, to verify the Spark jobs."""

import math
from collections import defaultdict
from statistics import fmean
from typing import NamedTuple

import numpy as np

from tests.support import read_rows


class Sample(NamedTuple):
    """Examples sorted by ID, with feature matrix ``x`` (one row per example) and labels ``y``."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def where(self, mask):
        return Sample(self.ids[mask], self.x[mask], self.y[mask])

    def fit(self):
        return np.linalg.pinv(self.x, rcond=1e-10) @ self.y

    def mistakes(self, weights, tolerance=1e-9):
        return int(np.sum(~(self.y * (self.x @ np.asarray(weights)) > tolerance)))

    def error(self, weights, tolerance=1e-9):
        return self.mistakes(weights, tolerance) / self.n if self.n else None

    @property
    def n(self):
        return len(self.y)


def is_finite_vector(values, length):
    return len(values or ()) == length and all(
        v is not None and math.isfinite(v) for v in values
    )


def mean(values):
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None


def as_sample(rows, feature_fn, width):
    rows = sorted(rows, key=lambda row: row["example_id"])
    x = np.array([feature_fn(row)[:width] for row in rows]).reshape(len(rows), width)
    return Sample(
        np.array([r["example_id"] for r in rows]), x, np.array([r["y"] for r in rows])
    )


def quadratic(row):
    x1, x2 = row["x1"], row["x2"]
    return [1.0, x1, x2, x1 * x2, x1 * x1, x2 * x2]


def read_labelled_points(data_dir, table, label=lambda row: row["y"]):
    rows = [
        row
        for row in read_rows(data_dir, table)
        if is_finite_vector([row["x1"], row["x2"]], 2)
    ]
    return [{**row, "y": label(row)} for row in rows if label(row) in (1, -1)]


def split_train_test(rows, width, feature_fn=quadratic):
    """Split rows by ``phase`` into training and test samples."""
    return tuple(
        as_sample([row for row in rows if row["phase"] == phase], feature_fn, width)
        for phase in ("train", "test")
    )


def group_by_run(rows):
    rows_by_run = defaultdict(list)
    for row in rows:
        rows_by_run[row["run_id"]].append(row)
    return rows_by_run


def read_trainable_runs(data_dir, table, width, **label_kwargs):
    """Return the training and test samples of every run that has training rows."""
    rows_by_run = group_by_run(read_labelled_points(data_dir, table, **label_kwargs))
    splits = {
        run_id: split_train_test(rows, width) for run_id, rows in rows_by_run.items()
    }
    return {
        run_id: (train, test) for run_id, (train, test) in splits.items() if train.n
    }


def read_wide_train_test(data_dir):
    rows = read_rows(data_dir, "wide_examples")
    valid_rows = [
        row
        for row in rows
        if is_finite_vector(row["features"], 16) and row["y"] in (1, -1)
    ]
    return split_train_test(valid_rows, 17, lambda row: [1.0, *row["features"]])


def read_train_sizes(data_dir):
    return {
        row["run_id"]: row["train_size"] for row in read_rows(data_dir, "line_runs")
    }


def train_perceptron(sample, initial_weights=None, max_epochs=200, order=None):
    """Train a perceptron and return ``(*weights, n_updates, n_epochs, converged)``."""
    weights = list(initial_weights or [0.0] * sample.x.shape[1])
    examples = list(zip(sample.x.tolist(), sample.y.tolist()))
    n_updates = 0
    for epoch in range(max_epochs):
        updates_before = n_updates
        for index in order(sample.ids, epoch) if order else range(sample.n):
            x, y = examples[index]
            score = 0.0
            for weight, value in zip(weights, x):
                score += weight * value
            if not y * score > 0:
                weights = [weight + y * value for weight, value in zip(weights, x)]
                n_updates += 1
        if n_updates == updates_before:
            return *weights, n_updates, epoch + 1, True
    return *weights, n_updates, max_epochs, False
