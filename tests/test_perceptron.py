"""Tests for perceptrons and other mistake-driven models against a brute-force reference."""

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from tallyfit.functions.linear import linear_design, quadratic_design
from tallyfit.functions.perceptron_rule import (
    TrainingState,
    resume_training,
    train_groups,
    epoch_sort_keys,
)
from tallyfit.functions.randomness import DEFAULT_SEED
from tallyfit.jobs.training import batch_perceptron, train_batch_perceptron
from tallyfit.operators import boundaries
from tallyfit.operators.perceptron import fit_perceptrons
from tallyfit.plans import fitting, streams, studies
from tests import brute_force
from tests.brute_force import mean, train_perceptron, read_trainable_runs
from tests.support import (
    assert_same_rows,
    create_df,
    measure_peak_memory,
    read_rows,
    measure_input_rows,
    write_rows,
)

QUERIES = [
    fitting.perceptron_batch,
    fitting.perceptron_by_group,
    fitting.perceptron_warm_start,
    fitting.refine_quadratic_fit,
    fitting.wide_separator_fit,
    streams.stream_perceptron,
    studies.evaluate_perceptron,
    studies.evaluate_warm_perceptron,
    studies.perceptron_study,
    studies.warm_perceptron_study,
]

POINTS_SCHEMA = "example_id bigint, run_id bigint, x1 double, x2 double, y double"
LOGICAL_AND = [
    (1, 1, 1.0, 1.0, 1.0),
    (2, 1, 1.0, -1.0, -1.0),
    (3, 1, -1.0, 1.0, -1.0),
    (4, 1, -1.0, -1.0, -1.0),
]


def assert_identical(actual, expected):
    assert_same_rows(actual, expected, rel=0.0, tolerance=0.0)


def make_epoch_shuffler(seed):
    return lambda ids, epoch: epoch_sort_keys(ids, epoch, seed).argsort()


def generate_random_runs(run_specs, seed=0):
    rng = np.random.default_rng(seed)
    ids = iter((rng.permutation(100_000) * 1_000_003 - 10**10).tolist())

    def generate_label(x1, x2, noise):
        return 1.0 if (0.2 + x1 - 0.7 * x2 > 0) != (rng.random() < noise) else -1.0

    return [
        (next(ids), run, x1, x2, generate_label(x1, x2, noise))
        for run, (size, noise) in run_specs.items()
        for x1, x2 in rng.uniform(-1, 1, (size, 2)).tolist()
    ]


def build_samples_by_run(rows, width=3):
    records = [
        dict(zip(("example_id", "run_id", "x1", "x2", "y"), row)) for row in rows
    ]
    runs = brute_force.group_by_run(records).items()
    return {
        run: brute_force.as_sample(run_rows, brute_force.quadratic, width)
        for run, run_rows in runs
    }


def test_logical_and_matches_hand_computed_weights(spark):
    points = create_df(spark, LOGICAL_AND, POINTS_SCHEMA)
    cold_start_df = fit_perceptrons(points, linear_design(), ["run_id"])
    assert_identical(cold_start_df, [(1, 4, -1.0, 1.0, 1.0, 3, 2, True)])
    initial_models = create_df(
        spark, [(1, -0.5, 0.5, 0.5)], "run_id bigint, w0 double, w1 double, w2 double"
    )
    warm_start_df = fit_perceptrons(points, linear_design(), ["run_id"], initial_models)
    assert_identical(warm_start_df, [(1, 4, -0.5, 0.5, 0.5, 0, 1, True)])


def test_shuffles_are_uniform_and_differ_between_epochs():
    ids = np.arange(10**10, 10**10 + 3)
    orders = [tuple(epoch_sort_keys(ids, epoch, 1).argsort()) for epoch in range(6_000)]
    assert len(set(orders)) == 6
    assert all(abs(orders.count(order) - 1_000) < 150 for order in set(orders))


@pytest.mark.parametrize("width", [3, 6])
@pytest.mark.parametrize("seed", [None, 5])
def test_vectorized_group_training_matches_reference(seed, width):
    run_specs = {run: (1 + run % 16, run % 3 * 0.2) for run in range(300)}
    samples = list(
        build_samples_by_run(generate_random_runs(run_specs), width).values()
    )
    initial_weights = (
        np.random.default_rng(1).normal(size=(300, width))
        * (np.arange(300) % 2)[:, None]
    )
    ids = np.concatenate([sample.ids[::-1] for sample in samples])
    updates = np.hstack([(sample.x.T * sample.y)[:, ::-1] for sample in samples])
    results = train_groups(
        initial_weights, np.array([s.n for s in samples]), ids, updates, seed, 30
    )
    for result, sample, weights in zip(
        results, samples, initial_weights.tolist(), strict=True
    ):
        expected = train_perceptron(
            sample, weights, 30, make_epoch_shuffler(seed) if seed else None
        )
        assert (
            *result.weights,
            result.n_updates,
            result.n_epochs,
            result.converged,
        ) == expected


@pytest.mark.parametrize(("n_groups", "longest"), [(2_000, 1_000), (12, 200_000)])
def test_group_training_peak_memory_is_below_input_size(n_groups, longest):
    rng = np.random.default_rng(0)
    sizes = rng.integers(longest // 2, longest, n_groups)
    initial_weights = rng.normal(size=(n_groups, 3))
    ids = rng.permutation(sizes.sum())
    updates = rng.normal(1.5, size=(3, sizes.sum()))
    results, peak_bytes = measure_peak_memory(
        lambda: train_groups(initial_weights, sizes, ids, updates, 5, 2)
    )
    for result, weights, size, end in zip(
        results, initial_weights, sizes, sizes.cumsum(), strict=True
    ):
        group_slice = slice(end - size, end)
        expected = resume_training(
            TrainingState(weights.tolist()),
            ids[group_slice],
            updates[:, group_slice],
            5,
            2,
        )
        assert (*result.weights, *result[1:]) == (*expected.weights, *expected[1:])
    assert peak_bytes < updates.nbytes


@pytest.mark.parametrize("seed", [None, 5])
def test_groups_exceeding_task_row_limit_match_reference(spark, seed):
    rows = generate_random_runs({1: (3_000, 0.0), None: (1_500, 0.0), 3: (40, 0.2)})
    models = fit_perceptrons(
        create_df(spark, rows, POINTS_SCHEMA),
        linear_design(),
        ["run_id"],
        shuffle_seed=seed,
        task_rows=900,
    )
    shuffler = make_epoch_shuffler(seed) if seed else None
    expected = [
        (run, s.n, *train_perceptron(s, order=shuffler))
        for run, s in build_samples_by_run(rows).items()
    ]
    assert_identical(models, expected)


@pytest.mark.parametrize("seed", [None, 5])
def test_large_noisy_groups_warm_start_from_initial_models(spark, as_if_large, seed):
    rows = generate_random_runs(
        {1: (260, 0.3), 2: (200, 0.0), 3: (150, 0.0), 4: (9, 0.0)}
    )
    initial_weights = {
        1: [0.0] * 6,
        2: [-30.0, -50.0, 20.0, 0.0, 1.0, 0.0],
        4: [1.0] * 6,
    }
    schema = "run_id int, note string, " + ", ".join(
        f"w{index} double" for index in range(6)
    )
    initial_models = create_df(
        spark,
        [(run, "kept", *weights) for run, weights in initial_weights.items()],
        schema,
    )
    fit_options = {"shuffle_seed": seed, "max_epochs": 2, "task_rows": 120}
    points = create_df(spark, rows, POINTS_SCHEMA)
    models = fit_perceptrons(
        points, quadratic_design(), ["run_id"], initial_models, **fit_options
    )
    samples = build_samples_by_run(rows, 6)
    shuffler = make_epoch_shuffler(seed) if seed else None
    expected = [
        (
            run,
            samples[run].n,
            "kept",
            *train_perceptron(samples[run], weights, 2, shuffler),
        )
        for run, weights in initial_weights.items()
    ]
    assert_identical(models, expected)


def test_segmented_shuffled_epochs_match_reference_on_noisy_groups(spark):
    rows = generate_random_runs({1: (3_400, 0.2), None: (1_700, 0.2), 3: (300, 0.0)})
    fit_options = {"shuffle_seed": 5, "max_epochs": 2, "task_rows": 150}
    models = fit_perceptrons(
        create_df(spark, rows, POINTS_SCHEMA),
        linear_design(),
        ["run_id"],
        **fit_options,
    )
    samples = build_samples_by_run(rows).items()
    expected = [
        (run, s.n, *train_perceptron(s, None, 2, make_epoch_shuffler(5)))
        for run, s in samples
    ]
    assert_identical(models, expected)


def test_rows_read_scale_linearly_with_noisy_run_size(spark):
    n_read = []
    for size in (40_000, 80_000):
        rows = generate_random_runs({1: (size, 0.05)})
        fit = partial(
            fit_perceptrons,
            create_df(spark, rows, POINTS_SCHEMA),
            linear_design(),
            ["run_id"],
        )
        models, count = measure_input_rows(
            spark, partial(fit, max_epochs=1, task_rows=1_000)
        )
        assert_identical(
            models,
            [(1, size, *train_perceptron(build_samples_by_run(rows)[1], max_epochs=1))],
        )
        n_read.append(count)
    assert 1.5 < n_read[1] / n_read[0] < 2.4


def test_perceptron_by_group(result_of, data_dir):
    runs = read_trainable_runs(data_dir, "line_examples", 3)
    expected = [
        (run, train.n, *train_perceptron(train)) for run, (train, _) in runs.items()
    ]
    assert_identical(result_of(fitting.perceptron_by_group), expected)


def test_perceptron_warm_start(result_of, data_dir):
    stored_models = sorted(
        read_rows(data_dir, "stored_models"), key=lambda model: model["model_id"]
    )
    latest_models = {
        m["run_id"]: m
        for m in stored_models
        if brute_force.is_finite_vector(m["weights"], 3)
    }
    expected = [
        (
            run,
            latest_models[run]["model_id"],
            train.n,
            *train_perceptron(train, latest_models[run]["weights"]),
        )
        for run, (train, _) in read_trainable_runs(data_dir, "line_examples", 3).items()
        if run in latest_models
    ]
    assert_identical(result_of(fitting.perceptron_warm_start), expected)


def test_stream_perceptron(result_of, data_dir):
    points = brute_force.read_labelled_points(data_dir, "line_examples")
    expected = []
    for run, rows in brute_force.group_by_run(points).items():
        sample = brute_force.as_sample(rows, brute_force.quadratic, 3)
        *weights, n_updates, _, _ = train_perceptron(sample, max_epochs=1)
        expected.append((run, sample.n, n_updates, n_updates / sample.n, *weights))
    assert_identical(result_of(streams.stream_perceptron), expected)


@pytest.mark.parametrize("warm", [False, True])
def test_perceptron_studies(result_of, data_dir, warm):
    sizes = brute_force.read_train_sizes(data_dir)
    results = []
    metrics_by_size = defaultdict(list)
    for run, (train, test) in read_trainable_runs(data_dir, "line_examples", 3).items():
        initial_weights = train.fit().round(13).tolist() if warm else None
        *weights, n_updates, _, converged = train_perceptron(
            train, initial_weights, order=make_epoch_shuffler(DEFAULT_SEED)
        )
        error = test.error(weights, tolerance=0.0)
        results.append((run, train.n, test.n, *weights, n_updates, converged, error))
        metrics_by_size[sizes.get(run)].append(
            (n_updates if converged else None, error)
        )
    evaluate = studies.evaluate_warm_perceptron if warm else studies.evaluate_perceptron
    assert_same_rows(result_of(evaluate), results, tolerance=1e-9)

    expected = [
        (run, sizes.get(run), n_train, *([] if warm else [n_test]), *fit_result)
        + tuple(map(mean, zip(*metrics_by_size[sizes.get(run)])))
        for run, n_train, n_test, *fit_result in results
    ]
    study = studies.warm_perceptron_study if warm else studies.perceptron_study
    assert_same_rows(result_of(study), expected, tolerance=1e-9)


def test_perceptron_batch(result_of, data_dir):
    train, _ = brute_force.read_wide_train_test(data_dir)
    weights, expected = np.zeros(17), []
    for epoch in range(1, 21 if train.n else 0):
        misclassified = train.where(~(train.y * (train.x @ weights) > 0))
        weights = weights + misclassified.y @ misclassified.x
        expected += [
            (epoch, pos, weight, misclassified.n) for pos, weight in enumerate(weights)
        ]
        if not misclassified.n:
            break
    assert_same_rows(result_of(fitting.perceptron_batch), expected)


def test_batch_perceptron_resumes_from_last_saved_epoch(spark, tmp_path):
    points = create_df(spark, LOGICAL_AND, POINTS_SCHEMA)
    output = tmp_path / "epochs"
    first_epoch_df = train_batch_perceptron(
        points, linear_design(), str(output), max_epochs=1
    )
    assert_identical(first_epoch_df, [(1, 4, [-2.0, 2.0, 2.0])])
    original_mtime = (output / "epoch-000001.json").stat().st_mtime_ns
    for _ in range(2):
        resumed_df = train_batch_perceptron(points, linear_design(), str(output))
        assert_identical(
            resumed_df, [(1, 4, [-2.0, 2.0, 2.0]), (2, 0, [-2.0, 2.0, 2.0])]
        )
    assert (output / "epoch-000001.json").stat().st_mtime_ns == original_mtime
    for modified_points in (points.limit(3), points.withColumn("y", -points.y)):
        with pytest.raises(ValueError, match="other examples"):
            train_batch_perceptron(modified_points, linear_design(), str(output))


def test_batch_perceptron_job_requires_replace_when_input_changes(spark, tmp_path):
    output = str(tmp_path / "epochs")
    paths = {sign: str(tmp_path / f"{sign}") for sign in (1, -1)}
    for sign, path in paths.items():
        rows = [(n, "train", [x1, x2], sign * y) for n, _, x1, x2, y in LOGICAL_AND]
        write_rows(path, "wide_examples", rows)
    assert_identical(
        batch_perceptron(spark, paths[1], output, 1), [(1, 4, [-2.0, 2.0, 2.0])]
    )
    with pytest.raises(FileExistsError, match="other input"):
        batch_perceptron(spark, paths[-1], output)
    retrained_df = batch_perceptron(spark, paths[-1], output, 1, replace=True)
    assert_identical(retrained_df, [(1, 4, [2.0, -2.0, -2.0])])


def test_wide_separator_fit(result_of, data_dir):
    train, test = brute_force.read_wide_train_test(data_dir)
    (model,) = result_of(fitting.wide_separator_fit).collect()
    errors = (sample.error(model.weights, tolerance=0.0) for sample in (train, test))
    assert_same_rows([model], [(train.n, test.n, model.weights, *errors)])
    assert brute_force.is_finite_vector(model.weights, 17)
    assert not train.n or model.train_error <= 0.005


@pytest.mark.parametrize("noise", [0.0, 0.2])
def test_separator_handles_skewed_features_and_terminates_on_noisy_labels(spark, noise):
    rng = np.random.default_rng(2)
    x = rng.lognormal(sigma=2.5, size=(5_000, 4)) * [1.0, 1e4, 1e-4, 1.0]
    y = np.where(
        (x @ [1.0, -1e-4, 3e4, -0.1] > 2) != (rng.random(5_000) < noise), 1.0, -1.0
    )
    examples = create_df(
        spark, zip(x.tolist(), y.tolist()), "features array<double>, y double"
    )
    weights = boundaries.fit_separator(examples, 4)
    error = np.mean(y * (weights[0] + x @ weights[1:]) <= 0)
    assert error <= (0.5 if noise else 0.002)


@pytest.mark.parametrize("seed", [0, 1])
def test_separator_is_robust_to_extreme_outlier(spark, seed):
    rng = np.random.default_rng(seed)
    x = rng.uniform(-1, 1, (5_000, 16))
    x[0] *= 1e9
    y = np.sign(x @ rng.normal(size=16))
    examples = create_df(spark, zip(x.tolist(), y), "features array<double>, y double")
    weights = boundaries.fit_separator(examples, 16)
    assert np.mean(y * (weights[0] + x @ weights[1:]) <= 0) <= 0.002


@pytest.mark.parametrize("seed", [0, 1])
@pytest.mark.parametrize(
    ("reach", "stray", "noise"), [(3, 1, 0.1), (1, 100, 0.1), (3, 100, 0.4)]
)
def test_refinement_halves_excess_error_over_true_boundary(
    spark, reach, stray, noise, seed
):
    rng = np.random.default_rng(seed)
    true_weights = [-0.6, 0, 0, 0, 1, 1]
    u, v = rng.uniform(-reach, reach, (2, 10_000)) * np.where(
        np.arange(10_000) < 20, stray, 1
    )
    x = np.column_stack([np.ones(10_000), u, v, u * v, u * u, v * v])
    train = brute_force.Sample(
        None, x, np.sign(x @ true_weights) * np.sign(rng.random(10_000) - noise)
    )
    examples = create_df(
        spark, zip(x[:, 1:].tolist(), train.y), "features array<double>, y double"
    )
    refined_weights = boundaries.refine_boundary(examples, train.fit())
    assert (
        train.error(refined_weights)
        <= (train.error(train.fit()) + train.error(true_weights)) / 2
    )


def test_refine_quadratic_fit(result_of, data_dir):
    train, test = brute_force.split_train_test(
        brute_force.read_labelled_points(data_dir, "ring_examples"), 6
    )
    rows = result_of(fitting.refine_quadratic_fit).collect()
    assert len(rows) == min(train.n, 1)
    for row in rows:
        weights = row[2:8]
        initial_error = train.error(train.fit())
        expected = (
            train.n,
            initial_error,
            *weights,
            train.error(weights),
            test.error(weights),
        )
        assert_same_rows([row], [expected])
        excess_error = (
            max(initial_error - train.error([-0.6, 0, 0, 0, 1, 1]), 0)
            if train.n >= 10_000
            else 0
        )
        assert row.train_error <= initial_error - excess_error / 2
