"""Classifier studies: train and test one model per run, then average over the runs.

``points`` are labelled points (see ``tallyfit.operators.examples``). The ``evaluate`` functions
return one row per run that has training points. All averages weight runs equally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tallyfit.functions.linear import (
    FIT_TOLERANCE,
    is_misclassified,
    linear_design,
    named_weights,
    quadratic_design,
    score,
    weight_names,
)
from tallyfit.functions.randomness import DEFAULT_SEED
from tallyfit.operators import boundaries, dense, scoring
from tallyfit.operators.examples import TRAIN, in_phase
from tallyfit.operators.least_squares import denoise_weights, fit_least_squares
from tallyfit.operators.perceptron import fit_perceptrons

_RUN_KEY = ["run_id"]


def evaluate_least_squares(points: DataFrame, design: scoring.Design) -> DataFrame:
    """Return each run's least-squares weights with its in-sample and out-of-sample errors."""
    models = fit_least_squares(points.where(in_phase(TRAIN)), design, _RUN_KEY)
    return scoring.evaluate(points, models, design, _RUN_KEY, FIT_TOLERANCE)


def evaluate_perceptrons(
    points: DataFrame, *, warm_start: bool = False, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a perceptron per run in random order and report its update count and ``test_error``.

    Weights are initialised to zero, or to the run's least-squares fit if ``warm_start`` is set.
    """
    design = linear_design()
    train_df = points.where(in_phase(TRAIN))
    initial_weights = (
        fit_least_squares(train_df, design, _RUN_KEY).drop("n_train")
        if warm_start
        else None
    )
    models = fit_perceptrons(
        train_df, design, _RUN_KEY, initial_weights, shuffle_seed=seed
    )
    return scoring.evaluate(points, models, design, _RUN_KEY).select(
        "run_id",
        "n_train",
        "n_test",
        *weight_names(len(design)),
        "n_updates",
        "converged",
        col("e_out").alias("test_error"),
    )


def with_train_size(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each run's planned ``train_size``, or null if the run is missing from ``runs``."""
    joined = results.join(runs.select("run_id", "train_size"), "run_id", "left")
    return joined.select("run_id", "train_size", *results.drop("run_id").columns)


def average_perceptrons(results: DataFrame, *by: str) -> DataFrame:
    """Average the update counts of converged runs and the test errors of all runs."""
    return results.groupBy(*by).agg(
        count("*").alias("n_runs"),
        count_if("converged").alias("n_converged"),
        avg(when(col("converged"), col("n_updates"))).alias("avg_updates"),
        avg("test_error").alias("avg_test_error"),
    )


def least_squares_study(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the mean in-sample and out-of-sample errors of linear fits per ``train_size``."""
    results = with_train_size(evaluate_least_squares(points, linear_design()), runs)
    return results.groupBy("train_size").agg(*_run_counts(), *_means("e_in", "e_out"))


def noisy_linear_study(points: DataFrame) -> DataFrame:
    """Return the mean in-sample error of linear fits, which shows when they underfit."""
    results = evaluate_least_squares(points.where(in_phase(TRAIN)), linear_design())
    n_train = zeroifnull(F.sum("n_train")).alias("n_train")
    return results.agg(count("*").alias("n_runs"), n_train, *_means("e_in"))


def quadratic_study(points: DataFrame) -> DataFrame:
    """Return the mean out-of-sample error and mean weights of quadratic fits."""
    design = quadratic_design()
    results = evaluate_least_squares(points, design)
    return results.agg(*_run_counts(), *_means("e_out", *weight_names(len(design))))


def pooled_quadratic_fit(points: DataFrame) -> DataFrame:
    """Fit one quadratic model to all runs' training points. Return no rows if there are none."""
    design = quadratic_design()
    return denoise_weights(
        fit_least_squares(points.where(in_phase(TRAIN)), design), len(design)
    )


def fit_and_refine(points: DataFrame, design: scoring.Design) -> DataFrame:
    """Fit one least-squares model across all runs and refine it near the decision boundary.

    ``start_error`` is the in-sample error before refinement; ``e_in`` and ``e_out`` are measured
    after it. The result is empty if there are no training points.
    """
    train_df = points.where(in_phase(TRAIN)).withColumn("features", array(design[1:]))
    initial_weights, _ = dense.fit_least_squares(train_df, len(design) - 1)
    weights = boundaries.refine_boundary(train_df, initial_weights)

    initially_misclassified = is_misclassified(
        score(design, initial_weights), tolerance=FIT_TOLERANCE
    ).cast("double")
    start_error = avg(when(in_phase(TRAIN), initially_misclassified)).alias(
        "start_error"
    )
    scored = scoring.predict(points, design, weights)
    errors = scored.agg(start_error, *scoring.phase_errors(FIT_TOLERANCE))
    weight_cols = named_weights([lit(weight) for weight in weights])
    fitted = errors.where(col("n_train") > 0).withColumns(weight_cols)
    return fitted.select("n_train", "start_error", *weight_cols, "e_in", "e_out")


def _run_counts() -> list[Column]:
    return [count("*").alias("n_runs"), count("e_out").alias("n_tested")]


def _means(*col_names: str) -> list[Column]:
    return [avg(name).alias(f"avg_{name}") for name in col_names]
