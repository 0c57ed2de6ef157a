"""Learning curves, cross-validation and label noise sweeps for least-squares classifiers.

Each study fits all its groups and variants together, in a fixed number of passes. ``widths``
maps the name of each feature set to the number of leading ``design`` features it uses.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tallyfit.functions import linear
from tallyfit.functions.linear import FIT_TOLERANCE
from tallyfit.functions.randomness import DEFAULT_SEED
from tallyfit.operators import least_squares, scoring
from tallyfit.operators.examples import TEST, TRAIN, in_phase
from tallyfit.operators.ranking import earliest_per_group
from tallyfit.operators.sampling import flip_labels_by_rank, add_random_rank
from tallyfit.operators.scoring import Design
from tallyfit.operators.skew import join_by_group
from tallyfit.sources.scratch import materialize


def learning_curve(
    examples: DataFrame,
    design: Design,
    by: Sequence[str],
    train_sizes: Sequence[int] = (10, 20, 50, 100, 200, 500),
) -> DataFrame:
    """Fit each group's earliest ``n_train`` training rows and return the mean errors per size.

    A group is included for a size only if it has that many training rows and at least one test row.
    """
    rank, train_size = col("place"), col("size")
    train_df = examples.where(in_phase(TRAIN))
    earliest = materialize(
        earliest_per_group(train_df, by, "example_id", max(train_sizes))
    )
    train_subsets = earliest.withColumn("size", explode(lit(list(train_sizes)))).where(
        rank <= train_size
    )
    fits = least_squares.fit_least_squares(train_subsets, design, [*by, "size"])
    models = fits.where(col("n_train") == train_size)

    eval_df = earliest.unionByName(
        examples.where(in_phase(TEST)), allowMissingColumns=True
    )
    scored = scoring.predict_by_group(eval_df, models, design, by)
    errors = (
        scored.where(rank.isNull() | (rank <= train_size))
        .groupBy(*by, "size")
        .agg(*scoring.phase_errors(FIT_TOLERANCE))
    )
    return (
        errors.where(col("n_test") > 0)
        .groupBy(train_size.alias("n_train"))
        .agg(
            count("*").alias("n_runs"),
            avg("e_in").alias("avg_e_in"),
            avg("e_out").alias("avg_e_out"),
        )
    )


def cross_validate(
    examples: DataFrame,
    design: Design,
    widths: Mapping[str, int],
    by: Sequence[str],
    n_folds: int = 5,
) -> DataFrame:
    """Count each feature set's held-out errors per group and report the best set as ``choice``.

    Ties go to the smaller feature set. Each fold is factorised once, and its model is solved from
    the other folds' factors. If there are none, the model is zero and misclassifies every row.
    """
    with_folds = examples.withColumn(
        "fold", pmod("example_id", lit(n_folds)).cast("int")
    )
    other_folds = array_remove(lit(list(range(n_folds))), col("fold"))
    factors = least_squares.factorise(with_folds, design, [*by, "fold"])
    replicated = factors.withColumn("fold", explode(other_folds))
    train_factors = least_squares.merge_factors(
        replicated, len(design), [*by, "fold"], _build_fit_specs(widths)
    )
    models = train_factors.drop("n_train", "factor")

    joined = join_by_group(with_folds, models, [*by, "fold"], "example_id", "left")
    error_counts = (
        count_if(_is_misclassified(design, name, width, "y")).alias(f"wrong_{name}")
        for name, width in widths.items()
    )
    candidates = [
        struct(col(f"wrong_{name}").alias("wrong"), lit(width), lit(name).alias("name"))
        for name, width in widths.items()
    ]
    counts = joined.groupBy(*by).agg(count("*").alias("n_train"), *error_counts)
    return counts.withColumn("choice", array_min(array(candidates))["name"])


def label_noise_sweep(
    examples: DataFrame,
    design: Design,
    widths: Mapping[str, int],
    by: Sequence[str],
    noise_percents: Sequence[int] = (0, 10, 30, 50),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flip the clean train and test labels ``y`` at each noise level, refit and average the errors.

    Returns one row per ``noise_pct`` and feature set, averaged over groups that have both phases.
    ``avg_clean_error`` is measured against the original test labels.
    """
    model_keys = [*by, "noise_pct"]
    train_test_df = examples.where(in_phase(TRAIN, TEST))
    ranked = materialize(
        add_random_rank(train_test_df, [*by, "phase"], "example_id", "flip", seed)
    )
    replicated = ranked.withColumn("noise_pct", explode(lit(list(noise_percents))))
    noisy = flip_labels_by_rank(replicated, col("noise_pct"))
    train_df = noisy.where(in_phase(TRAIN))
    factors = least_squares.factorise(
        train_df, design, model_keys, "y_noisy", _build_fit_specs(widths)
    )
    models = factors.drop("n_train", "factor")
    joined = join_by_group(noisy, models, model_keys, spread_by="example_id")

    def build_error_metrics(name: str, width: int) -> Column:
        def error_rate(phase: str, label: str) -> Column:
            return avg(
                when(
                    in_phase(phase),
                    _is_misclassified(design, name, width, label).cast("int"),
                )
            )

        return struct(
            lit(name).alias("features"),
            error_rate(TRAIN, "y_noisy").alias("e_in"),
            error_rate(TEST, "y_noisy").alias("e_out"),
            error_rate(TEST, "y").alias("clean_error"),
        )

    errors = array([build_error_metrics(name, width) for name, width in widths.items()])
    group_metrics = (
        joined.groupBy(model_keys)
        .agg(count_if("flipped").alias("n_flipped"), errors.alias("errors"))
        .select("noise_pct", "n_flipped", inline("errors"))
        .where(col("e_out").isNotNull())
    )
    # A placeholder row keeps each variant in the output even if no group qualifies.
    variants = examples.sparkSession.range(1).select(
        explode(lit(list(noise_percents))).alias("noise_pct"),
        explode(lit(list(widths))).alias("features"),
    )
    means = (
        avg(name).alias(f"avg_{name}") for name in ("e_in", "e_out", "clean_error")
    )
    return (
        group_metrics.unionByName(variants, allowMissingColumns=True)
        .groupBy("noise_pct", "features")
        .agg(
            count("e_out").alias("n_runs"),
            zeroifnull(F.sum("n_flipped")).alias("n_flipped"),
            *means,
        )
    )


def _build_fit_specs(widths: Mapping[str, int]) -> dict[str, int]:
    """Map each feature set's weight column prefix to its feature count."""
    return {f"{name}_w": width for name, width in widths.items()}


def _is_misclassified(design: Design, name: str, width: int, label: str) -> Column:
    """Return whether a feature set's model misclassifies the row; true if the model is missing."""
    weights = [col(weight) for weight in linear.weight_names(width, f"{name}_w")]
    score = coalesce(linear.score(design[:width], weights), lit(0.0))
    return linear.is_misclassified(score, label, FIT_TOLERANCE)
