"""Evaluation metrics for the linear models that users have stored for each run.

``points_df`` holds rows that passed the filters of ``tallyfit.operators.examples``, and
``models_df`` holds that module's valid or current models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    greatest,
    hypot,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyfit.functions import linear
from tallyfit.functions.probability import hoeffding_epsilon, hoeffding_sample_size
from tallyfit.functions.randomness import DEFAULT_SEED, random_key, unit_interval
from tallyfit.operators import scoring
from tallyfit.operators.examples import TEST, TRAIN, in_phase
from tallyfit.operators.least_squares import denoise_weights, fit_least_squares
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.operators.sampling import oversampling_share
from tallyfit.operators.skew import join_by_group, task_count_for_table
from tallyfit.sources.scratch import materialize

_RUN_KEY = ["run_id"]
_WEIGHT_COLUMNS = linear.weight_names(3)

# The quantile sketch's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def score_points(points_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score every point with each model of its run."""
    return scoring.predict_by_group(
        points_df, models_df, linear.linear_design(), _RUN_KEY
    )


def classification_error(points_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Count each model's errors in every phase (train or test) in which its run has points."""
    scored_df = score_points(points_df.where(in_phase(TRAIN, TEST)), models_df)
    return scoring.count_errors(scored_df, ["model_id", "phase", "run_id"])


def mean_test_errors(
    points_df: DataFrame, models_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Compute test error by ``train_size``, both averaged over runs and pooled over rows."""
    errors_df = scoring.count_errors(
        score_points(points_df.where(in_phase(TEST)), models_df), _RUN_KEY
    )
    with_train_size_df = errors_df.join(
        runs_df.select("run_id", "train_size"), "run_id", "left"
    )
    return with_train_size_df.groupBy("train_size").agg(
        count("*").alias("n_runs"),
        F.sum("n").alias("n_test"),
        avg("error").alias("avg_error"),
        (F.sum("n_wrong") / F.sum("n")).alias("pooled_error"),
    )


def averaged_model_error(points_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return each run's averaged model, its test error and its members' mean test error."""
    averaged_df = scoring.mean_weights(models_df, len(_WEIGHT_COLUMNS), _RUN_KEY)
    # Score the averaged model in the same pass as its members, with a null model_id.
    all_models_df = models_df.unionByName(
        averaged_df.drop("n_models"), allowMissingColumns=True
    )
    scored_df = score_points(points_df.where(in_phase(TEST)), all_models_df)
    is_averaged = col("model_id").isNull()
    errors_df = (
        scoring.count_errors(scored_df, ["run_id", "model_id"])
        .groupBy("run_id")
        .agg(
            F.max("n").alias("n_test"),
            F.max(when(is_averaged, col("error"))).alias("averaged_error"),
            avg(when(~is_averaged, col("error"))).alias("member_error"),
        )
    )
    return averaged_df.join(errors_df, "run_id", "left").fillna(0, "n_test")


def noisy_error_rate(
    points_df: DataFrame, models_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Decompose each model's observed error into true error ``mu`` and label ``fidelity``.

    A prediction and a label differ when exactly one of them is wrong; ``predicted_error`` assumes
    that label noise is independent of model errors. Points on the run's true decision boundary
    have no true label and are excluded.
    """
    true_weight_cols = linear.weight_names(len(_WEIGHT_COLUMNS), "t")
    true_weights_df = (
        targets_df.select("run_id", *_WEIGHT_COLUMNS)
        .toDF("run_id", *true_weight_cols)
        .dropna()
    )
    true_label = linear.sign(
        linear.score(linear.linear_design(), [*map(col, true_weight_cols)])
    )
    scored_df = score_points(
        points_df, models_df.join(true_weights_df, "run_id")
    ).withColumn("truth", true_label)

    prediction = col("prediction")
    truth = col("truth")
    y = col("y")
    mu = avg((prediction != truth).cast("double"))
    fidelity = avg((y == truth).cast("double"))
    return (
        scored_df.where(truth != 0)
        .groupBy("run_id")
        .agg(
            count("*").alias("n"),
            mu.alias("mu"),
            fidelity.alias("fidelity"),
            (mu * fidelity + (1 - mu) * (1 - fidelity)).alias("predicted_error"),
            avg((prediction != y).cast("double")).alias("observed_error"),
        )
    )


def model_selection_bias(
    points_df: DataFrame, models_df: DataFrame, risk: float = 0.05
) -> DataFrame:
    """Select each run's model by training error and check the Hoeffding union bound."""
    errors_df = scoring.evaluate(points_df, models_df, linear.linear_design(), _RUN_KEY)
    best_model = F.min(struct("e_in", "model_id", "n_train", "e_out"))
    selected_df = (
        errors_df.where(col("n_train") > 0)
        .groupBy("run_id")
        .agg(count("*").alias("n_models"), best_model.alias("best"))
        .select(
            "run_id",
            "best.model_id",
            "n_models",
            "best.n_train",
            "best.e_in",
            "best.e_out",
        )
    )
    epsilon = hoeffding_epsilon(col("n_train"), col("n_models"), risk)
    within_bound = F.abs(col("e_out") - col("e_in")) <= epsilon
    return selected_df.withColumns({"epsilon": epsilon, "within_bound": within_bound})


def evaluate_challenger_models(
    points_df: DataFrame, current_models_df: DataFrame
) -> DataFrame:
    """Compare each run's current model with a least-squares refit on the test points.

    Returns one row per run that has either model: ``n_test``, ``old_model_id``, both error counts,
    ``refit_won`` and the winner's weights. The refit wins if it makes fewer errors or the run has
    no current model.
    """
    design = linear.linear_design()
    refit_weight_cols = linear.weight_names(len(_WEIGHT_COLUMNS), "r")
    refits_df = fit_least_squares(
        points_df.where(in_phase(TRAIN)), design, _RUN_KEY
    ).drop("n_train")
    refits_df = denoise_weights(refits_df, len(design)).toDF(
        "run_id", *refit_weight_cols
    )
    baseline_df = current_models_df.withColumnRenamed("model_id", "old_model_id")
    candidates_df = materialize(baseline_df.join(refits_df, "run_id", "full"))
    weight_cols_by_metric = {
        "wrong_old": _WEIGHT_COLUMNS,
        "wrong_refit": refit_weight_cols,
    }

    def count_misclassified(metric: str) -> Column:
        score = linear.score(design, [*map(col, weight_cols_by_metric[metric])])
        return count_if(
            linear.is_misclassified(score, tolerance=linear.FIT_TOLERANCE)
        ).alias(metric)

    def error_count_or_null(metric: str) -> Column:
        return when(
            col(weight_cols_by_metric[metric][0]).isNotNull(), zeroifnull(metric)
        )

    test_df = join_by_group(
        points_df.where(in_phase(TEST)), candidates_df, _RUN_KEY, spread_by="example_id"
    )
    counts_df = test_df.groupBy("run_id").agg(
        count("*").alias("n_test"), *map(count_misclassified, weight_cols_by_metric)
    )
    baseline_errors, refit_errors = map(error_count_or_null, weight_cols_by_metric)
    refit_won = coalesce(refit_errors < baseline_errors, baseline_errors.isNull())
    best_weights = (
        when(refit_won, col(refit_col)).otherwise(col(weight_col)).alias(weight_col)
        for weight_col, refit_col in zip(_WEIGHT_COLUMNS, refit_weight_cols)
    )
    return candidates_df.join(counts_df, "run_id", "left").select(
        "run_id",
        zeroifnull("n_test").alias("n_test"),
        "old_model_id",
        baseline_errors.alias("wrong_old"),
        refit_errors.alias("wrong_refit"),
        refit_won.alias("refit_won"),
        *best_weights,
    )


def model_agreement(
    points_df: DataFrame, models_df: DataFrame, block_size: int = 256
) -> DataFrame:
    """Compute the fraction of a run's points on which each pair of its models agrees.

    Models with identical weights share a ``kind`` id and are scored once. Points are aggregated by
    their prediction vector for each block of distinct models, and pairs are generated only from
    those counts.
    """
    weights_id = (
        dense_rank().over(Window.partitionBy("run_id").orderBy(*_WEIGHT_COLUMNS)) - 1
    )
    models_df = materialize(
        models_df.select(
            "run_id", "model_id", weights_id.alias("kind"), *_WEIGHT_COLUMNS
        )
    )
    pairs_df = _distinct_model_agreement(points_df, models_df, block_size)
    n_tasks = task_count_for_table(points_df)

    def expand_to_model_ids(
        agreement_df: DataFrame, side: str, spread_by: str
    ) -> DataFrame:
        model_ids_df = models_df.select("run_id", col("kind").alias(side), "model_id")
        # The join samples its input for hot keys, so materialize it to avoid rescoring the points.
        joined_df = join_by_group(
            materialize(agreement_df), model_ids_df, ["run_id", side], spread_by
        )
        return joined_df.withColumn(side, col("model_id")).drop("model_id")

    # Repartition so that pairs for heavily duplicated models are generated across many tasks.
    left_expanded_df = expand_to_model_ids(
        pairs_df.withColumn("is_twin", col("a") == col("b")), "a", "b"
    )
    model_pairs_df = expand_to_model_ids(
        left_expanded_df.repartition(n_tasks), "b", "a"
    ).where("NOT is_twin OR a < b")
    return model_pairs_df.select(
        least("a", "b").alias("model_a"),
        greatest("a", "b").alias("model_b"),
        "run_id",
        "n",
        "n_agree",
        (col("n_agree") / col("n")).alias("agreement"),
    )


def _distinct_model_agreement(
    points_df: DataFrame, models_df: DataFrame, block_size: int
) -> DataFrame:
    """Count points ``n`` and agreements ``n_agree`` per run and distinct model pair ``a <= b``."""
    distinct_models_df = models_df.drop("model_id").distinct()
    blocks_df = materialize(
        distinct_models_df.groupBy(
            "run_id", (col("kind") - col("kind") % block_size).alias("first")
        ).agg(sort_array(collect_list(struct("kind", *_WEIGHT_COLUMNS))).alias("kinds"))
    )
    join_sides = (
        blocks_df.toDF("run_id", f"first_{side}", f"kinds_{side}") for side in "ab"
    )
    block_pairs_df = join_by_group(*join_sides, _RUN_KEY, spread_by="first_a").where(
        "first_a <= first_b"
    )

    def predict(model: Column) -> Column:
        return linear.sign(
            linear.score(linear.linear_design(), [model[w] for w in _WEIGHT_COLUMNS])
        )

    signs_a = transform("kinds_a", predict).alias("signs_a")
    signs_b = when(col("first_a") < col("first_b"), transform("kinds_b", predict))
    joined_df = join_by_group(
        points_df, block_pairs_df, _RUN_KEY, spread_by="example_id"
    )
    prediction_groups = joined_df.groupBy(
        "run_id", "first_a", "first_b", signs_a, signs_b.alias("signs_b")
    )
    a = col("first_a") + col("index_a")
    b = col("first_b") + col("index_b")
    agreement_count = when(col("sign_a") == col("sign_b"), col("count")).otherwise(0)
    return (
        prediction_groups.count()
        .select("*", posexplode_outer("signs_a").alias("index_a", "sign_a"))
        .select(
            "*", posexplode(coalesce("signs_b", "signs_a")).alias("index_b", "sign_b")
        )
        .where(a <= b)
        .groupBy("run_id", a.alias("a"), b.alias("b"))
        .agg(F.sum("count").alias("n"), F.sum(agreement_count).alias("n_agree"))
    )


def margin_quantiles(
    points_df: DataFrame,
    models_df: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of the signed distance to the decision boundary, per phase."""
    with_norm_df = models_df.withColumn("length", hypot("w1", "w2")).where(
        col("length") > 0
    )
    margin = col("y") * col("score") / col("length")
    quantiles = percentile_approx(
        margin, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        score_points(points_df.where(in_phase(TRAIN, TEST)), with_norm_df)
        .groupBy("phase")
        .agg(
            count("*").alias("n"),
            lit(list(percentiles)).alias("pct"),
            quantiles.alias("margin"),
        )
        .select("phase", "n", inline(arrays_zip("pct", "margin")))
        .select("phase", "pct", "n", "margin")
    )


def estimate_error(
    points_df: DataFrame,
    models_df: DataFrame,
    epsilon: float = 0.02,
    risk: float = 1e-6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each phase's error within ``epsilon`` from a uniform sample of the points.

    ``models_df`` has one model per run. Only per-run counts and a slightly oversampled set of
    points are joined to the models; the other points are never shuffled or scored.
    """
    sample_size = hoeffding_sample_size(epsilon, risk)
    points_df = points_df.where(in_phase(TRAIN, TEST))
    run_counts_df = points_df.groupBy("run_id").pivot("phase", [TRAIN, TEST]).count()
    totals = (
        run_counts_df.join(models_df, "run_id", "left_semi")
        .agg(F.sum(TRAIN), F.sum(TEST))
        .first()
    )
    n_train, n_test = (total or 0 for total in totals)

    def select_by_phase(train_value: float, test_value: float) -> Column:
        return when(in_phase(TRAIN), train_value).otherwise(test_value)

    sample_key = random_key(seed, "estimate", "example_id")
    sample_fraction = select_by_phase(
        *(oversampling_share(sample_size, n) for n in (n_train, n_test))
    )
    oversampled_df = score_points(
        points_df.where(unit_interval(sample_key) < sample_fraction), models_df
    )
    sample_df = top_k_per_group(
        oversampled_df, ["phase"], [sample_key, "example_id"], sample_size
    )
    return scoring.count_errors(sample_df, ["phase"]).select(
        "phase",
        select_by_phase(n_train, n_test).cast("bigint").alias("n"),
        col("n").alias("n_sampled"),
        col("error").alias("error_estimate"),
    )
