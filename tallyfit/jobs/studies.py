"""Jobs that run individual studies on Parquet tables and write reports.

Each input is one or more Parquet paths with the schema of the table it is named after.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.randomness import DEFAULT_SEED
from tallyfit.operators import (
    agreement,
    associations,
    coins,
    distributions,
    studies,
    transactions,
)
from tallyfit.operators.examples import filter_labelled_points
from tallyfit.operators.skew import join_by_group, ensure_parallelism
from tallyfit.sources.results import write_all, write_report, write_table
from tallyfit.sources.scratch import scratch_scope
from tallyfit.sources.tables import Paths, read_files
from tallyfit.sources.versions import new_output


@scratch_scope()
def score_hypotheses(
    spark: SparkSession,
    hypotheses: Paths,
    target_vectors: Paths,
    output: str,
    replace: bool = False,
) -> DataFrame:
    """Score every hypothesis against all targets.

    Writes a score report and returns the number of targets at each agreement level.
    """
    histogram = agreement.agreement_histogram(
        read_files(spark, "hypotheses", hypotheses),
        ensure_parallelism(read_files(spark, "target_vectors", target_vectors)),
    )
    with new_output(spark, output, replace) as folder:
        histogram = write_table(histogram, folder, "levels")
        scores = write_report(agreement.agreement_scores(histogram), folder, "scores")
    return histogram.join(scores.select("hypothesis", "score"), "hypothesis")


@scratch_scope()
def selection_bias(
    spark: SparkSession,
    tosses: Paths,
    output: str,
    replace: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the bias of selecting each series' lowest-rate coin versus the first or a random one.

    Writes a summary, plus a histogram and fitted normal curve per selection. Returns the summary.
    """
    selections = coins.select_coins_per_series(
        coins.success_rates(read_files(spark, "tosses", tosses)), seed
    )
    with new_output(spark, output, replace) as folder:
        selections = write_table(selections, folder, "picks")
        rates = coins.unpivot_pick_rates(selections)
        reports = write_all(
            write_report,
            folder,
            summary=coins.selection_summary(selections),
            histograms=distributions.density_histogram(rates, "rate", ["pick"]),
            curves=distributions.normal_fit_curve(rates, "rate", ["pick"]),
        )
    return reports["summary"]


@scratch_scope()
def perceptron_study(
    spark: SparkSession,
    line_examples: Paths,
    line_runs: Paths,
    output: str,
    replace: bool = False,
    warm_start: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a perceptron per run, starting from zero or least-squares weights.

    Reports mean updates and test error by training size, and returns the runs joined to the means.
    """
    points = filter_labelled_points(read_files(spark, "line_examples", line_examples))
    runs = read_files(spark, "line_runs", line_runs)
    with new_output(spark, output, replace) as folder:
        results = studies.evaluate_perceptrons(points, warm_start=warm_start, seed=seed)
        results = write_table(studies.with_train_size(results, runs), folder, "runs")
        means = write_report(
            studies.average_perceptrons(results, "train_size"), folder, "averages"
        )
    results_with_means = join_by_group(
        results, means, ["train_size"], spread_by="run_id"
    )
    return results_with_means.select(*results.columns, "avg_updates", "avg_test_error")


@scratch_scope()
def least_squares_study(
    spark: SparkSession,
    line_examples: Paths,
    line_runs: Paths,
    output: str,
    replace: bool = False,
) -> DataFrame:
    """Fit a line to every run and report the mean in- and out-of-sample errors by training size."""
    points = filter_labelled_points(read_files(spark, "line_examples", line_examples))
    runs = read_files(spark, "line_runs", line_runs)
    with new_output(spark, output, replace) as folder:
        return write_report(
            studies.least_squares_study(points, runs), folder, "averages"
        )


@scratch_scope()
def noisy_linear_study(
    spark: SparkSession, ring_examples: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Fit a line to every run of ring-shaped classes and report the mean in-sample error."""
    points = filter_labelled_points(read_files(spark, "ring_examples", ring_examples))
    with new_output(spark, output, replace) as folder:
        return write_report(studies.noisy_linear_study(points), folder, "averages")


@scratch_scope()
def quadratic_study(
    spark: SparkSession, ring_examples: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Fit a quadratic boundary to every run and report the mean weights and test error."""
    points = filter_labelled_points(read_files(spark, "ring_examples", ring_examples))
    with new_output(spark, output, replace) as folder:
        return write_report(studies.quadratic_study(points), folder, "averages")


@scratch_scope()
def quadratic_fit(
    spark: SparkSession, ring_examples: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Fit one quadratic boundary to the training points of all runs and report its weights."""
    points = filter_labelled_points(read_files(spark, "ring_examples", ring_examples))
    with new_output(spark, output, replace) as folder:
        return write_report(studies.pooled_quadratic_fit(points), folder, "weights")


@scratch_scope()
def partner_backtest(
    spark: SparkSession, basket_lines: Paths, output: str, replace: bool = False
) -> DataFrame:
    """Select each item's partner from earlier transactions and backtest it on the latest week.

    Lines with a null timestamp are dropped, and redelivered lines are deduplicated.
    """
    lines = read_files(spark, "basket_lines", basket_lines).dropna(subset="logged_at")
    baskets = transactions.parse_transactions(
        transactions.deduplicate_lines(lines, "logged_at")
    )
    with new_output(spark, output, replace) as folder:
        partners = associations.backtest_partners(transactions.as_item_sets(baskets))
        return write_table(partners, folder, "partners")
