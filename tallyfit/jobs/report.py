"""Resumable job that combines the findings of every study into one report."""

from collections.abc import Callable, Mapping
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit

from tallyfit.functions.randomness import DEFAULT_SEED
from tallyfit.operators import agreement, chances, coins, studies
from tallyfit.operators.examples import filter_labelled_points
from tallyfit.session import run_concurrently
from tallyfit.sources.results import publish_table, write_report
from tallyfit.sources.scratch import scratch_scope
from tallyfit.sources.tables import fingerprint_files, read_table, table_path
from tallyfit.sources.versions import (
    VersionedFolder,
    latest_output_folder,
    new_output,
    resumable_folder,
)

Tables = Callable[[str], DataFrame]
Study = Callable[[Tables], DataFrame]

_TABLES = [
    "bag_draws",
    "hypotheses",
    "target_vectors",
    "tosses",
    "line_examples",
    "line_runs",
    "ring_examples",
]
_FINDINGS = "findings"
_FINDINGS_SCHEMA = "study string, subject string, metric string, value double"


def as_findings(summary: DataFrame, *subject_cols: str) -> DataFrame:
    """Unpivot a summary into rows of ``subject``, ``metric`` and ``value``."""
    labels = (format_string(f"{name}=%s", name) for name in subject_cols)
    subject = concat_ws(", ", *labels) if subject_cols else lit("all")
    metrics = (
        col(name).cast("double") for name in summary.columns if name not in subject_cols
    )
    wide = summary.select(subject.alias("subject"), *metrics)
    return wide.unpivot("subject", None, "metric", "value")


def _conditional_probability(table: Tables) -> DataFrame:
    draws = table("bag_draws")
    return as_findings(
        chances.conditional_probability(draws, "first_black", "second_black")
    )


def _zero_hit_probability(table: Tables) -> DataFrame:
    return as_findings(chances.zero_hit_probability(table("bag_draws"), "first_black"))


def _hypothesis_scores(table: Tables) -> DataFrame:
    histogram = agreement.agreement_histogram(
        table("hypotheses"), table("target_vectors")
    )
    return as_findings(agreement.agreement_scores(histogram), "hypothesis")


def _selection_bias(table: Tables) -> DataFrame:
    selections = coins.select_coins_per_series(coins.success_rates(table("tosses")))
    return as_findings(coins.selection_summary(selections))


def _hoeffding(table: Tables) -> DataFrame:
    coin_sets = coins.build_coin_sets(
        coins.success_rates(table("tosses")), DEFAULT_SEED
    )
    return as_findings(coins.hoeffding_check(coin_sets), "pick", "epsilon_pct")


def _perceptron(table: Tables, warm_start: bool) -> DataFrame:
    points = filter_labelled_points(table("line_examples"))
    results = studies.evaluate_perceptrons(points, warm_start=warm_start)
    results_with_size = studies.with_train_size(results, table("line_runs"))
    return as_findings(
        studies.average_perceptrons(results_with_size, "train_size"), "train_size"
    )


def _least_squares(table: Tables) -> DataFrame:
    points = filter_labelled_points(table("line_examples"))
    return as_findings(
        studies.least_squares_study(points, table("line_runs")), "train_size"
    )


def _on_rings(table: Tables, study: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return as_findings(study(filter_labelled_points(table("ring_examples"))))


STUDIES: Mapping[str, Study] = {
    "conditional_probability": _conditional_probability,
    "zero_hit_probability": _zero_hit_probability,
    "hypothesis_scores": _hypothesis_scores,
    "selection_bias": _selection_bias,
    "hoeffding": _hoeffding,
    "perceptron": partial(_perceptron, warm_start=False),
    "warm_perceptron": partial(_perceptron, warm_start=True),
    "least_squares": _least_squares,
    "noisy_linear": partial(_on_rings, study=studies.noisy_linear_study),
    "quadratic_fit": partial(_on_rings, study=studies.pooled_quadratic_fit),
    "quadratic": partial(_on_rings, study=studies.quadratic_study),
}


def study_report(
    spark: SparkSession,
    data: str,
    output: str,
    concurrency: int = 4,
    replace: bool = False,
) -> DataFrame:
    """Run every study on a data folder and combine the findings into one report.

    Each study checkpoints its findings on completion. A rerun with the same output reuses them and
    resumes from the first unfinished study. Resuming fails if the input files have changed; use
    ``replace`` to start over. Returns the report with columns ``study``, ``subject``, ``metric``
    and ``value``.
    """
    fingerprint = fingerprint_files(spark, [table_path(data, name) for name in _TABLES])
    table_reader = partial(read_table, spark, data)
    return run_studies(
        spark, STUDIES, table_reader, output, concurrency, fingerprint, replace
    )


def run_studies(
    spark: SparkSession,
    plan: Mapping[str, Study],
    table: Tables,
    output: str,
    concurrency: int = 1,
    inputs: str = "{}",
    replace: bool = False,
) -> DataFrame:
    """Run the unfinished studies concurrently, in plan order, and write the report."""
    checkpoint_folder = resumable_folder(
        spark, join(output, "studies"), inputs, replace
    )

    @scratch_scope()
    def run_if_needed(name: str) -> str:
        study_folder = join(checkpoint_folder, name)
        if VersionedFolder(spark, study_folder).current() is None:
            findings = plan[name](table).select(lit(name).alias("study"), "*")
            publish_table(findings, _FINDINGS, study_folder, replace=True)
        return join(latest_output_folder(spark, study_folder), _FINDINGS)

    paths = run_concurrently(
        spark, [partial(run_if_needed, name) for name in plan], concurrency
    )
    report = spark.read.schema(_FINDINGS_SCHEMA).parquet(*paths)
    with new_output(spark, join(output, "report"), replace=True) as folder:
        return write_report(
            report.orderBy("study", "subject", "metric"), folder, _FINDINGS
        )
