"""Queries for statistics on coin tosses, bag draws and label vector agreement."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.jobs import studies as jobs
from tallyfit.operators import agreement, chances, coins, distributions
from tallyfit.operators.skew import ensure_parallelism
from tallyfit.sources.scratch import new_folder
from tallyfit.sources.tables import read_table, table_path


def success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's heads rate."""
    return coins.success_rates(read_table(spark, data_dir, "tosses"))


def group_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first, the minimum-rate and a random coin per series, with their heads rates."""
    return coins.select_coins_per_series(success_rates(spark, data_dir))


def group_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first coin in each series and its heads rate."""
    return group_picks(spark, data_dir).select("series_id", "first_coin", "v_first")


def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-rate coin in each series and its heads rate."""
    return group_picks(spark, data_dir).select("series_id", "min_coin", "v_min")


def group_random_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coin per series, sampled uniformly and reproducibly, and its heads rate."""
    return group_picks(spark, data_dir).select("series_id", "random_coin", "v_random")


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the first, minimum and random coin rates."""
    return coins.selection_summary(group_picks(spark, data_dir))


def selection_bias_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary, histograms and normal curves per selection method; return the summary."""
    output = output or new_folder(spark, "selection-bias")
    return jobs.selection_bias(spark, table_path(data_dir, "tosses"), output)


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heads rate histograms for the first coins, the minimum-rate coins and all coins."""
    return distributions.density_histogram(
        _read_coin_sets(spark, data_dir), "rate", ["pick"]
    )


def normal_fit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit normal curves to the rates of the first coins, the minimum-rate coins and all coins."""
    return distributions.normal_fit_curve(
        _read_coin_sets(spark, data_dir), "rate", ["pick"]
    )


def hoeffding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether Hoeffding's bound holds for each coin selection method."""
    return coins.hoeffding_check(_read_coin_sets(spark, data_dir))


def most_deviant_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series' most extreme coin for bias, with a Bonferroni correction."""
    return coins.most_deviant_coin(success_rates(spark, data_dir))


def conditional_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bag's probability that the second ball is black, given that the first was."""
    draws = read_table(spark, data_dir, "bag_draws")
    return chances.conditional_probability(
        draws, "first_black", "second_black", ["bag_id"]
    )


def zero_hit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate P(no black ball in ten draws) per bag, in one trial and in at least one of 1,000."""
    draws = read_table(spark, data_dir, "bag_draws")
    return chances.zero_hit_probability(draws, "first_black", ["bag_id"])


def agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching labels between each hypothesis and each target of the same length."""
    return agreement.agreement_matrix(*_read_label_vectors(spark, data_dir))


def agreement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hypothesis's agreement score over all targets."""
    return agreement.agreement_scores(
        agreement.agreement_histogram(*_read_label_vectors(spark, data_dir))
    )


def best_hypothesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hypothesis with the most matching labels for each target."""
    return agreement.best_hypothesis(*_read_label_vectors(spark, data_dir))


def hypothesis_score_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each hypothesis's score and return its target counts by agreement level."""
    paths = table_path(data_dir, "hypotheses"), table_path(data_dir, "target_vectors")
    return jobs.score_hypotheses(
        spark, *paths, output or new_folder(spark, "hypothesis-scores")
    )


def _read_coin_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return coins.build_coin_sets(success_rates(spark, data_dir))


def _read_label_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    targets = ensure_parallelism(read_table(spark, data_dir, "target_vectors"))
    return read_table(spark, data_dir, "hypotheses"), targets
