"""Tokenization and word frequency queries over text lines and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallyfit.functions.text import ALLOWED_INITIALS, extract_vocabulary
from tallyfit.operators import pair_search, sketches, words
from tallyfit.operators.skew import ensure_parallelism
from tallyfit.sources.tables import read_table


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text lines that contain non-whitespace characters."""
    lines = read_table(spark, data_dir, "text_lines")
    return words.drop_blank_lines(lines).select("line_id", "file_name", "line")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize lines into words with their position, initial and an allowed-initial flag."""
    tokens = words.tokenize(_read_lines(spark, data_dir), ["line_id"])
    return tokens.withColumn("allowed", col("initial").isin(*ALLOWED_INITIALS))


def word_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase initial of each word in each line."""
    return words.tokenize(_read_lines(spark, data_dir), ["line_id"]).drop("word")


def filter_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words with an allowed initial, the only ones included in initial counts."""
    return words.filter_initials(
        words.tokenize(_read_lines(spark, data_dir), ["line_id"])
    )


def initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by allowed initial across all documents."""
    return words.count_initials(_read_documents(spark, data_dir), text="text")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return words.count_words(_read_documents(spark, data_dir), text="text")


def top_words_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words for each allowed initial."""
    return words.top_words_by_initial(_read_lines(spark, data_dir), k=10)


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 pairs of distinct words that co-occur in the most lines."""
    baskets = _read_lines(spark, data_dir).select(
        extract_vocabulary("line").alias("items")
    )
    return pair_search.top_pairs(baskets, k=100).toDF(
        "place", "word_a", "word_b", "n_lines"
    )


def initial_shares_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of words with each allowed initial, per language."""
    return words.initial_shares(_read_documents(spark, data_dir), ["lang"])


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct word counts."""
    lines = _read_lines(spark, data_dir).withColumn("log_date", to_date("logged_at"))
    return sketches.estimate_vocabulary(lines.dropna(subset="log_date"), "log_date")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "text_lines"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))
