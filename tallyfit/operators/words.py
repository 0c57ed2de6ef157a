"""Tokenization and word counts. Null text yields no words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    replace,
    struct,
    when,
)

from tallyfit.functions.text import (
    ALLOWED_INITIALS,
    extract_initial,
    extract_initials,
    is_blank,
    extract_words,
)
from tallyfit.operators.ranking import top_k_per_group


def drop_blank_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Drop empty and whitespace-only lines, leaving the rest unchanged."""
    return lines.where(~is_blank(text))


def line_statistics(
    lines: DataFrame, by: Sequence[str], text: str = "line"
) -> DataFrame:
    """Count lines, blank lines and the code points in non-blank lines for each group."""
    is_blank_line = is_blank(text)
    return lines.groupBy(*by).agg(
        count("*").alias("n_lines"),
        count_if(is_blank_line).alias("n_blank"),
        F.sum(when(is_blank_line, 0).otherwise(length(text))).alias("n_chars"),
    )


def tokenize(
    lines: DataFrame, keep_cols: Sequence[str] = (), text: str = "line"
) -> DataFrame:
    """Return one row per word: ``keep_cols``, 1-based ``pos``, original ``word`` and ``initial``."""
    words = lines.select(
        *keep_cols, posexplode(extract_words(text)).alias("index", "word")
    )
    return words.select(
        *keep_cols,
        (col("index") + 1).alias("pos"),
        "word",
        extract_initial("word").alias("initial")
    )


def explode_lowercase_words(
    lines: DataFrame, keep_cols: Sequence[str] = (), text: str = "line"
) -> DataFrame:
    """Return one row per word, with ``keep_cols`` and the lowercased ``word``."""
    return tokenize(lines, keep_cols, text).select(
        *keep_cols, lower("word").alias("word")
    )


def filter_initials(words: DataFrame, letters: str = ALLOWED_INITIALS) -> DataFrame:
    """Keep the rows whose ``initial`` is in ``letters``."""
    return words.where(col("initial").isin(*letters.lower()))


def count_initials(
    lines: DataFrame,
    by: Sequence[str] = (),
    text: str = "line",
    letters: str = ALLOWED_INITIALS,
) -> DataFrame:
    """Return the word count ``n`` per ``initial``, omitting letters that start no word."""
    words = filter_initials(tokenize(lines, by, text), letters)
    return words.groupBy(*by, "initial").agg(count("*").alias("n"))


def count_words(
    lines: DataFrame, by: Sequence[str] = (), text: str = "line"
) -> DataFrame:
    """Return the occurrence count ``n`` of each lowercased ``word``."""
    return (
        explode_lowercase_words(lines, by, text)
        .groupBy(*by, "word")
        .agg(count("*").alias("n"))
    )


def top_words_by_initial(
    lines: DataFrame, k: int = 10, text: str = "line", letters: str = ALLOWED_INITIALS
) -> DataFrame:
    """Return each initial's ``k`` most frequent words and their ``share`` of its word count."""
    counts = count_words(lines, text=text).withColumn(
        "initial", extract_initial("word")
    )
    counts = filter_initials(counts, letters)
    # Both branches reuse the same shuffle. Totals are safe to broadcast at one row per letter.
    totals = counts.groupBy("initial").agg(F.sum("n").alias("total"))
    top_words = top_k_per_group(counts, ["initial"], [desc("n"), desc("word")], k)
    joined = top_words.join(broadcast(totals), "initial")
    return joined.withColumn("share", col("n") / col("total")).drop("total")


def initial_shares(
    documents: DataFrame,
    by: Sequence[str],
    text: str = "text",
    letters: str = ALLOWED_INITIALS,
) -> DataFrame:
    """Return the word count, document frequency and share of all words per group and initial.

    Each document is reduced to a string of its initials, so only one row of partial aggregates
    per group and task is shuffled.
    """
    n_words = octet_length("initials")
    letter_aggs = [
        struct(
            lit(letter).alias("initial"),
            F.sum(n_words - octet_length(replace("initials", lit(letter)))).alias("n"),
            count_if(col("initials").contains(letter)).alias("n_docs"),
        )
        for letter in sorted(set(letters.lower()))
    ]
    totals = (
        documents.select(*by, extract_initials(text).alias("initials"))
        .groupBy(*by)
        .agg(F.sum(n_words).alias("n_words"), array(*letter_aggs).alias("letters"))
    )
    nonzero_counts = totals.select(*by, inline("letters"), "n_words").where(
        col("n") > 0
    )
    return nonzero_counts.withColumn("share", col("n") / col("n_words")).drop("n_words")
