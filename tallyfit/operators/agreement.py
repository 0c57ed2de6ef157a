"""Agreement metrics between named hypotheses and candidate targets.

Both tables contain ``labels`` at the same probe points. Only arrays of equal length are compared,
and a position matches if both have the same non-null value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_size,
    bit_count,
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    zip_with,
)

from tallyfit.operators.skew import join_by_group

# Each label is one-hot encoded in two bits of a 64-bit word: one bit for 0 and one for 1.
_LABELS_PER_WORD = 32


def agreement_matrix(hypotheses: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the ``matches`` for every hypothesis-target pair with the same ``n_labels``.

    Arrays are bit-packed once, so a comparison takes one AND per 32 labels. Labels other than
    0 and 1 are compared individually, and only when both arrays contain any.
    """
    pairs = join_by_group(
        _pack_labels(targets, "target_id", "target"),
        _pack_labels(hypotheses, "hypothesis", "guess"),
        ["n_labels"],
        spread_by="target_id",
    )
    bit_matches = zip_with(
        "target_bits", "guess_bits", lambda a, b: bit_count(a.bitwiseAND(b))
    )
    non_binary_matches = size(array_intersect("target_others", "guess_others"))
    matches = aggregate(
        bit_matches, non_binary_matches, lambda total, count: total + count
    )
    return pairs.select("hypothesis", "target_id", "n_labels", matches.alias("matches"))


def agreement_histogram(hypotheses: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``n_targets`` per hypothesis and possible ``matches`` value, including zero counts."""
    matrix = agreement_matrix(hypotheses, targets)
    observed = matrix.select("hypothesis", "matches", lit(1).alias("n"))
    match_count = explode(sequence(lit(0), array_size("labels")))
    bins = hypotheses.select(
        "hypothesis", match_count.alias("matches"), lit(0).alias("n")
    )
    return (
        observed.union(bins)
        .groupBy("hypothesis", "matches")
        .agg(F.sum("n").alias("n_targets"))
    )


def agreement_scores(histogram: DataFrame) -> DataFrame:
    """Return each hypothesis's ``n_targets`` and ``score``, its total number of matching labels."""
    return histogram.groupBy("hypothesis").agg(
        F.sum("n_targets").alias("n_targets"),
        F.sum(col("matches") * col("n_targets")).alias("score"),
    )


def best_hypothesis(hypotheses: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the hypothesis with the most matches per target, and the number tied for best.

    Ties go to the name that sorts first. A target with no comparable hypothesis is kept, with
    null ``hypothesis`` and ``matches``.
    """
    matrix = agreement_matrix(hypotheses, targets).drop("n_labels")
    all_targets = matrix.unionByName(
        targets.select("target_id"), allowMissingColumns=True
    )
    # Spark also applies the rank limit before the shuffle, so only top-ranked rows are shuffled.
    rank = F.rank().over(Window.partitionBy("target_id").orderBy(desc("matches")))
    top_ranked = all_targets.withColumn("rank", rank).where(col("rank") == 1)
    return top_ranked.groupBy("target_id").agg(
        F.min("hypothesis").alias("hypothesis"),
        F.max("matches").alias("matches"),
        F.count("hypothesis").alias("n_best"),
    )


def _pack_labels(vectors: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Encode ``labels`` as bitmasks for 0 and 1, and packed (value, index) pairs for the rest."""
    n_labels = size("labels")

    def append_label(bits: Column, label: Column) -> Column:
        return shiftleft(bits, 2).bitwiseOR(
            when(label.isin(0, 1), label + 1).otherwise(0)
        )

    def pack_word(start: Column) -> Column:
        labels = F.slice("labels", start, _LABELS_PER_WORD)
        return aggregate(labels, lit(0).cast("bigint"), append_label)

    def pack_non_binary(label: Column, index: Column) -> Column:
        return when(~label.isin(0, 1), shiftleft(label.cast("bigint"), 32) + index)

    starts = sequence(lit(1), greatest(n_labels, lit(1)), lit(_LABELS_PER_WORD))
    return vectors.where(col("labels").isNotNull()).select(
        id_col,
        n_labels.alias("n_labels"),
        transform(starts, pack_word).alias(f"{prefix}_bits"),
        array_compact(transform("labels", pack_non_binary)).alias(f"{prefix}_others"),
    )
