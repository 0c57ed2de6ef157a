"""Rate document quality from pairwise preferences (Bradley and Terry 1952).

A rating is a weighted sum of a text's features. The probability that one text is preferred over
another is the logistic function of their rating difference. Pairs give only relative quality, so
the pass threshold is a quantile of the ratings of the whole corpus.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, floor, when, zeroifnull

from tallyfit.functions.randomness import DEFAULT_SEED, random_key, unit_interval
from tallyfit.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_texts,
    offsets_of,
)
from tallyfit.llm.text_features import FEATURES, text_features
from tallyfit.sources.scratch import materialize

MAX_PER_LABEL = 5_000
MAX_PAIRS = 50_000
# The score of a document rated exactly at the threshold.
PASS_SCORE = 0.3

_RATING_BINS = 1 << 14
_NEWTON_STEPS = 100


class QualityModel(NamedTuple):
    """The weights for ``FEATURES`` and the threshold (``cut``), the lowest passing rating."""

    weights: np.ndarray
    cut: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = MAX_PER_LABEL,
) -> QualityModel:
    """Fit feature weights and a threshold from ``doc_id, text`` and ``doc_id, quality`` rows.

    The weights are fitted on pairs among at most ``max_per_label`` documents per label. The
    threshold is the ``reject_share`` quantile of the ratings of all documents. By default, the
    quantile that misclassifies the fewest labelled documents is used.

    Labels that are null, not 0 or 1, conflicting, or without a matching document are ignored.
    Unless both classes are present, nothing can be learned and every document passes.
    """
    valid_labels = labels.select("doc_id", "quality").where(col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    labels = materialize(matched_labels.where(col("quality").isin(0, 1)))
    weights = fit_ranker(docs, preferences_from_labels(labels, max_per_label))
    if not weights.any():
        return QualityModel(weights, -math.inf)
    distribution = RatingDistribution(docs, weights, labels)
    share = distribution.best_reject_share() if reject_share is None else reject_share
    return QualityModel(weights, distribution.quantile(share))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Map a full text's rating to a score in [0, 1] that equals ``PASS_SCORE`` at the threshold.

    A null text is scored as an empty string. Identical texts get identical scores.
    """
    log_odds = (
        rating(text, model.weights)
        - model.cut
        + math.log(PASS_SCORE / (1 - PASS_SCORE))
    )
    return 1 / (1 + exp(-log_odds))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows whose ``text`` rating meets the threshold, unchanged and including duplicates."""
    return docs.where(rating("text", model.weights) >= model.cut)


def rating(text: Column | str, weights: np.ndarray) -> Column:
    """Return a full text's Bradley-Terry strength in log odds. Only differences are meaningful."""
    return map_texts(text, lambda: partial(_compute_ratings, weights), "double")


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = MAX_PER_LABEL, pairs_per_doc: int = 8
) -> DataFrame:
    """Build preference pairs of a ``winner_id`` with quality 1 and a ``loser_id`` with quality 0.

    At most ``max_per_label`` documents per label are sampled by a hash of the id. Each document
    in the majority class is paired round-robin with up to ``pairs_per_doc`` from the minority
    class, so the number of pairs grows linearly.
    """
    ids_by_label = [
        labels.where(col("quality") == label).select("doc_id") for label in (1, 0)
    ]
    positives, negatives = (
        _bounded_sample(ids, max_per_label)["doc_id"] for ids in ids_by_label
    )
    n_minority, n_majority = sorted([len(positives), len(negatives)])
    majority_rows, shift = np.indices(
        (n_majority, min(pairs_per_doc, n_minority))
    ).reshape(2, -1)
    minority_rows = (majority_rows + shift) % max(n_minority, 1)
    winners, losers = (
        (majority_rows, minority_rows)
        if len(positives) == n_majority
        else (minority_rows, majority_rows)
    )
    pairs = pa.table(
        {"winner_id": positives.take(winners), "loser_id": negatives.take(losers)}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Fit weights that minimise the logistic loss of feature differences, with an L2 penalty.

    ``preferences`` has ``winner_id, loser_id`` rows, from which at most ``max_pairs`` distinct
    pairs are sampled by hash. Duplicate pairs are weighted by their count. Pairs with a null or
    unknown id are ignored, and the weights are zero if none remain. If an id has several texts,
    the one with the smallest feature array is used.
    """
    pair_columns = ["winner_id", "loser_id"]
    pairs = _bounded_sample(
        preferences.select(pair_columns).dropna().groupBy(pair_columns).count(),
        max_pairs,
    )
    ids = pa.chunked_array([*pairs[0].chunks, *pairs[1].chunks], pairs[0].type).unique()
    sampled_ids = broadcast(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    )
    features = map_texts(
        "text", lambda: _extract_feature_arrays, "array<double>"
    ).alias("features")
    featurized = (
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .select("doc_id", features)
    )
    feature_table = (
        featurized.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )

    matrix = flatten_list_array(feature_table["features"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    id_columns = pairs.select(pair_columns).to_pydict().values()
    rows = np.array(
        [[row_by_id.get(doc_id, -1) for doc_id in column] for column in id_columns], int
    )
    is_matched = (rows >= 0).all(axis=0)
    (winners, losers), counts = (
        rows[:, is_matched],
        pairs["count"].to_numpy()[is_matched],
    )
    return _minimise_pair_loss(matrix[winners] - matrix[losers], counts, penalty)


class RatingDistribution:
    """Rating histograms for all documents and for labelled ones, with 16,384 equal-width bins.

    Features lie in [0, 1], so the weights bound the ratings. Counts are exact regardless of corpus
    size or partitioning, and documents in the same bin always get the same classification.
    """

    def __init__(self, docs: DataFrame, weights: np.ndarray, labels: DataFrame) -> None:
        self._lowest = float(np.minimum(weights, 0).sum())
        self._width = float(np.abs(weights).sum()) / _RATING_BINS or 1.0
        bin_index = floor((rating("text", weights) - self._lowest) / self._width).alias(
            "bin"
        )
        # Aggregate before the join to avoid skew from null or heavily duplicated ids.
        counts_by_id = docs.select("doc_id", bin_index).groupBy("doc_id", "bin").count()
        binned = counts_by_id.join(labels.hint("merge"), "doc_id", "left")
        label_counts = (when(col("quality") == label, col("count")) for label in (1, 0))
        aggregations = [
            F.sum("count"),
            *(zeroifnull(F.sum(count)) for count in label_counts),
        ]
        histogram = np.array(
            sorted(binned.groupBy("bin").agg(*aggregations).collect()), np.int64
        )
        self._bins, *counts = histogram.reshape(-1, 4).T
        self._all_below, self._good_below, self._bad_below = map(offsets_of, counts)

    def quantile(self, share: float) -> float:
        """Return the threshold closest to the ``share`` quantile, midway between two ratings."""
        if not 0 <= share <= 1:
            raise ValueError(f"a share must lie between 0 and 1, not {share}")
        midpoints = (
            self._lowest + self._width * (self._bins[:-1] + 1 + self._bins[1:]) / 2
        )
        thresholds = [-math.inf, *midpoints.tolist(), math.inf]
        return thresholds[
            np.abs(self._all_below - share * self._all_below[-1]).argmin()
        ]

    def best_reject_share(self) -> float:
        """Return the reject share with the fewest misclassifications, then the widest margin."""
        errors = self._good_below + self._bad_below[-1] - self._bad_below
        margins = np.zeros(len(errors))
        margins[1:-1] = np.diff(self._bins)
        best_index = np.lexsort([-margins, errors])[0]
        return float(self._all_below[best_index] / max(self._all_below[-1], 1))


def _bounded_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows by smallest hash, prefiltering to keep task results small."""
    random_value = unit_interval(random_key(DEFAULT_SEED, "quality", *df.columns))
    candidates = df.where(random_value * df.count() < 2 * limit + 100)
    return candidates.orderBy(random_value, *df.columns).limit(limit).toArrow()


def _minimise_pair_loss(
    differences: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the pairwise loss by Newton's method, halving any step that would increase it."""
    sample_weights = counts / max(counts.sum(), 1)
    weights = np.zeros(differences.shape[1])

    def loss(coef: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -differences @ coef)
            + penalty / 2 * coef @ coef
        )

    for _ in range(_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - (sample_weights * misrank_prob) @ differences
        hessian = (
            differences.T
            * (sample_weights * misrank_prob * (1 - misrank_prob))
            @ differences
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _extract_feature_arrays(texts: list[bytes]) -> pa.Array:
    return to_list_array(text_features(texts).ravel(), [len(FEATURES)] * len(texts))


def _compute_ratings(weights: np.ndarray, texts: list[bytes]) -> pa.Array:
    # A matrix product could round a row differently depending on the other rows in the batch.
    return pa.array((text_features(texts) * weights).sum(axis=1))
