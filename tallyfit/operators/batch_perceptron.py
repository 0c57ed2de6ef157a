"""A full-batch perceptron that updates weights once per epoch from all misclassified examples."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from tallyfit.functions import linear
from tallyfit.sources.scratch import cached


class Epoch(NamedTuple):
    """An epoch's misclassification count and updated weights."""

    epoch: int
    n_wrong: int
    weights: list[float]


def train_epochs(
    examples: DataFrame,
    features: Sequence[Column],
    max_epochs: int,
    state: Epoch | None = None,
) -> Iterator[Epoch]:
    """Yield each epoch as it completes, resuming from ``state`` if given.

    Training stops after the first epoch with no misclassifications, or at ``max_epochs``. Each
    epoch is one aggregation over the cached examples that returns a single row.
    """
    names = linear.weight_names(len(features), "s")
    signed_cols = (
        (col("y") * feature).alias(name) for feature, name in zip(features, names)
    )
    aggs = [count("*"), *(expr(f"coalesce(sum({name}), 0D)") for name in names)]
    with cached(examples.select(*signed_cols)) as signed_df:
        while state is None or (state.n_wrong > 0 and state.epoch < max_epochs):
            weights = state.weights if state else [0.0] * len(features)
            margin = " + ".join(
                f"{name} * double('{w!r}')" for name, w in zip(names, weights)
            )
            n_wrong, *deltas = (
                signed_df.where(f"nanvl({margin}, 0D) <= 0").agg(*aggs).first()
            )
            if state is None and n_wrong == 0:
                return
            updated_weights = [weight + delta for weight, delta in zip(weights, deltas)]
            state = Epoch(state.epoch + 1 if state else 1, n_wrong, updated_weights)
            yield state
