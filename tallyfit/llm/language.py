"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows that cover it entirely. The network classifies every
byte from its left and right context within the window, and document probabilities are averaged
over all bytes. Windowing keeps the cost per byte independent of document length.
"""

from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    floor,
    least,
    length,
    lit,
    sequence,
    substring,
    transform,
)

from tallyfit.functions.randomness import random_key, unit_interval
from tallyfit.llm import gru
from tallyfit.llm.batches import map_texts, offsets_of
from tallyfit.operators.ranking import top_k_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 64
MIN_SCORE = 0.5
MAX_LANGUAGES = 500

_WINDOWS_PER_TRAINING_TEXT = 8
# Large enough to amortise NumPy call overhead, small enough to fit in the per-core cache.
_WINDOW_BATCH_SIZE = 752
_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """Sorted language labels and a network with one output class per language."""

    languages: list[str]
    network: gru.Network | None


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 1000,
    units: int = 12,
    n_updates: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    The network is trained on a bounded sample: at most ``texts_per_language`` distinct texts per
    language, selected by hash, with up to eight evenly spaced windows from each. Rows with a null
    or ``und`` language, or with no letters, are excluded. If no rows remain, the model has no
    languages. The result does not depend on row order, partitioning or duplicate rows.
    """
    labelled_df = docs.select("text", "lang").where(col("lang") != UNDETERMINED)
    counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")

    # Downsample first so the shuffle size does not grow with the number of tasks.
    rates = {lang: 2 * texts_per_language / count for lang, count in counts.items()}
    sample: dict[str, list[list[bytes]]] = {}
    while rates:
        sample |= _sample_training_windows(labelled_df, rates, texts_per_language, seed)
        # Resample at a higher rate where duplicates or texts without letters left too few samples.
        rates = {
            lang: rate * 2 * texts_per_language / max(len(sample[lang]), 1)
            for lang, rate in rates.items()
            if rate < 1 and len(sample[lang]) < texts_per_language
        }

    chunks_by_lang = {
        lang: list(chain(*texts)) for lang, texts in sorted(sample.items()) if texts
    }
    windows_by_lang = [_windows(chunks)[0] for chunks in chunks_by_lang.values()]
    network = (
        gru.train(windows_by_lang, units, n_updates, seed) if chunks_by_lang else None
    )
    return LanguageModel(list(chunks_by_lang), network)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of a full text's most likely ``lang``, its ``score`` and ``probabilities``.

    Probabilities are ordered as in ``model.languages``, and ties resolve to the first language.
    If the text is null or has no letters, or the model has no languages, the result is ``und``
    with score 0 and empty probabilities.
    """
    result_schema = "lang string, score double, probabilities array<double>"
    return map_texts(text, lambda: partial(_identify_batch, model), result_schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged, including
    duplicates. Texts without letters are always dropped. A model with no languages cannot classify
    the remaining texts, so they are kept unless ``languages`` is specified.
    """
    if not model.languages and languages is None:
        return docs.where(_has_letter("text"))
    prediction = identify_language("text", model)
    allowed_langs = model.languages if languages is None else languages
    return docs.where(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def _has_letter(col_name: str) -> Column:
    return col(col_name).rlike(_LETTER)


def _sample_training_windows(
    labelled_df: DataFrame, rates: dict[str, float], limit: int, seed: int
) -> dict[str, list[list[bytes]]]:
    """Sample each language at its rate and return the windows of up to ``limit`` distinct texts."""
    sample_key = unit_interval(random_key(seed, "language", "text"))
    rate_map = create_map(*map(lit, chain(*rates.items())))
    sampled_df = labelled_df.where(sample_key <= rate_map[col("lang")]).where(
        _has_letter("text")
    )
    windows = _evenly_spaced_windows(col("text").cast("binary")).alias("windows")
    deduped_df = sampled_df.select("lang", sample_key.alias("draw"), windows).distinct()
    samples_by_lang: dict[str, list[list[bytes]]] = {lang: [] for lang in rates}
    for row in sorted(top_k_per_group(deduped_df, ["lang"], ["draw"], limit).collect()):
        samples_by_lang[row.lang].append(row.windows)
    return samples_by_lang


def _evenly_spaced_windows(data: Column) -> Column:
    n_windows = least(
        ceil(length(data) / WINDOW_BYTES), lit(_WINDOWS_PER_TRAINING_TEXT)
    )

    def extract_window(index: Column) -> Column:
        start = floor(index * length(data) / n_windows).cast("int")
        return substring(data, start + 1, WINDOW_BYTES)

    return transform(sequence(lit(0), n_windows - 1), extract_window)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each window's text index."""
    n_windows = [-(-len(text) // WINDOW_BYTES) for text in texts]
    starts = offsets_of(n_windows) * WINDOW_BYTES
    tokens = np.full(starts[-1], gru.PADDING, np.int16)
    for start, text in zip(starts.tolist(), texts):
        tokens[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return tokens.reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(texts)), n_windows)


def _identify_batch(model: LanguageModel, texts: list[bytes]) -> pa.Array:
    def is_classifiable(text: bytes) -> bool:
        return bool(model.languages) and any(
            map(str.isalpha, text.decode(errors="ignore"))
        )

    texts = [text if is_classifiable(text) else b"" for text in texts]
    windows, text_idx = _windows(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    predict = model.network and gru.BatchPredictor(
        model.network, _WINDOW_BATCH_SIZE, WINDOW_BYTES
    )
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
        # A fixed batch size keeps NumPy's summation order for a window independent of other texts.
        batch = np.resize(windows[batch_slice], (_WINDOW_BATCH_SIZE, WINDOW_BYTES))
        probs = predict(batch)
        probs *= (batch.T != gru.PADDING)[:, None, :]
        np.add.at(
            totals,
            text_idx[batch_slice],
            probs.sum(axis=0).T[: len(text_idx[batch_slice])],
        )

    predictions = []
    for text, total in zip(texts, totals):
        mean_probs = (total / total.sum()).tolist() if text else []
        language = model.languages[total.argmax()] if text else UNDETERMINED
        predictions.append((language, max(mean_probs, default=0.0), mean_probs))
    fields = {
        "lang": pa.string(),
        "score": pa.float64(),
        "probabilities": pa.list_(pa.float64()),
    }
    return pa.array(predictions, pa.struct(fields))
