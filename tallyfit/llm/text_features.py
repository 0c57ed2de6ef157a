"""Text quality features that need no word lists, so they generalize across languages."""

import string
from itertools import pairwise

import numpy as np

from tallyfit.llm.batches import segment_sums
from tallyfit.llm.words import WordSpans, ngram_hashes

_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "control_bytes": bytes([*range(0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0x7F]),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'-()",
    "markup": b"<>{}[]=\\/_`",
    "bars": b"|",
    "symbols": b"#$%&*+@^~",
}
FEATURES = [
    *_BYTE_CLASSES,
    "brevity",
    "short_words",
    "long_words",
    "stutter",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
    "unfinished_lines",
]

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in class_bytes for class_bytes in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 3
_SENTENCE_ENDS = (b".", b"!", b"?", b'"', "。".encode())


def text_features(texts: list[bytes]) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text.

    Each is the square root of a fraction, so it lies in [0, 1] and small fractions still matter.
    """
    histograms = np.array(
        [np.bincount(memoryview(text), minlength=256) for text in texts], float
    )
    byte_fractions = (
        histograms @ _BYTE_CLASS_MATRIX / np.maximum(histograms.sum(axis=1), 1)[:, None]
    )

    words = WordSpans(texts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    word_counts = np.column_stack(
        [
            np.ones(len(texts)),
            segment_sums(lengths <= _SHORT_WORD_BYTES, words.offsets),
            segment_sums(lengths >= _LONG_WORD_BYTES, words.offsets),
            [
                _count_repetitions(hashes[start:end])
                for start, end in pairwise(words.offsets.tolist())
            ],
        ]
    )
    word_fractions = word_counts / np.maximum(np.diff(words.offsets), 1)[:, None]
    return np.sqrt(
        np.hstack(
            [byte_fractions, word_fractions, [_line_fractions(text) for text in texts]]
        )
    )


def _count_repetitions(word_hashes: np.ndarray) -> tuple[int, int, int]:
    """Count consecutive word repeats, repeats of the most frequent word, and duplicate n-grams."""
    sorted_words = np.sort(word_hashes)
    sorted_ngrams = np.sort(ngram_hashes(word_hashes, _PHRASE_WORDS))
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(sorted_words[1:] != sorted_words[:-1]),
            [len(word_hashes) - 1],
        ]
    )
    return (
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        max((boundaries[1:] - boundaries[:-1]).max() - 1, 0),
        np.count_nonzero(sorted_ngrams[1:] == sorted_ngrams[:-1]),
    )


def _line_fractions(text: bytes) -> tuple[float, float]:
    """Return the fractions of bytes in duplicate lines and in lines without end punctuation."""
    lines = [line.strip() for line in text.split(b"\n")]
    total_bytes = sum(map(len, lines))
    duplicate_bytes = total_bytes - sum(map(len, set(lines)))
    unterminated_bytes = sum(
        len(line) for line in lines if not line.endswith(_SENTENCE_ENDS)
    )
    return duplicate_bytes / max(total_bytes, 1), unterminated_bytes / max(
        total_bytes, 1
    )
