"""Vectorised word splitting and hashing for batches of texts."""

import string

import numpy as np

from tallyfit.llm.batches import offsets_of, concat_ranges

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which makes every output bit depend on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for every n-gram of ``length`` consecutive words."""
    n_ngrams = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, length):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return hashes


class WordSpans:
    """The words in a batch of texts, stored as spans of a single normalised buffer.

    Word ``i`` is ``buffer[starts[i]:ends[i]]``, and text ``t`` has the words from ``offsets[t]``
    up to ``offsets[t + 1]``.
    """

    def __init__(
        self, texts: list[bytes], translation: bytes = WHITESPACE_TRANSLATION
    ) -> None:
        # Pad with spaces so that an 8-byte read from any position in a word stays in bounds.
        self.buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation)
        in_word = np.frombuffer(self.buffer, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, offsets_of([len(text) + 1 for text in texts])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            block = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(block + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER)

        hashes = hash_blocks(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        n_tail_blocks = (self.ends[long_word_idx] - self.starts[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + 8 * concat_ranges(1, n_tail_blocks),
            self.ends[word_idx],
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, offsets_of(n_tail_blocks)[:-1]
        )
        return hashes

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        data = np.frombuffer(self.buffer, np.uint8)
        keep_mask = data != _SPACE
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), offsets_of(self.ends - self.starts + 1)
