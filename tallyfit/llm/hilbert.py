"""Hilbert curve sort keys that place documents with similar vocabulary close together."""

import numpy as np

from tallyfit.llm.words import mix64

DIMENSIONS = 5
BITS_PER_DIMENSION = 8

_HASH_BITS = 9


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling 2004)."""
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)

    # The interleaved bits are the Gray code of the index.
    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def compute_hilbert_keys(documents: list[np.ndarray], seed: int) -> np.ndarray:
    """Compute the Hilbert key for each array of token IDs.

    Tokens are hashed into 512 buckets, and a document's vector holds the square roots of their
    relative frequencies. It has unit norm, so its Gaussian random projections are standard normal
    and ``tanh`` spreads them over the grid without requiring corpus statistics.
    """
    n_buckets = 1 << _HASH_BITS
    token_ids = np.concatenate(documents)
    lengths = np.array([len(doc) for doc in documents])
    hashes = mix64(np.arange(1, int(token_ids.max(initial=0)) + 2, dtype=np.uint64))
    token_buckets = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    indices = token_buckets[token_ids] + np.repeat(
        np.arange(len(lengths)) * n_buckets, lengths
    )
    counts = np.bincount(indices, minlength=len(lengths) * n_buckets).reshape(
        -1, n_buckets
    )
    vectors = np.sqrt(counts / np.maximum(lengths, 1)[:, None])

    directions = np.random.default_rng(seed).standard_normal((n_buckets, DIMENSIONS))
    points = np.tanh(vectors @ (directions - directions.mean(axis=0)))
    max_coord = (1 << BITS_PER_DIMENSION) - 1
    return hilbert_index(np.rint((points + 1) / 2 * max_coord), BITS_PER_DIMENSION)
