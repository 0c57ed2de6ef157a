"""Load tokenizer files and split texts into segments that can be tokenized independently.

Most segments in a corpus are frequently repeated words, so each task tokenizes a distinct segment
once and caches the result.
"""

import codecs
import os
from collections.abc import Callable
from posixpath import join

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import substring

from tallyfit.llm.batches import offsets_of

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_FILE_BYTES = 64 << 20
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_BYTES = 64

_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return join(folder, file_name)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a ``tokenizers`` JSON file from local disk or any filesystem that Spark supports.

    The size is capped so that the content can be broadcast and executors need no local copy.
    """
    if os.path.isfile(path):
        with open(path, "rb") as file:
            content = file.read(_MAX_FILE_BYTES + 1)
    else:
        file_df = spark.read.format("binaryFile").load(path)
        content = file_df.select(substring("content", 1, _MAX_FILE_BYTES + 1)).first()[
            0
        ]
    if len(content) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return content.decode()


def bytes_to_unicode(data: bytes) -> str:
    """Map bytes to the byte-level BPE alphabet, remapping spaces and non-printable bytes."""
    return codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]


class BoundedCache:
    """A cache keyed by short byte strings, cleared whenever a batch could exceed its capacity."""

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}

    def results(self, keys: list[bytes], compute: Callable[[bytes], object]) -> list:
        """Return the value for each key, calling ``compute`` only on cache misses."""
        values = list(map(self._known.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        if len(self._known) + len(miss_indices) > _MAX_CACHE_ENTRIES:
            self._known.clear()
        for index in miss_indices:
            key = keys[index]
            values[index] = compute(key)
            if len(key) <= _MAX_CACHE_KEY_BYTES:
                self._known[key] = values[index]
        return values


class Segments:
    """Dictionary-encoded text segments, split at safe pre-tokenization boundaries.

    With the usual letter/digit/symbol patterns, no token continues from an ASCII letter into an
    ASCII non-letter, or into whitespace from a visible ASCII character or a character from U+00C0
    to U+07FF. Text ``t`` consists of ``distinct[i]`` for each ``i`` in
    ``codes[offsets[t]:offsets[t + 1]]``.
    """

    def __init__(self, texts: list[bytes]) -> None:
        buffer = b"".join(texts)
        data = np.frombuffer(buffer, np.uint8)
        is_alpha = (data | 0x20) - np.uint8(ord("a")) < 26
        is_visible = data - np.uint8(ord("!")) < 94
        is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0xE0 - 0xC3
        is_space = (data == ord(" ")) | (data == ord("\n"))

        text_starts = offsets_of([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_alpha[:-1] & ~is_alpha[1:] & (data[1:] < 0x80)
            | is_visible[:-1] & is_space[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(buffer)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = segments.dictionary_encode()
        self.distinct: list[bytes] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.codes = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(boundaries, text_starts)
