"""Encode texts into the same token ids as the ``tokenizers`` library."""

import json
import re

import numpy as np
from tokenizers import Tokenizer

from tallyfit.llm.batches import offsets_of, concat_ranges
from tallyfit.llm.vocabulary import BoundedCache, Segments, bytes_to_unicode

# Normalizers and pre-tokenizers of a lowercasing word tokenizer. With exactly these steps, no token
# spans two segments, and a run of lowercase Latin letters reaches the model unchanged.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LOWERCASE_LATIN_WORD = re.compile("[a-zß-öø-ÿ]+")


def id_type(tokenizer_json: str, extra_id: int = 0) -> np.dtype:
    """Return the narrowest little-endian dtype that fits all token ids and ``extra_id``."""
    max_id = max(extra_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def _lower_ascii_if_safe(text: bytes) -> bytes:
    """Lowercase A-Z early to reduce distinct words, unless combining marks could affect the ids."""
    return text if b"\xcc" in text or b"\xcd" in text else text.lower()


class Encoder:
    """Encodes full texts into token ids without adding special tokens.

    A lowercasing word tokenizer is called once per distinct word, which is about ten times faster
    than calling it per text and gives the same ids. Other tokenizers are called on full texts.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype) -> None:
        config = json.loads(tokenizer_json)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self._by_word = (
            isinstance(config["model"]["vocab"], dict)
            and normalizers == _WORD_NORMALIZERS
            and pre_tokenizers == _WORD_SPLITTERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize_word = self._tokenizer.model.tokenize
        self._dtype = dtype
        all_ids = np.arange(
            max(config["model"]["vocab"].values()) + 1 if self._by_word else 0
        )
        self._bytes_of_id = all_ids.astype(dtype).view(f"V{dtype.itemsize}").tolist()
        self._packed_ids = BoundedCache()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self._by_word:
            return [self._encode_whole(text) for text in texts]
        # Special tokens are matched before a text is lowercased or split.
        is_plain = [not any(token in text for token in self._special) for text in texts]
        segments = Segments(
            [
                _lower_ascii_if_safe(text) if plain else b""
                for text, plain in zip(texts, is_plain)
            ]
        )
        packed_ids = self._packed_ids.results(segments.distinct, self._encode_segment)
        sizes = np.fromiter(map(len, packed_ids), np.int64) // self._dtype.itemsize
        n_ids = sizes[segments.codes]
        indices = concat_ranges(offsets_of(sizes)[segments.codes], n_ids)
        ids = np.frombuffer(b"".join(packed_ids), self._dtype)[indices]
        ids_by_text = np.split(ids, offsets_of(n_ids)[segments.offsets[1:-1]])
        return [
            token_ids if plain else self._encode_whole(text)
            for text, plain, token_ids in zip(texts, is_plain, ids_by_text)
        ]

    def _encode_whole(self, text: bytes) -> np.ndarray:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, self._dtype)

    def _encode_segment(self, segment: bytes) -> bytes:
        word = segment.strip()
        if not _LOWERCASE_LATIN_WORD.fullmatch(word.decode(errors="replace")):
            return self._encode_whole(word).tobytes()
        tokens = self._tokenize_word(bytes_to_unicode(word))
        return b"".join([self._bytes_of_id[token.id] for token in tokens])
