"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once where the tokenizer allows it."""

import json
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daytally.llm.batches import binary_array, to_bytes_and_offsets
from daytally.llm.words import WordCache, Words, split_words

_WORD_CACHE_SIZE = 600_000

# Preprocessing steps of a word-level BPE tokenizer. They are case-insensitive and never cross whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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
# Lowercase Latin, Greek and Cyrillic letters. Preprocessing neither splits nor changes a run of these.
_PLAIN_LETTERS = "a-zß-öø-ÿα-ωа-я"
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]+")
# A byte-level vocabulary maps visible bytes to their Latin-1 characters and the rest to code points from U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {byte: 256 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


class Encoder:
    """Encodes whole texts, without added special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype(np.uint16 if self.id_count <= 2**16 else np.uint32)
        self._is_word_level = _is_word_level(json.loads(definition))
        self._words = WordCache(
            lambda words: map(self._encode_word, words), _WORD_CACHE_SIZE
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return each text's token ids followed by ``end_id``, packed as binary ``id_type`` values."""
        if self._is_word_level:
            words = split_words(texts)
            encoded = words.replaced(
                self._words.translate(_split_word_suffixes(words.distinct))
            )
        else:
            encoded = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.large_binary()
            )
        (data, offsets), item_size = (
            to_bytes_and_offsets(encoded),
            self.id_type.itemsize,
        )
        terminated_ids = np.insert(
            data.view(self.id_type), offsets[1:] // item_size, end_id
        )
        return binary_array(
            terminated_ids.view(np.uint8), offsets + item_size * np.arange(len(offsets))
        ).cast(pa.binary())

    def _encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array(self.id_type.char, encoding.ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if not _PLAIN_WORD.fullmatch(text):
            return self._encode_text(text)
        byte_level_text = (
            text
            if word.isascii()
            else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return array(
            self.id_type.char,
            [token.id for token in self._model.tokenize(byte_level_text)],
        ).tobytes()


@lru_cache(1)
def load_encoder(definition: str) -> Encoder:
    """Return a cached encoder, so that later tasks in this process reuse it and its word cache."""
    return Encoder(definition)


def _is_word_level(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S*\w\S*>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _split_word_suffixes(words: pa.Array) -> Words:
    """Split simple words into an ASCII-lowercased stem and trailing punctuation, leaving other words intact.

    This lets ``The``, ``the`` and ``the,`` share a cache entry.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    # Some rare letters end in a combining mark once normalized, which would merge with the trailing punctuation.
    ends_with_plain_letter = pc.match_substring_regex(stems, f"[A-Z{_PLAIN_LETTERS}]$")
    is_simple = pc.and_(pc.utf8_is_alpha(stems), ends_with_plain_letter)
    data, offsets = to_bytes_and_offsets(
        pc.if_else(is_simple, pc.ascii_lower(words), words)
    )
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += np.where(is_simple, pc.binary_length(stems), 0)
    return Words.of(
        binary_array(data, split_offsets), np.arange(0, len(split_offsets), 2)
    )
