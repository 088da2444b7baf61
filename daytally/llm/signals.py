"""Text statistics used as inputs to the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daytally.llm.batches import (
    to_bytes_and_offsets,
    map_texts,
    struct_array,
    with_struct_fields,
)
from daytally.llm.words import (
    WHITESPACE,
    Words,
    build_byte_mask,
    split_words,
    sum_segments,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_punctuation",
    "n_digits",
)

_SYMBOLS = build_byte_mask(b"#*$%&|<>")
_PUNCTUATION = build_byte_mask(string.punctuation.encode())
_DIGITS = build_byte_mask(string.digits.encode())


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns. All are exact counts over the full ``text``, and 0 for a null or empty text.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: code points in those words.
    - ``n_symbols``, ``n_punctuation``, ``n_digits``: characters in ``#*$%&|<>``, ASCII punctuation and ASCII digits.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    - ``n_upper_words``: words whose letters are all uppercase.
    """
    return with_struct_fields(
        docs, map_texts(_count_signals, ", ".join(f"{name} bigint" for name in SIGNALS))
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, offsets = to_bytes_and_offsets(words.distinct)
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.distinct)),
        n_symbols=words.total(sum_segments(_SYMBOLS[data], offsets)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        n_upper_words=words.total(pc.utf8_is_upper(words.distinct)),
        n_punctuation=words.total(sum_segments(_PUNCTUATION[data], offsets)),
        n_digits=words.total(sum_segments(_DIGITS[data], offsets)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.of(line_lists.flatten(), line_lists.offsets.to_numpy())
    is_nonblank = (
        pc.binary_length(pc.ascii_trim(lines.distinct, WHITESPACE.decode())).to_numpy()
        > 0
    )
    keys = np.sort(
        (lines.owners * len(lines.distinct) + lines.index)[is_nonblank[lines.index]]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(lines.distinct), minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = words.index
    text_ids = words.owners
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    # Dictionary-encode the bigrams first so that trigram keys fit in 64 bits without hashing.
    bigrams = _dictionary_encode(
        (text_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigrams = _dictionary_encode(bigrams * vocab_size + word_ids[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return sum_segments(is_covered, words.offsets)


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
