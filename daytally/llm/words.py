"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.batches import binary_array, to_bytes_and_offsets, lengths_to_offsets

# Word delimiters. A word is a run of any other bytes.
WHITESPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Word ``k`` is ``distinct[index[k]]``. Text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        return sum_segments(np.asarray(word_values)[self.index], self.offsets)

    def replaced(self, replacements: pa.Array) -> pa.Array:
        """Concatenate ``replacements``, one byte string per distinct word, in each text's word order."""
        data, offsets = to_bytes_and_offsets(replacements.take(self.index))
        return binary_array(data, offsets[self.offsets])


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    parts = word_lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    return Words.of(
        parts.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def split_at_boundaries(
    texts: pa.Array, boundary_predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Words:
    """Split texts between adjacent bytes that satisfy ``boundary_predicate``. No bytes are dropped."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_predicate(data[:-1], data[1:])
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        binary_array(data, split_offsets), np.searchsorted(split_offsets, offsets)
    )


class WordCache:
    """An LRU cache of an expensive function's binary results for up to ``capacity`` words.

    Entries are stored in two Arrow arrays, which use a quarter of the memory of a dict.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable[bytes]], capacity: int
    ):
        self._compute, self._capacity = compute, capacity
        self._known = pa.record_batch(
            dict.fromkeys(("word", "result"), pa.array([], pa.binary()))
        )

    def translate(self, words: Words, longest: int = 64) -> pa.Array:
        """Return the concatenated per-word results for each text. Words over ``longest`` bytes are not cached."""
        distinct = words.distinct.cast(pa.binary())
        match_indices = pc.index_in(self._known["word"], value_set=distinct)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        computed = pa.array(
            self._compute(
                distinct.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        results = pa.concat_arrays(
            [self._known["result"].filter(match_indices.is_valid()), computed]
        )
        results = results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        is_cacheable = pc.less_equal(pc.binary_length(distinct), longest)
        recent_entries = pa.record_batch({"word": distinct, "result": results}).filter(
            is_cacheable
        )
        self._known = self._known.filter(match_indices.is_null())
        self._known = pa.concat_batches([recent_entries, self._known])[: self._capacity]
        return words.replaced(results.cast(pa.large_binary()))
