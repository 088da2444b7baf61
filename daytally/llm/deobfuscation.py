"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy channel model.

Each observed byte has a few candidate decodings, each with a cost: a letter, a word boundary or a deletion. Viterbi
decoding minimizes the channel cost plus the cost under a character language model of the corpus. All costs are in nats.
"""

import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daytally.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from daytally.llm.shipping import ship_library
from daytally.llm.words import Words, split_words, sum_segments

# Maps each leetspeak digit or symbol to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
_AS_LETTER, _AS_BOUNDARY = 1.5, 4.0
_INSERTED_MARK = 1.5
_DOUBLED_LETTER = 8.0
_STRETCHED_LETTER = 0.2
# A space or punctuation mark between single letters is less likely to be a word boundary.
_SPACED_BOUNDARY_COST = 2.0
# Prune paths whose cost exceeds the best path's by more than this.
_BEAM_THRESHOLD = 16.0
# Longer spans without whitespace are decoded in chunks of this many characters.
_MAX_SPAN_LENGTH = 96

# The model's alphabet is the word boundary, a to z, and the UTF-8 lead and continuation bytes of any other letter.
_SYMBOLS, _ORDER = 29, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_BYTE_TO_SYMBOL = np.zeros(256, np.int64)
_BYTE_TO_SYMBOL[97:123], _BYTE_TO_SYMBOL[192:], _BYTE_TO_SYMBOL[128:192] = (
    np.arange(1, 27),
    27,
    28,
)

_NOTHING, _SPACE, _JOINER = 0, 32, "\x01"
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)\S([ .*_-])(?:\S\1)+\S(?!\w)")


def fit_character_model(docs_df: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model on the corpus's alphabetic words and return its cost matrix."""
    ship_library()

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
        for texts in (
            texts for batch in batches for texts in iter_slices(batch["text"])
        ):
            counts += count_ngrams(texts)
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts_df = docs_df.select(sanitize_text().alias("text")).mapInArrow(
        count_partition_ngrams, "gram bigint, n double"
    )
    totals = counts_df.groupBy("gram").sum("n").toArrow()
    return smoothed_costs(
        np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), _NUM_CONTEXTS * _SYMBOLS
        )
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the character n-grams in words that contain only letters."""
    words = _split_spans(texts)
    data, offsets = to_bytes_and_offsets(words.distinct)
    symbols = _BYTE_TO_SYMBOL[data]
    word_counts = np.bincount(words.index, minlength=len(words.distinct)) * (
        sum_segments(symbols == 0, offsets) == 1
    )
    ngrams = symbols.copy()
    prev_symbols = symbols
    in_word = True
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(prev_symbols, 1)
        in_word &= prev_symbols > 0
        ngrams += prev_symbols * in_word * _SYMBOLS**lag
    return np.bincount(
        ngrams,
        np.repeat(word_counts, np.diff(offsets)) * (ngrams > 0),
        _NUM_CONTEXTS * _SYMBOLS,
    )


def smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell interpolation across all n-gram orders and return one row of costs per context."""
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        num_successors = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + num_successors * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    # Floor the probabilities so that, even on a large corpus, keeping an unseen word costs no more than splitting it.
    return (
        -np.log(0.999 * probs + 0.001 / _SYMBOLS)
        .reshape(_NUM_CONTEXTS, _SYMBOLS)
        .astype(np.float32)
    )


def deobfuscate(texts: pa.Array, model_costs: np.ndarray) -> pa.Array:
    """Decode texts into their most likely lowercase words, each followed by one space. Drop spans without letters."""
    words = _split_spans(_join_spaced_letters(texts))
    data, offsets = to_bytes_and_offsets(words.distinct)
    observed = data + 256 * _repetition_levels(data)
    is_ambiguous = np.isfinite(_build_channel_model()[1][observed, 1]) | (
        (_BYTE_TO_SYMBOL[data] == 0) & (data != _SPACE)
    )
    # Most lattices have a single path and can skip the search.
    spans_to_decode = np.flatnonzero(
        (sum_segments(is_ambiguous, offsets) > 0) | (np.diff(offsets) == 1)
    )
    decoded = data.copy()
    for positions, outputs in _viterbi_decode(
        observed,
        offsets[spans_to_decode],
        np.diff(offsets)[spans_to_decode],
        model_costs,
    ):
        decoded[positions] = outputs
    restored = binary_array(
        decoded[decoded != _NOTHING], lengths_to_offsets(decoded != _NOTHING)[offsets]
    )
    return words.replaced(restored).cast(pa.string())


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Join three or more spaced-out characters into one span, marking each gap as an optional word boundary."""
    is_spaced = pc.match_substring_regex(texts, r"(^|\s)\S[ .*_-]\S[ .*_-]\S")
    spaced = texts.filter(is_spaced).to_pylist()
    joined = [
        _SPACED_LETTERS_PATTERN.sub(lambda match: _JOINER.join(match[0][::2]), text)
        for text in spaced
    ]
    return pc.replace_with_mask(texts, is_spaced, pa.array(joined, texts.type))


def _split_spans(texts: pa.Array) -> Words:
    """Split texts on whitespace, then lowercase each span, strip its surrounding punctuation and append a space."""
    words = split_words(texts)
    if (pc.max(pc.binary_length(words.distinct)).as_py() or 0) > _MAX_SPAN_LENGTH:
        words = split_words(
            pc.replace_substring_regex(texts, rf"\S{{{_MAX_SPAN_LENGTH}}}", r"\0 ")
        )
    spans = pc.ascii_ltrim(
        pc.ascii_rtrim(pc.utf8_lower(words.distinct), ".,;:!?\"')"), "\"'"
    )
    is_non_alpha = pc.invert(pc.utf8_is_alpha(spans))
    non_alpha = pc.replace_substring_regex(
        spans.filter(is_non_alpha), r"^\PL+$|[[:punct:]]{3,}$", ""
    )
    spans = pc.replace_with_mask(
        spans,
        is_non_alpha,
        pc.replace_substring_regex(non_alpha, r"[^\x00-\x7F\pL\pM]", "-"),
    )
    encoded = pc.binary_join_element_wise(
        spans.cast(pa.string()), "", " "
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.index], words.offsets
    )


def _repetition_levels(data: np.ndarray) -> np.ndarray:
    """Classify each byte as 0 (not a repeat), 1 (isolated double) or 2 (longer run or three consecutive doubles)."""
    is_repeat = (data == np.roll(data, 1)) & (data < 128) & (data != _SPACE)
    is_middle_double = np.roll(is_repeat, 2) & is_repeat & np.roll(is_repeat, -2)
    in_double_run = (
        is_middle_double | np.roll(is_middle_double, 2) | np.roll(is_middle_double, -2)
    )
    return is_repeat * (
        1 + (np.roll(is_repeat, 1) | np.roll(is_repeat, -1) | in_double_run)
    )


@cache
def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Build the candidate decodings and costs for each byte and repetition level. Unused slots have infinite cost."""
    candidates = np.zeros((3 * 256, 7), np.uint8)
    costs = np.full((3 * 256, 7), np.inf)
    for observed in range(3 * 256):
        repetition, byte = divmod(observed, 256)
        if byte >= 128 or chr(byte) in string.ascii_lowercase + " ":
            options = {byte: 0.0}
        elif chr(byte) == _JOINER:
            options = {_NOTHING: 0.0, _SPACE: _SPACED_BOUNDARY_COST}
        elif chr(byte) in LEET:
            options = dict.fromkeys(LEET[chr(byte)].encode(), _AS_LETTER) | {
                _SPACE: _AS_BOUNDARY
            }
            options |= (
                {} if chr(byte).isdigit() else {_NOTHING: _AS_BOUNDARY + _INSERTED_MARK}
            )
        else:
            options = {_SPACE: 0.0, _NOTHING: _INSERTED_MARK}
        if repetition:
            options[_NOTHING] = (
                _DOUBLED_LETTER if repetition == 1 else _STRETCHED_LETTER
            )
        candidates[observed, : len(options)], costs[observed, : len(options)] = list(
            options
        ), list(options.values())
    return candidates, costs


def _viterbi_decode(
    observed: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    model_costs: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run vectorized Viterbi decoding over a batch of spans, yielding positions and their decoded bytes."""
    candidates, channel_costs = _build_channel_model()
    span = np.arange(len(starts))
    context = np.zeros(len(starts), np.int64)
    cost = np.zeros(len(starts))
    steps = []
    cursor = np.zeros(len(starts), np.int64)
    for pos in range(lengths.max(initial=0)):
        active_paths = np.flatnonzero(lengths[span] > pos)
        observation = observed[starts[span[active_paths]] + pos]
        row, option = np.nonzero(np.isfinite(channel_costs[observation]))
        backpointer = active_paths[row]
        output = candidates[observation[row], option]
        span = span[backpointer]
        context = context[backpointer]
        symbol = _BYTE_TO_SYMBOL[output]
        output[(symbol == 0) & (context == 0)] = _NOTHING
        is_emitted = output != _NOTHING
        cost = (
            cost[backpointer]
            + channel_costs[observation[row], option]
            + model_costs[context, symbol] * is_emitted
        )
        context = np.where(
            is_emitted,
            (context * _SYMBOLS + symbol) % _NUM_CONTEXTS * (symbol > 0),
            context,
        )
        beam = _prune_paths(span, context, cost)
        span = span[beam]
        context = context[beam]
        cost = cost[beam]
        # The trailing space reduces a span to one state, so its last cursor value points to the end of its best path.
        cursor[span] = np.arange(len(span))
        steps.append((backpointer[beam].astype(np.int32), output[beam]))
    for pos, (backpointer, output) in reversed(list(enumerate(steps))):
        active_spans = np.flatnonzero(lengths > pos)
        yield starts[active_spans] + pos, output[cursor[active_spans]]
        cursor[active_spans] = backpointer[cursor[active_spans]]


def _prune_paths(span: np.ndarray, context: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost path within the beam per span and context. Paths must be sorted by span."""
    beam = np.flatnonzero(cost <= _min_per_run(span, cost) + _BEAM_THRESHOLD)
    state = span[beam] * _NUM_CONTEXTS + context[beam]
    order = np.argsort(state, kind="stable")
    beam, state = beam[order], state[order]
    is_min_cost = cost[beam] == _min_per_run(state, cost[beam])
    return beam[is_min_cost][np.diff(state[is_min_cost], prepend=-1) != 0]


def _min_per_run(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_run_start = np.diff(keys, prepend=-1) != 0
    return np.minimum.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
