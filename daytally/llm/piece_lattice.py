"""SentencePiece lattice search over a chunk of normalized text, in the max-plus semiring.

A state is the last piece consumed, and a transition is weighted by the next piece's score. This is the standard
unigram search. For a BPE model, a transition is only allowed if BPE encodes the concatenation of the two pieces as
those same pieces. This leaves exactly one path, which is the BPE encoding (Berglund and van der Merwe, 2023).
"""

import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from daytally.llm.batches import to_bytes_and_offsets, lengths_to_offsets
from daytally.llm.words import WordCache, Words, split_at_boundaries

# SentencePiece's whitespace marker, used in pieces and in normalized text.
SPACE = "▁"
# Protobuf fields appended to a model to disable its character map, dummy prefix and extra whitespace removal.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10
_WORD_CACHE_SIZE = 300_000
_WORDS_PER_CALL = 1_500

Span = tuple[int, int]


class Chunk(NamedTuple):
    """A chunk covering the pieces that start in ``text[start:stop]``, plus one maximum piece length of context."""

    text: str
    start: int
    stop: int


class PieceModel:
    """A BPE or unigram model with byte fallback."""

    def __init__(self, serialized: bytes):
        self.processor = processor = SentencePieceProcessor(
            model_proto=serialized, num_threads=1
        )
        self._bare = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZER, num_threads=1
        )
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError("The model needs byte fallback.")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self._scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, self._scores))
        self._is_parted = _find_splittable_byte_pairs(self._scores)
        self._surfaces = _surfaces(processor, self._scores)
        self._is_bpe = not _supports_nbest(processor)
        self._words = WordCache(self._solve_words, _WORD_CACHE_SIZE)
        self._weight = lru_cache(2**16)(self._step_weight)
        # A long run of one character has no safe split points, but its transitions and chunks repeat, so cache them.
        self._weights = lru_cache(2**10)(self._step_weights)
        self._matrix, self._path = lru_cache(64)(self._search_matrix), lru_cache(64)(
            self._search_path
        )

    def cut(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Normalize a text and split it into fixed-size chunks, ignoring word boundaries."""
        text, chunks = self.processor.normalize(text), []
        for start in range(0, len(text) or 1, chunk_chars):
            offset = max(start - self._longest, 0)
            stop = min(start + chunk_chars, len(text))
            chunks.append(
                Chunk(
                    text[offset : stop + self._longest], start - offset, stop - offset
                )
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> list[list[float]]:
        """Return the best score from each entry state of the chunk to each exit state, up to a constant."""
        return self._matrix(chunk)

    def backtrace(
        self, chunks: list[Chunk], entries: list[int], exits: list[int]
    ) -> list[np.ndarray]:
        """Return the token ids on each chunk's best path from its entry (matrix row) to its exit (matrix column)."""
        inner_ids = self.solve(
            [chunk.text[slice(*self._settled_stretch(chunk))] for chunk in chunks]
        )
        return [
            np.concatenate([head, inner.values.to_numpy(), tail])
            for (head, tail), inner in zip(
                map(self._path, chunks, entries, exits), inner_ids
            )
        ]

    def solve(self, segments: list[str]) -> pa.ListArray:
        """Encode normalized segments whose boundaries no piece crosses. Each distinct word is encoded once."""
        texts = pa.array(
            [segment.replace(SPACE, " ") for segment in segments], pa.large_string()
        )
        words = split_at_boundaries(
            texts,
            lambda before, after: self._is_parted.take(
                before.astype(np.uint16) << 8 | after
            ),
        )
        data, offsets = to_bytes_and_offsets(self._words.translate(words))
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids by table lookup, falling back to SentencePiece for special ids and invalid UTF-8."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        surfaces = Words(self._surfaces, id_lists.flatten(), offsets).replaced(
            self._surfaces
        )
        return [
            self._text(surface, ids)
            for surface, ids in zip(surfaces.to_pylist(), id_lists)
        ]

    def _text(self, surface: bytes, ids: pa.ListScalar) -> str:
        # The number of leading spaces to strip depends on the model, so let SentencePiece decode the first piece.
        first_id = ids[0].as_py() if surface else None
        if (
            first_id is not None
            and (prefix := self._surfaces[first_id].as_py()).strip()
        ):
            with suppress(UnicodeDecodeError):
                return (
                    self.processor.decode([first_id])
                    + surface.decode()[len(prefix.decode()) :]
                )
        return (
            self.processor.decode(ids.values.drop_null().to_numpy().tolist())
            if surface
            else ""
        )

    def _solve_words(self, words: list[bytes]) -> Iterator[bytes]:
        # Batch to limit the number of live lists; otherwise the garbage collector would repeatedly scan all caches.
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            yield from [array("i", ids).tobytes() for ids in self._bare.encode(batch)]

    def _ids(self, piece: str) -> list[int]:
        return (
            [self.processor.piece_to_id(piece)]
            if piece in self._scores
            else self._bare.encode(piece)
        )

    def _step_weights(
        self, prev_pieces: tuple[str, ...], pieces: tuple[str, ...]
    ) -> np.ndarray:
        return np.array(
            [
                [self._weight(prev_piece, piece) for piece in pieces]
                for prev_piece in prev_pieces
            ]
        )

    def _step_weight(self, prev_piece: str, piece: str) -> float:
        if self._is_bpe and self._bare.encode(prev_piece + piece) != self._ids(
            prev_piece
        ) + self._ids(piece):
            return -math.inf
        return self._scores.get(piece, self._unknown_score)

    def _ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of the pieces at ``start``. A single character always matches, via byte fallback."""
        candidate_ends = range(start + 2, min(start + self._longest, len(text)) + 1)
        return [
            start + 1,
            *(end for end in candidate_ends if text[start:end] in self._scores),
        ]

    def _states(self, text: str, boundary: int) -> list[Span]:
        """Return the piece spans covering the character before ``boundary``, or an empty span at the document start."""
        starts = range(max(boundary - self._longest, 0), boundary)
        return [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end >= boundary
        ] or [(0, 0)]

    def _settled_stretch(self, chunk: Chunk) -> Span:
        """Return the span shared by all paths: from the first to the last split point that no piece crosses."""

        def is_split_point(pos: int) -> bool:
            starts = reversed(range(max(pos - self._longest, 0), pos))
            return all(self._ends(chunk.text, start)[-1] <= pos for start in starts)

        positions = range(chunk.start, chunk.stop)
        first = next(filter(is_split_point, positions), None)
        return (
            (-1, -1)
            if first is None
            else (first, next(filter(is_split_point, reversed(positions))))
        )

    def _walk(
        self, chunk: Chunk, entries: list[Span], shared_span: Span
    ) -> Iterator[tuple[Span, np.ndarray, Span]]:
        """Run a Viterbi search from several entry states at once.

        Yields each reachable state, its best score from each entry, and its backpointer for the first entry.
        """
        text, frontier = chunk.text, defaultdict(dict)
        for entry, scores in zip(entries, np.where(np.eye(len(entries)), 0, -math.inf)):
            frontier[entry[1]][entry] = scores
            yield entry, scores, entry
        while frontier and (pos := min(frontier)) < chunk.stop:
            prev_states, scores = zip(*frontier.pop(pos).items())
            if pos == shared_span[0] < shared_span[1]:
                ends, weights = [shared_span[1]], np.zeros((len(prev_states), 1))
            else:
                ends = self._ends(text, pos)
                prev_pieces = tuple(
                    "" if state == shared_span else text[slice(*state)]
                    for state in prev_states
                )
                weights = self._weights(
                    prev_pieces, tuple(text[pos:end] for end in ends)
                )
            totals = np.array(scores)[:, None] + weights[:, :, None]
            best_scores = totals.max(axis=0)
            backpointers = totals[:, :, 0].argmax(axis=0)
            for i in np.flatnonzero(best_scores.max(axis=1) > -math.inf):
                frontier[ends[i]][pos, ends[i]] = best_scores[i]
                yield (pos, ends[i]), best_scores[i], prev_states[backpointers[i]]

    def _search_matrix(self, chunk: Chunk) -> list[list[float]]:
        entries = self._states(chunk.text, chunk.start)
        columns = dict.fromkeys(
            self._states(chunk.text, chunk.stop), np.full(len(entries), -math.inf)
        )
        reachable = self._walk(chunk, entries, self._settled_stretch(chunk))
        columns |= {state: scores for state, scores, _ in reachable if state in columns}
        return np.column_stack(list(columns.values())).tolist()

    def _search_path(
        self, chunk: Chunk, row: int, column: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best path's token ids before and after the span shared by all paths."""
        entry = self._states(chunk.text, chunk.start)[row]
        state = self._states(chunk.text, chunk.stop)[column]
        shared_span = self._settled_stretch(chunk)
        head = []
        tail = []
        backpointers = {
            current: previous
            for current, _, previous in self._walk(chunk, [entry], shared_span)
        }
        while state != entry:
            if state != shared_span:
                (head if state[0] < shared_span[0] else tail).extend(
                    reversed(self._ids(chunk.text[slice(*state)]))
                )
            state = backpointers[state]
        return np.array(head[::-1], np.int32), np.array(tail[::-1], np.int32)


@lru_cache(1)
def load_model(serialized: bytes) -> PieceModel:
    """Load and memoize the model so that later tasks in this process reuse it and its caches."""
    return PieceModel(serialized)


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent chunks using the max-plus product, which is associative."""
    return (left[:, :, None] + right).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state before each chunk and after the last, using a tree reduction and backtracking."""
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = boundary_states(
        [max_plus(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


def _find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask over packed byte pairs: true if the second byte starts a character and no piece has the pair."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, 0x80:0xC0] = False
    for pair in {
        pair
        for piece in pieces
        for pair in pairwise(piece.replace(SPACE, " ").encode())
    }:
        is_splittable[pair] = False
    return is_splittable.ravel()


def _surfaces(processor: SentencePieceProcessor, pieces: Iterable[str]) -> pa.Array:
    """Build the lookup table from token id to bytes. Special ids map to a byte that never occurs in valid UTF-8."""
    piece_bytes = {piece: piece.replace(SPACE, " ").encode() for piece in pieces}
    piece_bytes |= {f"<0x{byte:02X}>": bytes([byte]) for byte in range(256)}
    vocab = processor.id_to_piece(list(range(len(processor))))
    return pa.array(
        [piece_bytes.get(piece, b"\xff") for piece in vocab], pa.large_binary()
    )


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False
