"""Word shingle sets, MinHash signatures, and exact intersection sizes for a bounded number of sets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from daytally.llm.batches import binary_array, lengths_to_offsets, struct_array
from daytally.llm.words import split_words

NUM_MINHASHES = 64
SIGNATURE_SCHEMA = (
    "size bigint, fingerprint binary, tokens array<bigint>, sketch binary, bits int"
)

_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(NUM_MINHASHES)], np.uint64
)
# Maximum number of membership matrix cells held in memory at once.
_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = split_words(texts)
    vocab = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.index)) + words.owners * width] = word_hashes[
        words.index
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = _mix_hash_bits(hashes + padded[offset : offset + starts[-1]])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def signatures(texts: pa.Array, width: int) -> pa.Array:
    """Compute each text's MinHash signature as a struct matching ``SIGNATURE_SCHEMA``.

    Two sets match at each position of ``tokens`` with probability equal to their Jaccard similarity. ``sketch`` holds
    one byte per MinHash and ``bits`` one bit from each of the first 32. ``fingerprint`` identifies the exact set.
    """
    sets = shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.zeros((len(sets), NUM_MINHASHES), np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        minhashes[sizes > 0, i] = np.minimum.reduceat(shingles * multiplier, starts)
    minhashes = _mix_hash_bits(minhashes)
    offsets = NUM_MINHASHES * np.arange(len(sets) + 1, dtype=np.int32)
    low_bytes = minhashes.astype(np.uint8)
    return struct_array(
        size=sizes,
        fingerprint=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
        tokens=pa.ListArray.from_arrays(offsets, minhashes.view(np.int64).ravel()),
        sketch=binary_array(low_bytes.ravel(), offsets).cast(pa.binary()),
        bits=np.packbits(low_bytes[:, :32] & 1).view(np.int32),
    )


def pairwise_intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size matrix for the sets concatenated in ``values``. The diagonal is not meaningful."""
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])[
        : len(values) + 1
    ]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int32)
    if len(columns):
        block_size = min(max(_MATRIX_CELLS // len(sizes), 1), columns[-1] + 1)
        for start, stop in pairwise(
            np.searchsorted(
                columns, np.arange(0, columns[-1] + block_size + 1, block_size)
            )
        ):
            membership = np.zeros((len(sizes), block_size), np.float32)
            membership[set_ids[start:stop], columns[start:stop] % block_size] = 1
            intersection_sizes += (membership @ membership.T).astype(np.int32)
    return intersection_sizes


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIERS[0]
    return values ^ (values >> np.uint64(29))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
