"""Stream VByte (Lemire, Kurz and Rupp, 2018): integers encoded in one to four bytes, with lengths stored separately.

Each control byte stores ``length - 1`` for four integers in two bits each, least significant bits first. Data bytes
store the integers, little-endian. Each sequence starts on a new control byte, so it can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from daytally.llm.batches import lengths_to_offsets

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS_BY_CONTROL = (
    (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3
) + np.uint8(1)
_MASK_BY_LENGTH = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
_USED_BY_LENGTH = (np.arange(4) < np.arange(5)[:, None]).view(np.uint32).ravel()


class EncodedSequences(NamedTuple):
    """The control and data streams, with each sequence's offsets into them."""

    control: np.ndarray
    control_offsets: np.ndarray
    data: np.ndarray
    data_offsets: np.ndarray


def encode(values: np.ndarray, counts: np.ndarray) -> EncodedSequences:
    """Encode concatenated sequences of unsigned 32-bit integers, where ``counts`` gives each sequence's length."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = (
        (values > 0xFF).view(np.uint8)
        + (values > 0xFFFF).view(np.uint8)
        + (values > 0xFFFFFF).view(np.uint8)
    )
    is_used = _used_slot_mask(counts)
    slots = np.zeros(len(is_used), np.uint8)
    slots[is_used] = length_codes
    control = slots[0::4] | slots[1::4] << 2 | slots[2::4] << 4 | slots[3::4] << 6
    data = values.view(np.uint8).compress(
        _USED_BY_LENGTH.take(length_codes + 1).view(bool)
    )
    return EncodedSequences(
        control,
        lengths_to_offsets((counts + 3) // 4),
        data,
        lengths_to_offsets(length_codes + 1)[lengths_to_offsets(counts)],
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode the integers, using lookup tables for each control byte's four lengths and each length's bit mask."""
    lengths = (
        _LENGTHS_BY_CONTROL.view(np.uint32)
        .take(control)
        .view(np.uint8)[_used_slot_mask(counts)]
    )
    offsets = lengths_to_offsets(lengths)
    if offsets[-1] != len(data):
        raise ValueError("The control bytes don't match the data bytes.")
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u4", padded, strides=1)
    return sliding_view.take(offsets[:-1]) & _MASK_BY_LENGTH.take(lengths)


def _used_slot_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the two-bit control slots in use, excluding the padding in each sequence's last byte."""
    return np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, -counts % 4]).ravel(),
    )
