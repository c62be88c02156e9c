"""Stream VByte: variable-length integer encoding with separate control bytes (Lemire et al., 2018).

Each value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for four
values in two bits each, starting at the least significant bits. Each row is zero-padded to a full
control byte, so rows can be encoded independently, concatenated and decoded starting at any row.
"""

from typing import NamedTuple

import numpy as np

from sirenlake.llm.arrays import lengths_to_offsets, ranges, reduce_rows

# Indexed by control byte: the four lengths, their sum, and which of the 16 value bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1).astype(np.uint8)
_IS_BYTE_STORED = np.arange(4) < _LENGTHS[:, :, None]
# Indexed by control byte: each value's offset within the group's data, and its bit mask.
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
# Multiplying by this packs the low two bits of each of four bytes into the product's top byte.
_GATHER_BITS = np.uint32(1 << 24 | 1 << 18 | 1 << 12 | 1 << 6)


class EncodedRows(NamedTuple):
    control: np.ndarray
    control_offsets: np.ndarray
    data: np.ndarray
    data_offsets: np.ndarray


def control_offsets(counts: np.ndarray) -> np.ndarray:
    """Return row offsets into the control bytes, given the number of values in each row."""
    return lengths_to_offsets((counts + 3) // 4)


def encode(values: np.ndarray, offsets: np.ndarray) -> EncodedRows:
    """Encode ragged rows. A narrower dtype produces the same bytes and is cheaper to encode."""
    counts = np.diff(offsets)
    width = min(values.itemsize, 4)
    values = values.astype(f"<u{width}", copy=False)
    padded = np.insert(values, np.repeat(offsets[1:], -counts % 4), 0)
    length_codes = np.zeros(len(padded), np.uint8)
    for length in range(1, width):
        length_codes += (padded >= 1 << 8 * length).view(np.uint8)
    control = (length_codes.view("<u4") * _GATHER_BITS >> 24).astype(np.uint8)
    data = padded.view(np.uint8).compress(
        _IS_BYTE_STORED[:, :, :width].take(control, axis=0).ravel()
    )
    group_offsets = control_offsets(counts)
    row_sizes = reduce_rows(np.add, _GROUP_BYTES.take(control), group_offsets)
    return EncodedRows(control, group_offsets, data, lengths_to_offsets(row_sizes))


def decode(control: np.ndarray, data: bytes, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive rows with ``counts`` values each, using only table lookups."""
    group_starts = lengths_to_offsets(_GROUP_BYTES.take(control))
    group_offsets = control_offsets(counts)
    if group_starts[-1] != len(data) or group_offsets[-1] != len(control):
        raise ValueError("control bytes, data bytes and counts do not fit together")
    starts = _STARTS.take(control, axis=0) + group_starts[:-1, None]
    uint32_view = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
    padded = (uint32_view.take(starts) & _MASKS.take(control, axis=0)).ravel()
    return np.delete(padded, ranges(4 * group_offsets[:-1] + counts, -counts % 4))
