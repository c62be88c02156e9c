"""Vectorized word splitting, shingling and hashing over UTF-8 bytes.

Words are identified by 64-bit hashes. Null texts are treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from sirenlake.llm.arrays import (
    lengths_to_offsets,
    pack,
    ranges,
    iter_row_slices,
    unpack,
)

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def bytes_isin(content: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``content`` that are in ``members``."""
    return np.frombuffer(
        content.translate(bytes(byte in members for byte in range(256))), bool
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``content``, grouped into texts by ``offsets``."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        starts = self.starts
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        hashes = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(hashes + lengths.view(np.uint64) * _GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        bounds = zip(
            starts[pending].tolist(), (starts[pending] + lengths[pending]).tolist()
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.content[start:end]) for start, end in bounds
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes

    def as_column(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return all words, or those at the ascending ``indices``, as a binary column."""
        starts = self.starts[indices]
        edges = np.column_stack([starts, starts + self.lengths[indices]]).ravel()
        with_gaps = pack(
            np.frombuffer(self.content, np.uint8), np.append(edges, len(self.content))
        )
        return with_gaps.take(np.arange(0, len(edges), 2))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and per-text offsets of all ``width``-word shingles.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        counts, hashes = self.counts, self.hashes()
        num_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        # Zero-pad each text so that no shingle crosses into the next one.
        starts = self.offsets[:-1] + width * np.arange(len(counts))
        padded = np.zeros(len(hashes) + width * (len(counts) + 1), np.uint64)
        padded[ranges(starts, counts)] = hashes
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= _GOLDEN_RATIO_64
            rolling_hashes += padded[step : step - width]
        return mix64(rolling_hashes[ranges(starts, num_shingles)]), lengths_to_offsets(
            num_shingles
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts concatenated in ``content`` and delimited by ``offsets``."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        values, offsets = unpack(column)
        return cls(values.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split each text on ``separators`` into non-empty words, lowercasing ASCII letters."""
        in_word = np.zeros(len(self.content) + 2, bool)
        np.logical_not(bytes_isin(self.content, separators), out=in_word[1:-1])
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        offsets = np.searchsorted(starts, self.offsets)
        return WordSpans(self.content.lower(), starts, ends - starts, offsets)


def text_slices(
    column: pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield size-bounded row slices of a text column, without splitting any text."""
    values, offsets = unpack(column)
    for rows in iter_row_slices(offsets, most_bytes):
        bounds = offsets[rows.start : rows.stop + 1]
        yield rows, Texts(values[bounds[0] : bounds[-1]].tobytes(), bounds - bounds[0])


def count_hashes_per_row(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct hashes in ascending order, their counts and the row offsets."""
    sorted_hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes[start:end].sort()
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets] = True
    run_starts = np.flatnonzero(is_first)
    return (
        sorted_hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
