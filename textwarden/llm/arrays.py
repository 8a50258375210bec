"""Vectorised text operations on flattened Arrow batches, avoiding per-word Python loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash for each span of ``hashes``, at a cost independent of span length."""
    powers = np.full(len(hashes), _GOLDEN, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(_GOLDEN, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copy byte ranges into a binary array. The ranges may overlap and be in any order."""
    # Interleave starts and ends as offsets, so every second value is a requested substring. The
    # values in between may have negative lengths, but are never read.
    offsets = np.empty(2 * len(starts) + 2, np.int64)
    offsets[0], offsets[1:-1:2], offsets[2:-1:2], offsets[-1] = (
        0,
        starts,
        ends,
        len(data),
    )
    return RaggedArray(data, offsets).binary().take(np.arange(1, 2 * len(starts), 2))


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> RaggedArray:
        """Read a string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def translated(self, table: bytes) -> RaggedArray:
        """Map every byte through ``table``, as in ``bytes.translate``."""
        return RaggedArray(
            np.frombuffer(self.values.tobytes().translate(table), np.uint8), self.bounds
        )

    def as_sets(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in range(len(sorted_rows)):
            sorted_rows[row].sort()
        run_starts = find_run_offsets(sorted_rows.values, sorted_rows.owners)[:-1]
        return RaggedArray(
            sorted_rows.values[run_starts], np.searchsorted(run_starts, self.bounds)
        )

    def binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array holding the bytes of each row."""
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of words in a batch of texts, split on ASCII whitespace.

    ``starts`` and ``ends`` are offsets into ``data``; ``bounds`` delimits the words of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordSpans:
        """Split texts, given as rows of bytes, into words."""
        data = texts.values
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.bounds] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(data, starts, ends, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, size: int) -> RaggedArray:
        """Return, per text, the starting word index of each sliding window of ``size`` words."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return RaggedArray(
            concat_ranges(self.bounds[:-1], window_counts),
            sizes_to_offsets(window_counts),
        )

    def spaced(self) -> RaggedArray:
        """Return one row per word, containing its bytes and a trailing space."""
        padded = np.append(self.data, np.uint8(SPACE))
        words = RaggedArray.of(extract_substrings(padded, self.starts, self.ends + 1))
        data = words.values.copy()
        data[words.bounds[1:] - 1] = SPACE
        return RaggedArray(data, words.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each entire word, reading it in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes += sizes.view(np.uint64) * _GOLDEN

        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        block_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = blocks[self.starts[word_indices] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(sizes[word_indices] - block_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_indices,
            mix(tail_blocks + block_offsets.view(np.uint64) * _GOLDEN),
        )
        return mix(hashes)
