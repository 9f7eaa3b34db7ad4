"""NumPy views of Arrow batches, for vectorized rather than row-by-row text processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Above this average row length, one call per row is cheaper than one index per byte.
_LONG_ROW = 64


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> RaggedArray:
        """View the bytes of a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        return np.bincount(self.rows(), weights, len(self))

    def split_bytes(self) -> RaggedArray:
        """Split each row into byte planes: the first byte of every value, then the second, and so on.

        Sorted or small numbers then form long runs, which compress well in a shuffle.
        """
        if len(self.values) > _LONG_ROW * len(self):
            return self._transposed_rows(-1, self.values.itemsize)
        planes = np.empty(self.values.nbytes, np.uint8)
        for byte_index, positions in enumerate(self._byte_positions()):
            planes[positions] = self.values.view(np.uint8)[
                byte_index :: self.values.itemsize
            ]
        return RaggedArray(planes.view(self.values.dtype), self.offsets)

    def join_bytes(self) -> RaggedArray:
        """Reassemble values from byte planes. This is the inverse of `split_bytes`."""
        if len(self.values) > _LONG_ROW * len(self):
            return self._transposed_rows(self.values.itemsize, -1)
        interleaved = np.column_stack(
            [
                self.values.view(np.uint8)[positions]
                for positions in self._byte_positions()
            ]
        )
        return RaggedArray(interleaved.view(self.values.dtype).ravel(), self.offsets)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions whose window of ``width`` values stays within one row."""
        return self.leading(np.maximum(self.lengths - width + 1, 0))

    def leading(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the first ``prefix_lengths[row]`` values in each row."""
        run_lengths = np.column_stack(
            [prefix_lengths, self.lengths - prefix_lengths]
        ).ravel()
        return np.repeat(np.tile([True, False], len(self)), run_lengths)

    def _transposed_rows(self, *shape: int) -> RaggedArray:
        rows = [
            self[row].view(np.uint8).reshape(shape).T.ravel()
            for row in range(len(self))
        ]
        return RaggedArray(np.concatenate(rows).view(self.values.dtype), self.offsets)

    def _byte_positions(self) -> Iterator[np.ndarray]:
        base_positions = concat_ranges(
            self.offsets[:-1] * self.values.itemsize, self.lengths
        )
        strides = np.repeat(self.lengths, self.lengths)
        return (
            base_positions + byte_index * strides
            for byte_index in range(self.values.itemsize)
        )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts: a vocabulary, and each text's indices into it."""

    vocabulary: pa.Array
    codes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: RaggedArray, word_mask: np.ndarray | None = None
    ) -> EncodedWords:
        """Encode each run of bytes in ``word_mask`` as a word. The default mask excludes only ASCII whitespace."""
        if word_mask is None:
            word_mask = ~IS_SPACE[texts.values]
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        encoded = (
            RaggedArray(texts.values[word_mask], lengths_to_offsets(ends - starts))
            .to_binary()
            .dictionary_encode()
        )
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
        )
        return cls(encoded.dictionary, codes, starts, ends)

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_strings(self.vocabulary)[self.codes.values], self.codes.offsets
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def look_up(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning zero for missing keys."""
    if not len(sorted_keys):
        return np.zeros(keys.shape, values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], 0)


def slice_by_bytes(
    column: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Split a text column into row slices of up to ``max_bytes``. An oversized row gets its own slice, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_hashes(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit keys with the SplitMix64 finaliser."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_hashes(first * ODD_MULTIPLIER + second)


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte n-gram starting at each position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(width + 7, np.uint8)])
    current_width = min(width, 8)
    uint64_windows = np.ndarray(len(padded) - 8, "<u8", padded, strides=(1,))
    hashes = mix_hashes(
        (uint64_windows << np.uint64(64 - 8 * current_width)) + ODD_MULTIPLIER
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = chain(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes[: len(data)]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` values starting at each position. Windows are truncated at the end."""
    minima = np.concatenate(
        [values, np.full(width - 1, np.iinfo(values.dtype).max, values.dtype)]
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima
