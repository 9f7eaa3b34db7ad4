"""Sliding windows that define the minimum passage length, and the anchors (minimizers) shared by duplicate passages."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quartercast.llm.arrays import (
    IS_SPACE,
    ODD_MULTIPLIER,
    gram_hashes,
    mix_hashes,
    lengths_to_offsets,
    sliding_minimum,
)

_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))


@dataclass(frozen=True)
class Window:
    """A sliding window that ends on reaching ``n_bytes`` bytes or, if set, ``n_words`` words, whichever comes first.

    Words are split on ASCII whitespace, and a partial word at either boundary counts as a word. A window's length
    therefore depends only on its own bytes.
    """

    n_bytes: int
    n_words: int | None = None

    def __post_init__(self) -> None:
        if self.n_bytes < 1 or (self.n_words is not None and self.n_words < 1):
            raise ValueError("A passage needs at least one byte and one word.")

    @property
    def fewest_bytes(self) -> int:
        return min(self.n_bytes, 2 * self.n_words - 1) if self.n_words else self.n_bytes

    def first_anchor(self) -> Window:
        """Return a quarter-length anchor, which rarely matches by chance but is shared by many adjacent windows."""
        return Window(
            math.ceil(self.n_bytes / 4), self.n_words and math.ceil(self.n_words / 4)
        )

    def anchor_after(self, anchor: Window) -> Window:
        """Return the next, longer anchor. It reaches the full window size within a few iterations."""
        n_words = self.n_words and self.n_words - (self.n_words - anchor.n_words) // 8
        return Window(self.n_bytes - (self.n_bytes - anchor.n_bytes) // 8, n_words)

    def lengths(self, data: np.ndarray) -> np.ndarray:
        """Return the byte length of the window starting at each position. Trailing windows extend past ``data``."""
        if not self.n_words:
            return np.full(len(data), self.n_bytes, np.int32)
        word_boundaries = np.flatnonzero(
            np.diff(~IS_SPACE.take(data), prepend=False, append=False)
        )
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        last_word_starts = np.append(
            starts, np.full(self.n_words, len(data) + self.n_bytes)
        )[self.n_words - 1 :]
        window_ends = np.repeat(
            last_word_starts + 1, np.diff(ends, prepend=0, append=len(data))
        )
        return np.clip(window_ends - np.arange(len(data)), 1, self.n_bytes).astype(
            np.int32
        )

    def anchors(
        self, data: np.ndarray, lengths: np.ndarray, anchor: Window
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``anchor`` hash at each position and the minimum anchor hash in the window starting there."""
        if not self.n_words:
            hashes = gram_hashes(data, anchor.n_bytes).view(np.int64)
            return hashes, sliding_minimum(hashes, self.n_bytes - anchor.n_bytes + 1)
        positions = np.arange(len(data))
        anchor_ends = positions + anchor.lengths(data)
        hashes = _window_hashes(data, np.minimum(anchor_ends, len(data))).view(np.int64)
        cumulative_counts = lengths_to_offsets(
            np.bincount(anchor_ends, minlength=len(data) + self.n_bytes)
        )
        return hashes, _range_minima(
            hashes,
            np.maximum(cumulative_counts.take(positions + lengths) - positions, 1),
        )


def _window_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial rolling hash of ``data[i:ends[i]]`` for each ``i`` using prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(data), base))
        for base in (ODD_MULTIPLIER, _INVERSE_MULTIPLIER)
    )
    terms = powers * data + powers
    prefix_sums = np.cumsum(terms)
    return mix_hashes((prefix_sums.take(ends - 1) - prefix_sums + terms) * inverses)


def _range_minima(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[i:i + widths[i]]`` for each ``i``, using two overlapping power-of-two blocks."""
    minima = np.empty_like(values)
    levels = np.frexp(widths)[1].astype(np.int8) - 1
    for level in range(levels.max(initial=-1) + 1):
        starts = np.flatnonzero(levels == level)
        block_size = 1 << level
        minima[starts] = np.minimum(
            values.take(starts), values.take(starts + widths.take(starts) - block_size)
        )
        values = np.minimum(values[:-block_size], values[block_size:])
    return minima
