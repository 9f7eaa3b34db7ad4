"""Byte pair encoding (BPE) of text pieces, applying the lowest-ranked merge first.

Each piece has a segment tree over its byte positions, whose root is the leftmost pair of lowest rank. Word-length
pieces are batched, with one merge per piece per iteration, so that NumPy can update thousands of trees at once.
Long pieces would leave those batches nearly empty, so they are merged individually.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from quartercast.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

_WIDTHS = (2, 4, 8, 16, 32, 64, 128)
_LEAVES_PER_BATCH = 1 << 17
_NO_TOKEN = 2**31 - 1
_NO_PAIR = sys.maxsize


class PieceMerger:
    """A BPE encoder for non-empty pieces. ``ranks`` must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # Both halves of a pair are always tokens, so pairs are keyed by two ids. A sentinel keeps lookups in bounds.
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (_NO_PAIR, _NO_TOKEN)]
        ).T.copy()

    def __call__(self, pieces: list[bytes]) -> RaggedArray:
        """Return the token ids of each piece. A piece already in the vocabulary is encoded as a single token."""
        data = RaggedArray.from_binary(pa.array(pieces, pa.large_binary()))
        starts, lengths = data.offsets[:-1], data.lengths
        ids = np.full(len(data.values), _NO_TOKEN)
        ids[starts] = [self._ranks.get(piece, _NO_TOKEN) for piece in pieces]
        needs_merge = ids[starts] == _NO_TOKEN

        for width in _WIDTHS:
            bucket = np.flatnonzero(
                needs_merge & (width < 2 * lengths) & (lengths <= width)
            )
            batch_size = _LEAVES_PER_BATCH // width
            for rows in (
                bucket[start : start + batch_size]
                for start in range(0, len(bucket), batch_size)
            ):
                positions = concat_ranges(starts[rows], lengths[rows])
                mask = np.arange(width + 1) < lengths[rows, None]
                batch_ids = np.full(mask.shape, _NO_TOKEN)
                batch_ids[mask] = self._byte_ids[data.values[positions]]
                self._merge_in_step(batch_ids)
                ids[positions] = batch_ids[mask]
        for row in np.flatnonzero(needs_merge & (lengths > _WIDTHS[-1])):
            merged = merge_pairs(pieces[row], self._ranks)
            ids[starts[row] : starts[row] + len(merged)] = merged

        is_token = ids != _NO_TOKEN
        return RaggedArray(ids[is_token], lengths_to_offsets(is_token)[data.offsets])

    def _merge_in_step(self, batch_ids: np.ndarray) -> None:
        """Merge each row of token ids in place. Each row must be right-padded with at least one `_NO_TOKEN`."""
        next_pos = np.tile(np.arange(batch_ids.shape[1]) + 1, (len(batch_ids), 1))
        prev_pos = next_pos - 2
        trees = _BatchedPairTree(self._rank_of(batch_ids[:, :-1], batch_ids[:, 1:]))
        while len(rows := trees.unfinished()):
            merged, left = trees.lowest(rows)
            right = next_pos[rows, left]
            end = next_pos[rows, left] = next_pos[rows, right]
            prev_pos[rows, end] = left
            batch_ids[rows, left], batch_ids[rows, right] = merged, _NO_TOKEN
            trees.update(rows, right, _NO_TOKEN)
            trees.update(rows, left, self._rank_of(merged, batch_ids[rows, end]))
            rows, merged, prev = (
                values[left > 0] for values in (rows, merged, prev_pos[rows, left])
            )
            trees.update(rows, prev, self._rank_of(batch_ids[rows, prev], merged))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._pairs, keys)
        return np.where(
            self._pairs[indices] == keys, self._pair_ranks[indices], _NO_TOKEN
        )


class _BatchedPairTree:
    """A vectorised `_PairTree` with one tree per row of ``ranks``, whose width must be a power of two."""

    def __init__(self, ranks: np.ndarray) -> None:
        size = self._size = ranks.shape[1]
        nodes = np.empty((len(ranks), 2 * size), np.int64)
        nodes[:, size:] = ranks * size + np.arange(size)
        for node in range(size - 1, 0, -1):
            nodes[:, node] = np.minimum(nodes[:, 2 * node], nodes[:, 2 * node + 1])
        self._nodes = nodes.ravel()
        self._roots = nodes[:, 1]

    def unfinished(self) -> np.ndarray:
        return np.flatnonzero(self._roots < _NO_TOKEN * self._size)

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and position of the next pair to merge in each of the given rows."""
        return np.divmod(self._roots[rows], self._size)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        tree_offsets = rows * 2 * self._size
        node = self._size + positions
        values = ranks * self._size + positions
        for _ in range(self._size.bit_length() - 1):
            self._nodes[tree_offsets + node] = values
            values = np.minimum(values, self._nodes[tree_offsets + (node ^ 1)])
            node >>= 1
        self._roots[rows] = values


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece by merging the lowest-ranked adjacent pair (leftmost on ties) until no merges remain.

    Each merge updates at most three tree leaves, so a piece of ``n`` bytes takes ``O(n log n)`` in the worst case.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # The current tokens form a doubly linked list, indexed by their starting byte positions.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    tree = _PairTree(
        [ranks.get(piece[start : start + 2]) for start in range(size - 1)] + [None]
    )
    while (left := tree.lowest()) is not None:
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        tree.update(right, None)
        tree.update(
            left, ranks.get(piece[left : next_pos[end]]) if end < size else None
        )
        if left:
            tree.update(prev_pos[left], ranks.get(piece[prev_pos[left] : end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class _PairTree:
    """A min segment tree over byte positions. Nodes store ``rank * size + position`` to break ties by position."""

    def __init__(self, ranks: list[int | None]) -> None:
        size = self._size = len(ranks)
        leaves = [
            _NO_PAIR if rank is None else rank * size + position
            for position, rank in enumerate(ranks)
        ]
        nodes = self._nodes = [_NO_PAIR] * size + leaves
        for node in range(size - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def lowest(self) -> int | None:
        return None if self._nodes[1] == _NO_PAIR else self._nodes[1] % self._size

    def update(self, position: int, rank: int | None) -> None:
        nodes, node = self._nodes, self._size + position
        value = _NO_PAIR if rank is None else rank * self._size + position
        while node and nodes[node] != value:
            nodes[node] = value
            if nodes[node ^ 1] < value:
                value = nodes[node ^ 1]
            node >>= 1
