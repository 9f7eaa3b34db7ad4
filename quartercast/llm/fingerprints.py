"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer is a closed syncmer if its smallest s-mer is at its start or end. This depends only on the k-mer itself,
so a passage has the same anchors regardless of its position, and they are at most ``k - s`` bytes apart. Any shared
passage of ``2 * k - s`` bytes therefore contains a shared anchor.

A fingerprint is a base64 string encoding four bytes per anchor: the gap from the previous anchor and a 24-bit hash.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from quartercast.llm.arrays import (
    RaggedArray,
    gram_hashes,
    merge_spans,
    concat_ranges,
    run_offsets,
    sliding_minimum,
)
from quartercast.llm.runtime import make_text_udf

_HASH_BATCH_SIZE = 1 << 16
_PASSAGES_SCHEMA = "array<struct<start: long, other_start: long, length: long>>"
_PASSAGE_TYPE = pa.struct({"start": "int64", "other_start": "int64", "length": "int64"})


@dataclass(frozen=True)
class Syncmers:
    """Column functions for anchors of ``k`` UTF-8 bytes, selected by their ``s``-byte substrings.

    Each row is processed independently and in full, without a shuffle, so duplicate rows and other columns do not
    affect the result. A null text or fingerprint is treated as empty.
    """

    k: int = 32
    s: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and k from 1 to 255 more than s.")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a deterministic fingerprint. A text with no syncmers is hashed in full as a single anchor."""
        return make_text_udf(self._fingerprints, "string", _HASH_BATCH_SIZE)(text)

    def likeness(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the fraction of both texts' anchors that align, from 0 to 1. Identical fingerprints score 1."""
        return make_text_udf(self._likenesses, "double", _HASH_BATCH_SIZE)(
            fingerprint, other
        )

    def shared_passages(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the spans covered by matching anchors as byte offsets into both texts, sorted by ``start``."""
        return make_text_udf(self._passages, _PASSAGES_SCHEMA, _HASH_BATCH_SIZE)(
            fingerprint, other
        )

    def positions(self, texts: RaggedArray) -> np.ndarray:
        """Return the byte offset of each closed syncmer in the concatenated texts."""
        hashes = gram_hashes(texts.values, self.s).astype(np.uint32)
        last_offset = self.k - self.s
        is_syncmer = np.minimum(
            hashes, np.roll(hashes, -last_offset)
        ) == sliding_minimum(hashes, last_offset + 1)
        return np.flatnonzero(is_syncmer & texts.fits(self.k))

    def _fingerprints(self, column: pa.Array) -> pa.Array:
        texts = RaggedArray.from_binary(column)
        positions = self.positions(texts)
        anchors = RaggedArray(positions, np.searchsorted(positions, texts.offsets))
        gaps = np.minimum(
            np.diff(positions, prepend=0), positions - texts.offsets[anchors.rows()]
        )
        hashes = gram_hashes(texts.values, self.k)[positions].astype(np.uint32)
        records = RaggedArray((hashes << 8 | gaps).astype("<u4"), anchors.offsets)
        packed = (
            records[row].tobytes() or _whole_text_anchor(texts[row])
            for row in range(len(texts))
        )
        return pa.array(map(base64.b64encode, packed), pa.binary())

    def _likenesses(self, column: pa.Array, other_column: pa.Array) -> pa.Array:
        anchors = _Anchors(column)
        other_anchors = _Anchors(other_column)
        match_counts = np.bincount(
            anchors.matches(other_anchors)[0], minlength=len(column)
        )
        return pa.array(2 * match_counts / (anchors.counts + other_anchors.counts))

    def _passages(self, column: pa.Array, other_column: pa.Array) -> pa.Array:
        rows, shifts, positions = _Anchors(column).matches(_Anchors(other_column))
        passages = [[] for _ in range(len(column))]
        diagonal_offsets = run_offsets(_diagonal_keys(rows, shifts))
        for run_start, run_end in zip(diagonal_offsets, diagonal_offsets[1:]):
            for start, end in zip(
                *merge_spans(
                    positions[run_start:run_end], positions[run_start:run_end] + self.k
                )
            ):
                passages[rows[run_start]].append(
                    (start, start + shifts[run_start], end - start)
                )
        return pa.array(map(sorted, passages), pa.list_(_PASSAGE_TYPE))


class _Anchors:
    """Anchors decoded from a fingerprint column, sorted by row, hash and position."""

    def __init__(self, column: pa.Array) -> None:
        packed = [
            base64.b64decode(encoded) if encoded else _whole_text_anchor(b"")
            for encoded in column.to_pylist()
        ]
        records = RaggedArray.from_binary(pa.array(packed, pa.binary()), "<u4")
        rows = records.rows()
        cumulative_gaps = np.cumsum(records.values & 0xFF, dtype=np.int64)
        keys = rows << 24 | records.values >> 8
        order = np.argsort(keys, kind="stable")
        self.counts = records.lengths
        self.keys = keys[order]
        self.positions = (
            cumulative_gaps - np.append(0, cumulative_gaps)[records.offsets][rows]
        )[order]

    def matches(self, other: _Anchors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's row, shift and position in this text, sorted in that order.

        The n-th occurrence of a hash is paired with its n-th occurrence in the other text. A pair is kept if its
        shift is zero or another pair has the same shift, which filters out most hash collisions.
        """
        run_lengths = np.diff(run_offsets(self.keys))
        other_indices = np.searchsorted(other.keys, self.keys) + concat_ranges(
            np.zeros_like(run_lengths), run_lengths
        )
        matched = np.flatnonzero(
            np.append(other.keys, -1).take(other_indices, mode="clip") == self.keys
        )
        rows = self.keys[matched] >> 24
        positions = self.positions[matched]
        shifts = other.positions[other_indices[matched]] - positions

        order = np.lexsort([positions, _diagonal_keys(rows, shifts)])
        diagonal_counts = np.diff(run_offsets(_diagonal_keys(rows, shifts)[order]))
        confirmed = order[
            (np.repeat(diagonal_counts, diagonal_counts) > 1) | (shifts[order] == 0)
        ]
        return rows[confirmed], shifts[confirmed], positions[confirmed]


def _diagonal_keys(rows: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    return (rows << 33) + shifts


def _whole_text_anchor(data) -> bytes:
    return b"\0" + xxhash.xxh3_64_digest(data)[:3]
