"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by key range.

Counts are quantised into geometrically spaced levels. A key is inserted once for each level its count reaches,
and a lookup probes successive levels until the first miss. Filter errors can only overestimate a count. The bits
of each insertion fall in one or two 64-bit blocks (Putze, Sanders and Singler, 2007), which reduces cache misses.

Keys are 64-bit hashes, odd for unigrams and even for longer n-grams. Each shard also stores exact unigram counts,
which are used to compute coverage and the baseline but are not part of the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from quartercast.llm.arrays import RaggedArray, chain, look_up, mix_hashes

SHARD_SCHEMA = "shard long, bits binary, words binary, word_counts binary, n_tokens long, quantised_tokens double"

_HASHES_PER_BLOCK = 5
_N_MASKS = 1 << 12
_SET_BITS_BATCH_SIZE = 1 << 12
# A standard Bloom filter is optimal at 1 / ln(2) bits per hash. Blocks fill unevenly and need slightly more.
_BITS_PER_HASH = 1.55


@dataclass(frozen=True)
class QuantisationScheme:
    """Count thresholds that increase by a factor of ``growth``. The first is 1, so every observed n-gram is stored.

    The false positive rate for an absent key is about ``2 ** -entry_hashes``, and a count is overestimated by one
    level with probability about ``2 ** -rung_hashes``.
    """

    growth: float = 1.5
    entry_hashes: int = 9
    rung_hashes: int = 4

    @cached_property
    def rungs(self) -> np.ndarray:
        thresholds = [1]
        while thresholds[-1] < 1 << 53:
            thresholds.append(
                max(thresholds[-1] + 1, math.ceil(thresholds[-1] * self.growth))
            )
        return np.array(thresholds)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Return each count's quantisation level, which is the number of thresholds it reaches."""
        return np.searchsorted(self.rungs, counts, "right")

    def estimates(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its bounds."""
        return np.concatenate(
            [[0], np.sqrt(self.rungs[:-1] * (self.rungs[1:] - 1.0)), self.rungs[-1:]]
        )[levels]


def is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(1)).astype(bool)


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so that sorted keys are grouped by shard."""
    return (((keys >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)).view(
        np.int64
    )


def build_shard(
    shard_id: int, keys: np.ndarray, counts: np.ndarray, scheme: QuantisationScheme
) -> pa.RecordBatch:
    """Build one `SHARD_SCHEMA` row from a shard's sorted keys and their total counts."""
    unigram_mask = is_unigram(keys)
    max_levels = scheme.levels(counts)
    row = {
        "words": keys[unigram_mask].tobytes(),
        "word_counts": counts[unigram_mask].tobytes(),
        "n_tokens": counts[unigram_mask].sum(),
    }
    row["quantised_tokens"] = scheme.estimates(max_levels[unigram_mask]).sum()

    levels = np.ones(len(keys), np.int64)
    n_insertions = (
        scheme.entry_hashes * len(keys)
        + scheme.rung_hashes * (max_levels - levels).sum()
    )
    blocks = np.zeros(int(n_insertions * _BITS_PER_HASH / 64) + 8, np.uint64)
    n_hashes = scheme.entry_hashes
    while len(keys):
        for block_indices, masks in _generate_probes(
            keys, levels, n_hashes, len(blocks)
        ):
            _set_bits(blocks, block_indices, masks)
        active = max_levels > levels
        keys = keys[active]
        max_levels = max_levels[active]
        levels = levels[active] + 1
        n_hashes = scheme.rung_hashes
    return pa.RecordBatch.from_pylist(
        [{"shard": shard_id, "bits": blocks.tobytes(), **row}]
    )


class CountFilter:
    """A queryable filter over some or all shards. Keys in shards that are not loaded are reported as absent."""

    def __init__(
        self, shards: pa.Table, n_shards: int, scheme: QuantisationScheme
    ) -> None:
        shards = shards.sort_by("shard")
        self._scheme = scheme
        self._n_shards = n_shards
        self._numbers = shards["shard"].to_numpy()
        self._blocks = RaggedArray.from_binary(shards["bits"], np.uint64)
        self._words = RaggedArray.from_binary(shards["words"], np.uint64).values
        self._word_counts = RaggedArray.from_binary(
            shards["word_counts"], np.int64
        ).values

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact count of each unigram, and zero for longer n-grams."""
        counts = np.zeros(len(keys), np.int64)
        unigram_mask = is_unigram(keys)
        counts[unigram_mask] = look_up(
            self._words, self._word_counts, keys[unigram_mask]
        )
        return counts

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the highest level at which each key is found, or zero if it is absent."""
        max_levels = np.zeros(len(keys), np.int16)
        shard_rows = (
            look_up(
                self._numbers,
                np.arange(1, len(self._numbers) + 1),
                get_shard_ids(keys, self._n_shards),
            )
            - 1
        )
        active = np.flatnonzero(shard_rows >= 0)
        n_hashes = self._scheme.entry_hashes
        levels = np.ones(len(active), np.int64)
        while len(active):
            hits = self._members(keys[active], levels, shard_rows[active], n_hashes)
            active, levels = active[hits], levels[hits]
            max_levels[active] = np.minimum(levels, len(self._scheme.rungs))
            levels = levels + 1
            n_hashes = self._scheme.rung_hashes
        return max_levels

    def _members(
        self,
        keys: np.ndarray,
        levels: np.ndarray,
        shard_rows: np.ndarray,
        n_hashes: int,
    ) -> np.ndarray:
        """Return the indices of the keys that have all their bits set at the given levels."""
        is_present = np.ones(len(keys), bool)
        shard_offsets = self._blocks.offsets[shard_rows]
        for block_indices, masks in _generate_probes(
            keys, levels, n_hashes, self._blocks.lengths[shard_rows]
        ):
            is_present &= (
                self._blocks.values.take(shard_offsets + block_indices) & masks == masks
            )
        return np.flatnonzero(is_present)


def _set_bits(blocks: np.ndarray, block_indices: np.ndarray, masks: np.ndarray) -> None:
    """OR each mask into its block, in place.

    Fancy indexing is fast but applies only one mask per block, so the few lost updates are reapplied with the
    slower ``np.bitwise_or.at``.
    """
    for start in range(0, len(block_indices), _SET_BITS_BATCH_SIZE):
        batch_indices = block_indices[start : start + _SET_BITS_BATCH_SIZE]
        batch_masks = masks[start : start + _SET_BITS_BATCH_SIZE]
        blocks[batch_indices] |= batch_masks
        lost_updates = blocks[batch_indices] & batch_masks != batch_masks
        np.bitwise_or.at(blocks, batch_indices[lost_updates], batch_masks[lost_updates])


def _generate_probes(
    keys: np.ndarray, levels: np.ndarray, n_hashes: int, n_blocks: np.ndarray | int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the block indices and bitmasks for each key at its level."""
    hashes = keys
    for remaining in range(n_hashes, 0, -_HASHES_PER_BLOCK):
        hashes = chain(hashes, levels.view(np.uint64))
        masks = _generate_masks(min(remaining, _HASHES_PER_BLOCK)).take(
            hashes.view(np.int64) & (_N_MASKS - 1)
        )
        yield (hashes >> np.uint64(32)).view(np.int64) * n_blocks >> 32, masks


@cache
def _generate_masks(n_bits: int) -> np.ndarray:
    """Generate deterministic pseudo-random 64-bit masks, each with ``n_bits`` bits set."""
    bit_positions = np.argsort(
        mix_hashes(np.arange(64 * _N_MASKS, dtype=np.uint64)).reshape(-1, 64)
    )
    return (np.uint64(1) << bit_positions[:, :n_bits].astype(np.uint64)).sum(axis=1)
