"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), for one text shard within a task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quartercast.llm.arrays import concat_ranges, run_offsets

_PENDING = -1
_WIDEST_COMPARISON = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must hold signed integers and end in a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from unsorted leftmost S-type (LMS) suffixes sorts the LMS substrings. If there are duplicates, their
    # names form a reduced text of at most half the length, whose suffix array breaks the ties.
    order = _induce_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = order[is_lms[order]]
    lms_names = _name_lms_substrings(
        text, lms_positions, np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    )
    if lms_names.max() + 1 < len(lms_names):
        sorted_lms = lms_positions[build_suffix_array(lms_names)]
    return _induce_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their longest common prefix (LCP) length, in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position. Only the
    remaining, irreducible values need a direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(np.roll(text, 1) != text[previous - 1])
    match_ends = np.zeros(len(text), np.int32)
    limits = len(text) - 1 - irreducible
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible], limits
    )
    return previous, np.maximum.accumulate(match_ends) - np.arange(
        len(text), dtype=np.int32
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


def _induce_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS suffixes, left to right, then S-type suffixes from those, right to left."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    lms_counts = np.bincount(text[lms_positions], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Position 0 has no predecessor to induce, so it doubles as the placeholder for unused slots.
    order = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    order[concat_ranges(bucket_ends - lms_counts, lms_counts)] = lms_positions
    _induce_pass(
        order, _preceding_symbols(text, ~is_s_type), bucket_ends - bucket_sizes
    )
    order[1:][is_s_slot[1:]] = _PENDING
    reversed_order = order[::-1].copy()
    _induce_pass(
        reversed_order, _preceding_symbols(text, is_s_type), len(text) - bucket_ends
    )
    return reversed_order[::-1]


def _preceding_symbols(text: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the symbol before each position, or zero where ``mask`` excludes that symbol."""
    return np.roll(text * mask, 1)


def _induce_pass(
    order: np.ndarray, preceding_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``order`` and append each suffix's predecessor to the bucket for its symbol, in place.

    All slots before the next pending one are final, so each iteration processes them as one block.
    """
    position, window_size = 0, 256
    while position < len(order):
        block = order[position : position + window_size]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        position = position + len(block)
        window_size = 256 + 2 * len(block)

        symbols = preceding_symbols.take(block)
        source_indices = symbols.nonzero()[0]
        sort_keys = (
            symbols.take(source_indices).astype(np.int64) << 32
        ) | source_indices
        sort_keys.sort()
        symbols = sort_keys >> 32
        runs = run_offsets(symbols)
        buckets = symbols.take(runs[:-1])
        counts = runs[1:] - runs[:-1]
        heads = bucket_heads.take(buckets)
        order[(heads - runs[:-1]).repeat(counts) + np.arange(len(sort_keys))] = (
            block.take(sort_keys & 0xFFFFFFFF) - 1
        )
        bucket_heads[buckets] = heads + counts


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in ``lms_order``, so equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[lms_order]
    is_equal = lengths[1:] == lengths[:-1]
    pairs = np.flatnonzero(is_equal)
    is_equal[pairs] = (
        _common_prefix_lengths(text, starts[pairs], starts[pairs + 1], lengths[pairs])
        == lengths[pairs]
    )
    lms_names = np.zeros(len(lms_positions), np.int32)
    lms_names[lms_order[1:]] = np.cumsum(~is_equal)
    return lms_names


def _common_prefix_lengths(
    text: np.ndarray, first: np.ndarray, second: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions, capped at the pair's limit."""
    padded = np.concatenate([text, np.zeros(_WIDEST_COMPARISON, text.dtype)])
    lengths = np.zeros(len(first), np.int32)
    active = np.arange(len(first))
    offset = 0
    width = 8
    while len(active):
        windows = sliding_window_view(padded[offset:], width)
        mismatches = windows[first[active]] != windows[second[active]]
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] = offset + np.where(is_full_match, width, first_mismatch)
        offset = offset + width
        width = min(2 * width, _WIDEST_COMPARISON)
        active = active[is_full_match]
        active = active[limits[active] > offset]
    return np.minimum(lengths, limits)
