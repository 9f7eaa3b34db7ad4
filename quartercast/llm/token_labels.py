"""Weakly supervised token labelling from document-level labels.

A *toxic feature* is a word or prefix that is significantly overrepresented in toxic documents. In a toxic document,
tokens with such a feature are labelled toxic, other tokens whose word also occurs in clean documents are labelled
clean, and the rest are unknown. All tokens in a clean document are labelled clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from quartercast.llm.arrays import chain
from quartercast.llm.crf import CLEAN, TOXIC, UNKNOWN, LabelledTokens

_MIN_RATE_RATIO = 12
# Most features are too rare to reach significance, so only this fraction counts in the multiple-testing correction.
_TESTABLE_SHARE = 0.1
_CONTEXT_COUNTERS = 1 << 23


def refine_token_labels(batches: Sequence[LabelledTokens]) -> list[LabelledTokens]:
    """Infer token-level labels for batches in which every token has its document's label."""
    if not batches:
        return []
    keys = np.unique(np.concatenate([batch.features.ravel() for batch in batches]))
    feature_ids_by_batch = [
        np.searchsorted(keys, batch.features).astype(np.int32) for batch in batches
    ]
    toxic_counts = np.zeros(len(keys))
    clean_counts = np.zeros(len(keys))
    for batch, feature_ids, weights in zip(
        batches, feature_ids_by_batch, _compute_duplicate_weights(batches)
    ):
        for label, feature_counts in ((TOXIC, toxic_counts), (CLEAN, clean_counts)):
            has_label = batch.labels == label
            pairs = (
                batch.codes.rows()[has_label, None] * len(keys)
                + feature_ids[batch.codes.values[has_label]]
            )
            pairs, counts = np.unique(pairs, return_counts=True)
            # Scale sublinearly: repeats within one document are weaker evidence than occurrences across several.
            np.add.at(
                feature_counts,
                pairs % len(keys),
                np.sqrt(counts) * weights[pairs // len(keys)],
            )

    is_toxic_feature = _select_toxic_features(toxic_counts, clean_counts)
    refined = []
    for batch, feature_ids in zip(batches, feature_ids_by_batch):
        word_labels = np.select(
            [
                is_toxic_feature[feature_ids].any(axis=1),
                clean_counts[feature_ids[:, 0]] > 0,
            ],
            [TOXIC, CLEAN],
            UNKNOWN,
        ).astype(np.int8)
        refined.append(
            replace(
                batch, labels=np.minimum(batch.labels, word_labels[batch.codes.values])
            )
        )
    return refined


def _select_toxic_features(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of toxic features, using a likelihood-ratio test with a multiple-testing correction."""
    total_counts = toxic_counts + clean_counts
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    toxic_rate = np.clip(toxic_counts / total_counts, 1e-9, 1 - 1e-9)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / base_rate
    ) + clean_counts * np.log((1 - toxic_rate) / (1 - base_rate))
    is_overrepresented = toxic_counts / base_rate >= _MIN_RATE_RATIO * clean_counts / (
        1 - base_rate
    )
    return is_overrepresented & (
        log_likelihood_ratio > np.log(_TESTABLE_SHARE * len(total_counts) + 1)
    )


def _compute_duplicate_weights(batches: Sequence[LabelledTokens]) -> list[np.ndarray]:
    """Weight documents so that each group of exact or near duplicates has a total weight of about one.

    A document's weight is the inverse of the geometric mean of its word trigram counts across all batches.
    """
    buckets_by_batch = []
    counts = np.zeros(_CONTEXT_COUNTERS, np.int32)
    for batch in batches:
        words = batch.features[batch.codes.values, 0]
        trigram_hashes = chain(chain(np.roll(words, 1), words), np.roll(words, -1))
        buckets_by_batch.append((trigram_hashes % _CONTEXT_COUNTERS).astype(np.int32))
        np.add.at(counts, buckets_by_batch[-1], np.int32(1))
    return [
        np.exp(
            -batch.codes.sums(np.log(counts[buckets]))
            / np.maximum(batch.codes.lengths, 1)
        )
        for batch, buckets in zip(batches, buckets_by_batch)
    ]
