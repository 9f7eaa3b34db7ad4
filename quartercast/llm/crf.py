"""A linear-chain conditional random field (CRF) that labels tokens as clean or toxic.

The score of a label sequence is the sum of its toxic tokens' feature weights, plus ``affinity`` for each pair of
adjacent toxic tokens. With only two labels, this single parameter replaces the full transition matrix.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.arrays import (
    RaggedArray,
    EncodedWords,
    chain,
    hash_strings,
    look_up,
)

CLEAN, UNKNOWN, TOXIC = -1, 0, 1

_PREFIX_BYTES = np.arange(4, 9, dtype=np.uint64)
_IN_WORD = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_CLAMP_LOGIT = 30.0


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric tokens. ``features`` holds the hashes of each distinct lowercased token and its prefixes."""

    texts: RaggedArray
    words: EncodedWords
    features: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        texts = RaggedArray.from_binary(column)
        in_word = _IN_WORD[texts.values]
        # UTF-8 characters with either of these lead bytes are punctuation, whitespace or symbols.
        for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
            in_word[
                np.flatnonzero(texts.values == lead_byte)[:, None] + np.arange(n_bytes)
            ] = False
        words = EncodedWords.of(texts, in_word)

        lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
        padded = pc.binary_join_element_wise(
            lowercased.cast(pa.binary()), bytes(8), b""
        )
        first_bytes = RaggedArray.from_binary(
            pc.binary_slice(padded, 0, 8), "<u8"
        ).values
        prefix_hashes = chain(
            _PREFIX_BYTES, first_bytes[:, None] << (64 - 8 * _PREFIX_BYTES)
        )
        return cls(
            texts, words, np.column_stack([hash_strings(lowercased), prefix_hashes])
        )


@dataclass(frozen=True)
class LabelledTokens:
    """A training batch: dictionary-encoded texts, the features of each distinct word, and one label per token."""

    codes: RaggedArray
    features: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class ChainTagger:
    """A trained CRF with one weight per feature hash in the sorted ``keys``. Other features have zero weight."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    affinity: float

    def marginals(self, codes: RaggedArray, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each token is toxic, given its full text."""
        emissions = self.bias + look_up(self.keys, self.weights, features).sum(axis=1)
        return forward_backward(
            RaggedArray(emissions[codes.values], codes.offsets), self.affinity
        )[0]


def forward_backward(
    emissions: RaggedArray, affinity: float
) -> tuple[np.ndarray, float]:
    """Return each token's marginal probability of being toxic and the expected number of adjacent toxic pairs."""
    odds = np.exp(np.clip(emissions.values, -_CLAMP_LOGIT, _CLAMP_LOGIT))
    # A transition factor of 1 makes tokens independent across text boundaries, so all texts can run as one chain.
    transitions = np.full(len(odds) + 1, np.exp(affinity))
    transitions[emissions.offsets] = 1
    ones = np.ones(len(odds))
    forward = odds * _compute_messages(transitions[1:] * odds, ones, odds)[:-1]
    backward = (
        odds
        * _compute_messages((transitions[:-1] * odds)[::-1], ones, odds[::-1])[:-1][
            ::-1
        ]
    )

    marginal_odds = forward * backward / odds
    pair_marginals = transitions[1:-1] * forward[:-1] * backward[1:]
    pair_marginals /= 1 + forward[:-1] + backward[1:] + pair_marginals
    return marginal_odds / (1 + marginal_odds), float(
        pair_marginals[emissions.fits(2)[:-1]].sum()
    )


def fit_tagger(
    batches: Sequence[LabelledTokens],
    min_steps: int = 150,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.02,
) -> ChainTagger:
    """Maximise the likelihood of the known labels with AdaGrad, marginalising over `UNKNOWN` labels.

    The gradient is the difference between the expected feature counts with and without the known labels clamped.
    """
    keys = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *map(_get_candidate_features, batches)])
    )
    n_toxic = sum(np.count_nonzero(batch.labels == TOXIC) for batch in batches)
    # The last three parameters are the bias, the affinity, and a fixed zero weight for features not in `keys`.
    parameters = np.zeros(len(keys) + 3)
    squared_gradient_sum = np.ones(len(keys) + 3)
    parameters[-3] = np.log(
        (n_toxic + 1) / (sum(len(batch.labels) for batch in batches) + 1000)
    )
    feature_ids = [
        look_up(keys, np.arange(1, len(keys) + 1, dtype=np.int32), batch.features) - 1
        for batch in batches
    ]

    for batch, ids in itertools.islice(
        itertools.cycle(zip(batches, feature_ids)), max(min_steps, 2 * len(batches))
    ):
        codes = batch.codes
        emissions = (parameters[-3] + parameters[ids].sum(axis=1))[codes.values]
        clamped_emissions = np.where(
            batch.labels == UNKNOWN, emissions, batch.labels * _CLAMP_LOGIT
        )
        clamped_probs, clamped_pairs = forward_backward(
            RaggedArray(clamped_emissions, codes.offsets), parameters[-2]
        )
        model_probs, model_pairs = forward_backward(
            RaggedArray(emissions, codes.offsets), parameters[-2]
        )

        word_gradients = np.bincount(
            codes.values, clamped_probs - model_probs, len(ids)
        )
        gradient = -l2_penalty / len(batches) * parameters
        np.add.at(gradient, ids.ravel(), np.repeat(word_gradients, ids.shape[1]))
        gradient[-3:] = word_gradients.sum(), clamped_pairs - model_pairs, 0
        squared_gradient_sum += gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_gradient_sum)
    return ChainTagger(
        keys, parameters[:-3], float(parameters[-3]), float(parameters[-2])
    )


def _get_candidate_features(batch: LabelledTokens) -> np.ndarray:
    """Return the features of toxic tokens. Only these get a weight; the bias accounts for the rest."""
    return batch.features[batch.codes.values[batch.labels == TOXIC]].ravel()


def _compute_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve the recurrence ``m[0] = 1``, ``m[t + 1] = (a[t] * m[t] + b[t]) / (c[t] * m[t] + 1)``.

    Two consecutive steps compose into one of the same form, so each recursive call halves the chain. This takes
    linear work and a logarithmic number of array operations, even for very long texts.
    """
    messages = np.ones(len(a) + 1)
    if len(a):
        (a1, a2), (b1, b2), (c1, c2) = (
            (coeffs[:-1:2], coeffs[1::2]) for coeffs in (a, b, c)
        )
        scale = 1 / (c2 * b1 + 1)
        messages[::2] = _compute_messages(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        even_messages = messages[:-1:2]
        messages[1::2] = (a[::2] * even_messages + b[::2]) / (
            c[::2] * even_messages + 1
        )
    return messages
