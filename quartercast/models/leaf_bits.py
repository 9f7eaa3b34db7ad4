"""Score a tree ensemble with bitmasks instead of tree traversal (Lucchese et al., 2015).

Each feature value maps to a bitmask of reachable leaves. The bitwise AND of a row's masks gives its exit leaves,
so one lookup per value covers all trees and any combination of features from two rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quartercast.models.ensembles import Node

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The bitmask size doubles with each level, so traversal is preferable for deeper trees.
MAX_BIT_DEPTH = 7

_WORD_BITS = 32
_BATCH_ROWS = 256


class LeafBitmasks:
    """Bitmasks of the reachable leaves for each input slot and each interval between its split thresholds.

    Each word holds leaves from a single tree, so a row's final mask has at most one bit set per word.
    """

    def __init__(self, trees: Sequence[Mapping[int, Node]]) -> None:
        splits = {
            (slot, threshold)
            for nodes in trees
            for slot, threshold, left, *_ in nodes.values()
            if left >= 0
        }
        self._edges = {
            slot: np.sort([threshold for i, threshold in splits if i == slot])
            for slot in dict(splits)
        }
        leaves_by_tree = [list(_iter_leaves(nodes, self._edges)) for nodes in trees]
        words = [
            leaves[i : i + _WORD_BITS]
            for leaves in leaves_by_tree
            for i in range(0, len(leaves), _WORD_BITS)
        ]
        self._in_use = np.array([(1 << len(leaves)) - 1 for leaves in words], np.uint32)
        self._reachable = {
            slot: np.tile(self._in_use, (len(edges) + 1, 1))
            for slot, edges in self._edges.items()
        }

        bits = np.uint32(1) << np.arange(_WORD_BITS, dtype=np.uint32)
        self._outputs = np.zeros((len(words), _set_bit_positions(bits).max() + 1))
        for word_index, leaves in enumerate(words):
            for bit, position, (value, exclusions) in zip(
                bits, _set_bit_positions(bits), leaves
            ):
                self._outputs[word_index, position] = value
                for slot, intervals in exclusions:
                    self._reachable[slot][intervals, word_index] &= ~bit

    def predictions(self, inputs: Column) -> Column:
        """Return a column with the ensemble's prediction for each ``inputs`` array."""

        def predict(column: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([[], *map(self.predict, chunks(column))]))

        return arrow_udf(predict, "double")(inputs)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the ensemble's prediction for each row of a feature matrix."""
        return self._total(self._allowed(values, list(self._edges)))

    def swap_effects(
        self, original: Column, swapped: Column, slot_groups: list[int], n_groups: int
    ) -> Column:
        """Return an array column with the prediction change from using each feature group's ``swapped`` values.

        ``slot_groups`` maps each input slot to its feature group.
        """
        groups = [
            [slot for slot in self._edges if slot_groups[slot] == group]
            for group in range(n_groups)
        ]

        def iter_effects(*batches: np.ndarray) -> Iterator[np.ndarray]:
            masks, swapped_masks = (
                [self._allowed(values, slots) for slots in groups] for values in batches
            )
            prefix_mask = self._in_use
            suffix_masks = [self._in_use]
            for mask in reversed(masks):
                suffix_masks.append(suffix_masks[-1] & mask)
            base_predictions = self._total(suffix_masks.pop())
            for mask, swapped_mask in zip(masks, swapped_masks):
                yield self._total(
                    prefix_mask & swapped_mask & suffix_masks.pop()
                ) - base_predictions
                prefix_mask = prefix_mask & mask

        def compute_effects(old: pa.Array, new: pa.Array) -> pa.Array:
            effects = [
                np.column_stack(list(iter_effects(*pair))).ravel()
                for pair in zip(chunks(old), chunks(new))
            ]
            list_array = pa.FixedSizeListArray.from_arrays(
                np.concatenate([[], *effects]), n_groups
            )
            return list_array.cast(pa.list_(pa.float64()))

        return arrow_udf(compute_effects, "array<double>")(original, swapped)

    def _allowed(self, values: np.ndarray, slots: Sequence[int]) -> np.ndarray:
        """Return each row's bitmask of reachable leaves, given its values in ``slots``."""
        masks = np.tile(self._in_use, (len(values), 1))
        for slot in slots:
            masks &= self._reachable[slot].take(
                self._edges[slot].searchsorted(values[:, slot]), axis=0
            )
        return masks

    def _total(self, masks: np.ndarray) -> np.ndarray:
        offsets = np.arange(
            0, self._outputs.size, self._outputs.shape[1], dtype=np.int32
        )
        return self._outputs.take(offsets + _set_bit_positions(masks), mode="wrap").sum(
            axis=1
        )


def _set_bit_positions(words: np.ndarray) -> np.ndarray:
    """Return each word's biased float32 exponent, which identifies its single set bit, or 0 if no bit is set."""
    return words.astype(np.float32).view(np.int32) >> 23


def chunks(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield the rows of an array column as matrices small enough for their bitmasks to fit in the CPU cache."""
    for start in range(0, len(column), _BATCH_ROWS):
        batch = column[start : start + _BATCH_ROWS]
        yield batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _iter_leaves(
    nodes: Mapping[int, Node], edges: Mapping[int, np.ndarray]
) -> Iterator[tuple[float, list]]:
    """Yield each leaf's value, with the slot and excluded intervals of every split on its path."""
    stack = [(0, [])]
    while stack:
        node_id, exclusions = stack.pop()
        slot, threshold, left, right, value = nodes[node_id]
        if left < 0:
            yield value, exclusions
        else:
            split_index = edges[slot].searchsorted(threshold, "right")
            stack.append((left, [*exclusions, (slot, slice(split_index, None))]))
            stack.append((right, [*exclusions, (slot, slice(split_index))]))
