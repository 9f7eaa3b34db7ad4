"""Compute exact baseline Shapley values for a tree ensemble, visiting each leaf once (Lundberg et al., 2020).

A coalition takes its members' values from the row and the rest from the baseline. It reaches a leaf if it includes
every feature on which the baseline fails the leaf's split conditions, and none on which the row fails them. The
Shapley values of this game follow from the sizes of those two sets.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quartercast.models.ensembles import Node

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tree_contributions(
    inputs: Column,
    trees: Sequence[Mapping[int, Node]],
    baseline: list[float],
    slot_players: list[int],
    n_players: int,
) -> Column:
    """Return an array column with each player's Shapley value. ``slot_players`` maps input slots to players."""

    def explain(column: pa.Array) -> pa.Array:
        values = np.vstack(
            [column.flatten().to_numpy().reshape(-1, len(slot_players)), baseline]
        ).T.copy()
        bits = np.array(
            [1 << player for player in slot_players],
            np.min_scalar_type(2**n_players - 1),
        )
        contributions = np.zeros((len(column), n_players))
        get_weights = lru_cache(partial(_shares, n_players))
        for nodes in trees:
            stack = [(0, np.zeros(len(column) + 1, bits.dtype))]
            while stack:
                node_id, failed = stack.pop()
                slot, threshold, left, right, value = nodes[node_id]
                if left < 0:
                    contributions += (value * get_weights(int(failed[-1]))).take(
                        failed[:-1], axis=0
                    )
                else:
                    goes_left = values[slot] <= threshold
                    stack += [
                        (left, failed | ~goes_left * bits[slot]),
                        (right, failed | goes_left * bits[slot]),
                    ]
        return pa.FixedSizeListArray.from_arrays(contributions.ravel(), n_players).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(explain, "array<double>")(inputs)


def _shares(n_players: int, needed: int) -> np.ndarray:
    """Return a leaf's Shapley weights, indexed by the bitmask of players on which a row fails its split conditions.

    ``needed`` is the bitmask of players on which the baseline fails them.
    """
    weights = np.zeros((2**n_players, n_players))
    n_needed = needed.bit_count()
    for excluded in (mask for mask in range(2**n_players) if not mask & needed):
        probability = 1 / math.comb(n_needed + excluded.bit_count(), n_needed)
        for player in range(n_players):
            if needed >> player & 1:
                weights[excluded, player] = probability / n_needed
            elif excluded >> player & 1:
                weights[excluded, player] = -probability / excluded.bit_count()
    return weights
