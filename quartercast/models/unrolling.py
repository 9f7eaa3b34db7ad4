"""Score all steps of a recursive forecast in a single Python UDF call, using `LeafBitmasks` for speed."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from quartercast.config import QUARTERS_PER_YEAR, FeatureSpec
from quartercast.models.leaf_bits import LeafBitmasks, chunks

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Inputs = Mapping[str, np.ndarray]


def build_unrolled_predictions(
    trees: LeafBitmasks,
    initial_inputs: Column,
    slots: Mapping[int, str],
    spec: FeatureSpec,
    horizon: int,
    derive: Callable[[Inputs], Inputs] = lambda inputs: {},
    next_value: Callable[
        [np.ndarray, np.ndarray], np.ndarray
    ] = lambda previous, output: output,
) -> Column:
    """Return an array column with the ensemble's output at each step, given the features of the first step.

    ``slots`` maps input slots to feature names. Features computed from the lags, directly or through ``derive``,
    are updated at each step. ``next_value`` combines the previous value and the output into the next step's first lag.
    """
    lag_names = spec.recent
    mean_name = spec.mean_name
    window_size = spec.mean_over

    def forecast_batch(values: np.ndarray, state: np.ndarray) -> np.ndarray:
        values, (quarter, *lags), outputs = values.copy(), state.T, []
        for _ in range(horizon):
            outputs.append(trees.predict(values))
            lags = [next_value(lags[0], outputs[-1]), *lags[:-1]]
            quarter = quarter % 4 + 1
            growth = lags[0] / lags[QUARTERS_PER_YEAR - 1] - 1
            mean = sum(lags[:window_size][::-1]) / window_size
            inputs = dict(
                zip(lag_names, lags),
                yoy_growth=growth,
                lagged_growth=growth,
                quarter=quarter,
            )
            inputs[mean_name] = mean
            inputs |= derive(inputs)
            for slot, name in slots.items():
                if name in inputs:
                    values[:, slot] = inputs[name]
        return np.column_stack(outputs).ravel()

    def unroll(inputs: pa.Array, states: pa.Array) -> pa.Array:
        # Safe to ignore: a forecast stops at a zero divisor or an infinite value, so its later outputs are unused.
        with np.errstate(all="ignore"):
            outputs = np.concatenate(
                [[], *map(forecast_batch, chunks(inputs), chunks(states))]
            )
        return pa.FixedSizeListArray.from_arrays(outputs, horizon).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(unroll, "array<double>")(
        initial_inputs, array("quarter", *lag_names).cast("array<double>")
    )
