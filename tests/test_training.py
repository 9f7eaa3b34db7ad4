"""Test the tree model and related jobs on small panel datasets with known expected results."""

import math
import random
import statistics
from dataclasses import replace

import pytest

from quartercast.config import ForecastConfig, TreeSettings
from quartercast.models.encoding import TargetEncoding
from quartercast.models.trees import TreeInputs
from quartercast.operators.evaluation import score
from quartercast.operators.features import LEAK_FREE_FEATURES, build_leak_free_examples
from quartercast.panel import HISTORY
from tests.support import make_history, quarter, settings, table, collect_tuples

FEW_TREES = TreeSettings(n_trees=3, learning_rate=0.3)
FAST_CONFIG = ForecastConfig(trees=FEW_TREES, leak_free=True)
EDGE_CASE_SERIES = {
    "short": [1.0] * 3,
    "test only": [150.0] * 6,
    "holes": [0.0, None, math.nan] * 3,
    None: [9.0] * 9,
}


def make_seasonal_series(last_year_factor: float = 1.0) -> dict:
    """Generate five years of strongly seasonal prices, so a naive previous-quarter forecast performs poorly."""
    rng = random.Random(4)
    return {
        f"region {n}": [
            (100 + n)
            * (0.8, 1.2, 0.9, 1.3)[t % 4]
            * rng.uniform(0.99, 1.01)
            * (last_year_factor if t >= 16 else 1)
            for t in range(20)
        ]
        for n in range(60)
    }


@pytest.fixture(scope="module")
def history(spark):
    return make_history(spark, make_seasonal_series() | EDGE_CASE_SERIES)


def test_training_features_have_no_target_leakage(spark, at_any_size):
    def build_features_by_id(target_price: float) -> dict:
        prices = [100.0 + t % 7 for t in range(300)]
        prices[200] = target_price
        df = build_leak_free_examples(make_history(spark, {"A": prices}))
        encoded_df = TreeInputs(
            LEAK_FREE_FEATURES, TargetEncoding.fit(df, HISTORY)
        ).of_training_rows(df, HISTORY)
        return dict(collect_tuples(encoded_df.select("obs_id", "inputs")))

    baseline = build_features_by_id(104.0)
    perturbed = build_features_by_id(9000.0)
    assert [
        obs_id for obs_id in sorted(baseline) if baseline[obs_id] == perturbed[obs_id]
    ] == list(range(4, 201))
    assert baseline[5][-1] == (103 + 104) / 2
