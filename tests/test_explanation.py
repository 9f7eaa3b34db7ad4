import itertools
import random

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col
from quartercast.models.linear import BLEND
from quartercast.operators.explanation import (
    compute_shapley_values,
    permute_columns,
    compute_permutation_importance,
)
from quartercast.operators.holdout import split_history
from quartercast.queries.accuracy import formula_importance
from quartercast.queries.common_sql import HISTORY_SPLIT
from tests.support import assert_same_rows, connect_duckdb, make_history, collect_tuples


def test_each_repeat_is_an_independent_global_permutation(spark):
    n_rows = 9_000

    def collect_donor_ids(df):
        permuted_df = permute_columns(df, ["id"], ["id"], n_rows, repeats=2, seed=0)
        return np.array(
            collect_tuples(permuted_df.orderBy("repeat", "id").select(col("donor.id")))
        ).reshape(2, n_rows)

    donor_ids = collect_donor_ids(spark.range(n_rows))
    assert (np.sort(donor_ids) == np.arange(n_rows)).all()
    assert np.abs(np.corrcoef([np.arange(n_rows), *donor_ids]) - np.eye(3)).max() < 0.05
    assert (donor_ids == collect_donor_ids(spark.range(n_rows).repartition(3))).all()


def test_permutation_importance_approximates_exact_all_pairs_value(spark, odd_dir):
    with connect_duckdb(odd_dir) as database:
        holdout = database.sql(f"FROM ({HISTORY_SPLIT}) WHERE is_test").df()
    residual = (
        holdout.price
        - sum(weight * holdout[name] for name, weight in BLEND.weights.items())
    ).to_numpy()
    ranked = sorted(
        formula_importance(spark, odd_dir).collect(),
        key=lambda row: row.importance_rank,
    )

    assert ranked == sorted(
        ranked, key=lambda row: (-round(row.importance, 4), row.feature)
    )
    assert len(ranked) == 7
    for row in ranked:
        assert (row.base_mae, row.test_rows) == (
            pytest.approx(np.abs(residual).mean()),
            len(holdout),
        )
        if row.feature not in BLEND.weights:
            assert row.importance == 0
            continue
        effect = BLEND.weights[row.feature] * holdout[row.feature].to_numpy()
        expected = np.abs((residual + effect)[:, None] - effect).mean() - row.base_mae
        assert row.importance == pytest.approx(
            expected, abs=3 * effect.std() / len(effect) ** 0.5
        )


def test_permutation_importance_is_empty_for_empty_holdout(spark):
    assert compute_permutation_importance(
        split_history(make_history(spark, {"A": [1.0]})), BLEND
    ).isEmpty()


def test_shapley_values_equal_mean_marginal_contribution_over_all_permutations(spark):
    rng = random.Random(6)
    df = split_history(
        make_history(
            spark, {name: [rng.uniform(-9, 9) for _ in range(6)] for name in ("A", "")}
        )
    )
    formula = "lag_1 * lag_2 + greatest(lag_1, quarter) * if(region_name <=> 'A', 3, 1)"
    model = SQLTransformer(statement=f"SELECT *, {formula} AS prediction FROM __THIS__")
    baseline = {"lag_1": 0.5, "lag_2": -2.0, "lag_4": 1.0, "quarter": 2.5}

    def predict(row, coalition):
        x = {**baseline, "region_name": None, **{name: row[name] for name in coalition}}
        return x["lag_1"] * x["lag_2"] + max(x["lag_1"], x["quarter"]) * (
            3 if x["region_name"] == "A" else 1
        )

    def marginal_contribution(row, name, order):
        preceding = order[: order.index(name)]
        return predict(row, [*preceding, name]) - predict(row, preceding)

    features = [*baseline, "region_name"]
    expected = [
        (
            row.obs_id,
            name,
            np.mean(
                [
                    marginal_contribution(row, name, order)
                    for order in itertools.permutations(features)
                ]
            ),
        )
        + (predict(row, []), predict(row, features))
        for row in df.collect()
        for name in features
    ]
    assert_same_rows(
        compute_shapley_values(df, model, baseline).drop("region_name", "period_dt"),
        expected,
    )
