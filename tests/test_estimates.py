"""Compare approximate and model-fitting queries against exact reference computations."""

import random

import numpy as np
import pytest

from quartercast.models.clusters import CHANGE_COLUMNS, assign_clusters
from quartercast.models.linear import fit_least_squares, least_squares_summary
from quartercast.operators.evaluation import compute_feature_drift
from quartercast.operators.features import FEATURES
from quartercast.operators.holdout import split_history
from quartercast.queries.accuracy import (
    error_percentiles,
    feature_drift,
    linear_model_fit,
)
from quartercast.queries.accuracy_sql import FORMULA_SCORES
from quartercast.queries.areas import median_price_panel
from quartercast.queries.common_sql import (
    HISTORY_SPLIT,
    VALID_COMPLETIONS,
    quarter_start_sql,
)
from quartercast.queries.series import region_clusters
from quartercast.queries.series_sql import SEASONAL_PROFILES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_history,
    table,
    collect_tuples,
)


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir, data_root) -> str:
    """Return the path to the edge-case dataset or to one with groups large enough to trigger sketch compression."""
    return odd_dir if request.param == "odd" else str(data_root / request.param)


@pytest.fixture
def database(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


def assert_near_rank(estimates, probabilities, values, slack: float) -> None:
    values = np.sort(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        ranks = np.flatnonzero(np.isclose(values, estimate, rtol=1e-12, atol=0)) + 1
        assert (
            np.abs(ranks - probability * len(values)).min() <= slack * len(values) + 1
        )


def test_error_percentiles(spark, data_dir, database):
    sql = f"""
        SELECT predictor, {quarter_start_sql("period_dt")}, list(abs((price - guess) / price))
        FROM ({FORMULA_SCORES}) UNPIVOT (guess FOR predictor IN (prediction AS model, baseline))
        WHERE price <> 0 GROUP BY 1, 2"""
    errors = {
        (predictor, period): values
        for predictor, period, values in database.sql(sql).fetchall()
    }
    for predictor, period, n_rows, *estimates, max_error in collect_tuples(
        error_percentiles(spark, data_dir)
    ):
        values = errors.pop((predictor, period))
        assert (n_rows, max_error) == (len(values), pytest.approx(max(values)))
        assert_near_rank(estimates, [0.5, 0.9, 0.99], values, slack=0.005)
    assert not errors


def test_median_price_panel(spark, data_dir, database):
    sql = f"SELECT region_code, period_dt, list(price) FROM ({VALID_COMPLETIONS}) GROUP BY 1, 2"
    prices = {
        (region_code, period): values
        for region_code, period, values in database.sql(sql).fetchall()
    }
    for region_code, period, count, *estimates in collect_tuples(
        median_price_panel(spark, data_dir)
    ):
        values = prices.pop((region_code, period))
        assert count == len(values)
        assert_near_rank(estimates, [0.25, 0.5, 0.75], values, slack=0.01)
    assert not prices


def test_feature_drift(spark, data_dir, database):
    split_pdf = database.sql(HISTORY_SPLIT).df()
    drift = {
        feature: stats
        for feature, *stats in collect_tuples(feature_drift(spark, data_dir))
    }
    assert set(drift) == set(FEATURES)
    for feature, (*summary, ks_statistic) in drift.items():
        samples = [
            np.sort(split_pdf[feature][split_pdf.is_test == is_test])
            for is_test in (False, True)
        ]
        train_cdf, test_cdf = (
            np.searchsorted(sample, split_pdf[feature], "right") / len(sample)
            for sample in samples
        )
        assert summary == pytest.approx([*map(len, samples), *map(np.mean, samples)])
        assert ks_statistic == pytest.approx(
            np.abs(train_cdf - test_cdf).max(), abs=0.005
        )


def test_drift_is_null_without_training_rows(spark):
    drift = compute_feature_drift(
        split_history(make_history(spark, {"A": [2.0] * 5})), ["lag_1"]
    )
    assert collect_tuples(drift) == [("lag_1", 0, 1, None, 2.0, None)]


def test_drift_lists_all_features_for_empty_input(spark):
    drift = compute_feature_drift(split_history(make_history(spark, {})))
    assert sorted(collect_tuples(drift)) == [
        (name, 0, 0, None, None, None) for name in sorted(FEATURES)
    ]


def test_linear_model_fit(spark, data_dir, database):
    split_pdf = database.sql(HISTORY_SPLIT).df().assign(intercept=1.0)
    terms = ["intercept", *FEATURES]
    is_test = split_pdf.is_test.to_numpy(bool)
    design_matrix = split_pdf[terms].to_numpy(float)
    prices = split_pdf.price.to_numpy(float)
    coefficients = np.linalg.lstsq(
        design_matrix[~is_test], prices[~is_test], rcond=1e-15
    )[0]
    residuals = prices - design_matrix @ coefficients
    metrics = [
        (~is_test).sum(),
        np.sqrt(np.mean(residuals[~is_test] ** 2)),
        np.abs(residuals[is_test]).mean(),
    ]
    actual = {
        term: stats
        for term, *stats in collect_tuples(linear_model_fit(spark, data_dir))
    }
    assert actual == {
        term: pytest.approx([value, *metrics])
        for term, value in zip(terms, coefficients)
    }


def test_least_squares_handles_collinear_and_constant_features(spark):
    points = [(x, 2 * x + 1, 0.1, 3 * x + 7) for x in map(float, range(30))]
    df = table(spark, points, "a double, b double, flat double, y double")
    scored_df = fit_least_squares(df, "y", ["a", "b", "flat"]).transform(df)
    assert all(
        y == pytest.approx(prediction)
        for y, prediction in collect_tuples(scored_df.select("y", "prediction"))
    )


def test_least_squares_summary_is_empty_without_training_rows(spark):
    assert least_squares_summary(
        split_history(make_history(spark, {"A": [2.0] * 5}))
    ).isEmpty()


def test_region_clusters(spark, data_dir):
    clustered_df = region_clusters(spark, data_dir)
    assert_matches_sql(clustered_df.drop("cluster_id"), SEASONAL_PROFILES, data_dir)
    pdf = clustered_df.toArrow().to_pandas()
    points = pdf[list(CHANGE_COLUMNS)].to_numpy()
    centroids = pdf.groupby("cluster_id")[list(CHANGE_COLUMNS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest_cluster = np.linalg.norm(
        points[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == pdf.cluster_id).mean() >= 0.95


@pytest.mark.parametrize(
    ("points", "n_clusters"),
    [
        ([], 0),
        ([1.0] * 9, 1),
        ([0.0, 1.0, 2.0], 3),
        ([0.0] * 500 + [1e-9, 1e-6, 1e-3, 1.0], 5),
    ],
)
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, points, n_clusters):
    df = table(
        spark, [(x,) for x in random.Random(0).sample(points, len(points))], "x double"
    )
    assert (
        assign_clusters(df, ["x"]).select("cluster_id").distinct().count() == n_clusters
    )
