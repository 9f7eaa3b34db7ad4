"""Check the physical plan properties that performance on large tables depends on."""

import re

import pytest

from quartercast.operators import ordered
from quartercast.operators.features import add_time_features, sort_by_series
from quartercast.queries import accuracy, extracts, forecasts, series
from quartercast.queries.common import read_price_history
from quartercast.workspace import materialize
from tests.support import plan_of, settings, collect_tuples

JIT_MAX_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (extracts.extract_load, 0),
        (extracts.csv_header_check, 0),
        (extracts.segment_history, 0),
        (series.holdout_split, 1),
        (series.lag_correlations, 1),
        (accuracy.region_errors, 1),
        (accuracy.candidate_champions, 1),
        (forecasts.formula_forecast, 1),
        (series.seasonal_adjustment, 2),
        (forecasts.smoothing_forecast, 2),
        (accuracy.rolling_backtest, 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, odd_dir, query, n_shuffles
):
    plan = plan_of(query(spark, odd_dir))
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_forecast_prunes_columns_and_limits_rows_before_shuffle(spark, odd_dir):
    pre_shuffle_plan = plan_of(forecasts.formula_forecast(spark, odd_dir)).split(
        "Exchange "
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert (
        "ReadSchema: struct<obs_id:bigint,period_dt:date,region_name:string,price:double>"
        in pre_shuffle_plan
    )


@pytest.mark.parametrize(
    "query", [forecasts.formula_forecast, accuracy.rolling_backtest]
)
def test_forecast_codegen_stays_under_jit_method_size_limit(spark, odd_dir, query):
    df = query(spark, odd_dir)
    df.collect()
    codegen_output = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_MAX_METHOD_BYTES
    )


def test_sorted_features_avoid_second_full_shuffle(spark, odd_dir, at_any_size):
    history = read_price_history(spark, odd_dir)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sorted_df = add_time_features(history, sort=True)
        assert "Exchange" not in plan_of(sorted_df).split("Window [")[0]
        assert collect_tuples(sorted_df) == collect_tuples(
            sort_by_series(add_time_features(history))
        )


def test_region_filter_is_pushed_down_through_features(spark, odd_dir):
    features = add_time_features(read_price_history(spark, odd_dir)).where(
        "region_name = 'Hot'"
    )
    assert "EqualTo(region_name,Hot)" in plan_of(features)


def test_boundary_row_scan_is_filtered_to_split_regions(spark, odd_dir, as_if_huge):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(add_time_features(read_price_history(spark, odd_dir)))
    assert re.search(r"PushedFilters: .*\(region_name,.*Hot", plan)


def test_holdout_split_computes_lags_once_for_skewed_series(
    spark, odd_dir, as_if_huge, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        ordered, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    rank_plan, (lag_plan,) = plan_of(series.holdout_split(spark, odd_dir)), map(
        plan_of, captured_dfs
    )
    # The full input and the boundary rows are each scanned and shuffled once. After that, only subtotals are shuffled.
    assert (lag_plan.count("FileScan"), len(re.findall(r"\bExchange ", lag_plan))) == (
        2,
        2,
    )
    assert (
        rank_plan.count("FileScan"),
        len(re.findall(r"\bExchange ", rank_plan)),
    ) == (2, 2)
    assert (
        "lag(" not in rank_plan
        and "Exchange" not in rank_plan.split("BroadcastExchange")[0]
    )
