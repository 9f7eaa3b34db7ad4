import math

import pytest
from pyspark.sql.functions import col

from quartercast.config import FeatureSpec
from quartercast.operators.evaluation import compute_baseline_errors, split_count_exprs
from quartercast.operators.features import (
    FEATURES,
    LEAK_FREE_FEATURES,
    add_calendar_features,
    add_time_features,
)
from quartercast.operators.holdout import split_features, split_history
from quartercast.panel import Panel
from tests.support import (
    HISTORY_SCHEMA,
    assert_same_rows,
    make_history,
    quarter,
    table,
    collect_tuples,
)


def test_time_features_for_increasing_series(spark):
    history = make_history(
        spark, {"A": [100.0, 110.0, 120.0, 130.0, 140.0, 150.0], "B": [1.0] * 6}
    )
    assert_same_rows(
        add_time_features(history)
        .filter("region_name = 'A'")
        .select("price", *FEATURES),
        [
            (100.0, None, None, None, None, None, 1),
            (110.0, 100.0, None, None, None, None, 2),
            (120.0, 110.0, 100.0, None, None, None, 3),
            (130.0, 120.0, 110.0, None, None, None, 4),
            (140.0, 130.0, 120.0, 100.0, 115.0, 0.4, 1),
            (150.0, 140.0, 130.0, 110.0, 125.0, 4 / 11, 2),
        ],
    )


def test_lags_skip_missing_prices_and_growth_is_null_for_zero_denominator(spark):
    features = add_time_features(
        make_history(spark, {"A": [0.0, 2.0, None, 3.0, math.nan, 4.0, 5.0]})
    )
    assert features.count() == 5
    assert collect_tuples(features.filter("price = 5").select(*FEATURES)) == [
        (4.0, 3.0, 0.0, 2.25, None, 3)
    ]


def test_window_features_are_null_for_null_region(spark):
    features = add_time_features(make_history(spark, {None: [1.0] * 6}))
    assert collect_tuples(features.select(*FEATURES[:-1])) == [(None,) * 5] * 6


def test_columns_lags_and_rolling_window_are_configurable(spark):
    rows = [
        (shop, "tea", quarter(t), 10 * shop + t) for shop in (1, 2) for t in range(4)
    ]
    sales = table(spark, rows, "shop int, item string, day date, sold int")
    features = add_time_features(
        sales,
        Panel(("shop", "item"), "day", "sold", ()),
        FeatureSpec((3,), mean_over=2),
    )
    latest_df = features.filter(col("day") == quarter(3)).select(
        "shop", "lag_3", "roll_mean_2"
    )
    assert_same_rows(latest_df, [(1, 10.0, 11.5), (2, 20.0, 21.5)])


def test_calendar_features_do_not_leak_current_or_future_prices(spark):
    history = make_history(
        spark,
        {"A": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "B": [1.0, 2.0, 3.0, 4.0, 50.0, 60.0]},
    )
    actual = (
        add_calendar_features(history)
        .filter(col("period_dt") == quarter(4))
        .select(*LEAK_FREE_FEATURES)
    )
    assert collect_tuples(actual) == [(4.0, 3.0, 1.0, 2.5, 3.0, 1)] * 2


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="period_dt, price$"):
        add_time_features(make_history(spark, {}).drop("price", "period_dt"))


def test_short_series_fill_holdout_before_training_set(spark):
    history = make_history(
        spark, {str(length): [1.0] * length for length in (3, 4, 5, 8, 9)}
    )
    counts = split_history(history).groupBy("region_name").agg(*split_count_exprs())
    assert_same_rows(counts, [("5", 0, 1), ("8", 0, 4), ("9", 1, 4)])


def test_recency_rank_breaks_date_ties_by_load_order(spark):
    history = table(
        spark, [(n, "A", quarter(min(n, 5)), 1.0) for n in range(8)], HISTORY_SCHEMA
    )
    assert_same_rows(
        split_history(history).select("obs_id", "rank_desc"),
        [(5, 1), (6, 2), (7, 3), (4, 4)],
    )
    assert_same_rows(split_features(add_time_features(history)), split_history(history))


def test_baseline_errors_are_null_for_empty_holdout(spark):
    assert collect_tuples(
        compute_baseline_errors(split_history(make_history(spark, {"A": [1.0]})))
    ) == [(0, 0, None, None, None)]
