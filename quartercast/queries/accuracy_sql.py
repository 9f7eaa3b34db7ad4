"""DuckDB SQL equivalents of the accuracy queries."""

from quartercast.queries.common_sql import (
    BACKTEST_PAIRS,
    DEDUPLICATED_ISSUED_FORECASTS,
    HISTORY_SPLIT,
    OBSERVED_HISTORY,
    QUARTER_PRICES,
    interval_bounds_sql,
    errors,
    forecast_origins_sql,
)

BASELINE_METRICS = f"""
WITH split AS ({HISTORY_SPLIT})
SELECT (SELECT count(*) FROM split WHERE NOT is_test) AS train_rows, count(*) AS test_rows,
    {errors("price", "lag_1", "baseline_")}
FROM split WHERE is_test"""

FORMULA_SCORES = f"""
SELECT obs_id, region_name, period_dt, price, is_test,
    0.5e0 * lag_1 + 0.25e0 * lag_4 + 0.25e0 * roll_mean_4 + 1000 * yoy_growth + 10 * quarter AS prediction,
    lag_1 AS baseline
FROM ({HISTORY_SPLIT})"""

REGION_ERRORS = f"""
SELECT region_name, count(*) AS test_rows, {errors("price", "prediction")},
    avg(abs(price - baseline)) AS baseline_mae, mae / nullif(baseline_mae, 0) AS relative_mae
FROM ({FORMULA_SCORES}) WHERE is_test GROUP BY 1"""

ROLLING_BACKTEST = f"""
SELECT origin_dt, step, count(*) AS n_pairs, {errors("actual", "yhat")},
    avg(abs(actual - baseline)) AS baseline_mae
FROM ({BACKTEST_PAIRS}) GROUP BY 1, 2"""

INTERVAL_COVERAGE = f"""
WITH pairs AS (
    SELECT *, (SELECT max(period_dt) - INTERVAL 3 YEAR FROM ({QUARTER_PRICES})) AS cutoff FROM ({BACKTEST_PAIRS})
), banded AS (
    SELECT *, actual < least(yhat * low, yhat * high) AS below, actual > greatest(yhat * low, yhat * high) AS above
    FROM pairs JOIN ({interval_bounds_sql("FROM pairs WHERE period_dt <= cutoff")}) USING (step) WHERE origin_dt >= cutoff
)
SELECT step, n_pairs, count(*) AS n_checked, avg(below::INT) AS share_below,
    avg((NOT below AND NOT above)::INT) AS share_inside, avg(above::INT) AS share_above
FROM banded GROUP BY 1, 2"""

CANDIDATE_CHAMPIONS = f"""
WITH misses AS (
    SELECT *, rule.model_name, abs(price - (
        rule.intercept + rule.w_lag_1 * lag_1 + rule.w_lag_2 * lag_2 + rule.w_lag_4 * lag_4
        + rule.w_roll_mean_4 * roll_mean_4 + rule.w_yoy_growth * yoy_growth + rule.w_quarter * quarter
    )) AS miss
    FROM (
        SELECT *, unnest((SELECT list(candidate_models) FROM candidate_models)) AS rule FROM ({HISTORY_SPLIT})
    )
), tied AS (
    SELECT region_name, model_name, count(*) FILTER (NOT is_test) AS train_rows,
        avg(miss) FILTER (NOT is_test) AS train_mae, avg(miss) FILTER (is_test) AS test_mae,
        avg(abs(price - lag_1)) FILTER (is_test) AS baseline_mae
    FROM misses GROUP BY 1, 2 QUALIFY train_mae <= min(train_mae) OVER (PARTITION BY region_name) + 1e-6
)
SELECT * FROM tied QUALIFY model_name = min(model_name) OVER (PARTITION BY region_name)"""

EXTRAPOLATION_RISK = f"""
WITH training AS (SELECT price FROM ({HISTORY_SPLIT}) WHERE NOT is_test), counted AS (
    SELECT region_name, lag_1 AS last_price,
        (SELECT count(*) FROM training WHERE price < lag_1) AS n_below,
        (SELECT count(*) FROM training WHERE price > lag_1) AS n_above
    FROM ({forecast_origins_sql(OBSERVED_HISTORY)})
)
SELECT *, n_below < 20 OR n_above < 20 AS at_edge FROM counted"""

ISSUED_FORECAST_ACCURACY = f"""
SELECT issued_on, date_diff('quarter', issued_on, period_dt)::INT AS quarters_ahead, count(*) AS n_forecasts,
    count(price) AS n_matched, avg(issued_price - price) AS bias, {errors("price", "issued_price")}
FROM ({DEDUPLICATED_ISSUED_FORECASTS}) LEFT JOIN ({QUARTER_PRICES}) USING (region_name, period_dt) GROUP BY 1, 2"""
