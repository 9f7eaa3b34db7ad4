"""DuckDB SQL equivalents of the forecast queries that need no training."""

from quartercast.queries.common_sql import (
    BACKTEST_PAIRS,
    HISTORY_FORECAST,
    OBSERVED_HISTORY,
    QUARTER_PRICES,
    interval_bounds_sql,
    blend_forecast_sql,
    forecast_origins_sql,
    quarter_start_sql,
)
from quartercast.queries.series_sql import GAP_FILLED_PANEL

FORECAST_START_STATE = f"""
SELECT region_name, n_prices, origin_dt AS last_period_dt, {quarter_start_sql("origin_dt", "1")} AS next_period_dt,
    quarter(next_period_dt)::INT AS quarter, lag_1, lag_2, lag_4,
    (lag_4 + lag_3 + lag_2 + lag_1) / 4 AS roll_mean_4, lag_1 / nullif(lag_4, 0) - 1 AS yoy_growth,
    yoy_growth IS NOT NULL AS ready
FROM ({forecast_origins_sql(OBSERVED_HISTORY)})
JOIN (SELECT region_name, count(*) AS n_prices FROM ({OBSERVED_HISTORY}) GROUP BY 1) USING (region_name)"""

FORMULA_FORECAST = f"""
SELECT region_name, step, period_dt, 'All dwellings' AS segment, yhat FROM ({HISTORY_FORECAST})"""

FORECAST_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY region_name, period_dt))::INT AS row_no, period_dt, region_name, segment, yhat
FROM ({FORMULA_FORECAST}) QUALIFY row_no <= 10"""

SCENARIO_FORECASTS = " UNION ALL ".join(
    f"""SELECT {shock} AS shock_percent, region_name, step, period_dt, yhat
    FROM ({blend_forecast_sql(forecast_origins_sql(OBSERVED_HISTORY), f"1 + {shock} / 100")})"""
    for shock in (-20, -10, 0, 10)
)

FORECAST_INTERVALS = f"""
SELECT region_name, step, period_dt, yhat, least(yhat * low, yhat * high) AS yhat_low,
    greatest(yhat * low, yhat * high) AS yhat_high, coalesce(n_pairs, 0) AS n_pairs
FROM ({HISTORY_FORECAST}) LEFT JOIN ({interval_bounds_sql(BACKTEST_PAIRS)}) USING (step)"""

_ORDER_VALUES = f"""
SELECT o_custkey AS region_name, {quarter_start_sql("o_orderdate")} AS period_dt, avg(o_totalprice) AS price
FROM orders WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice) GROUP BY 1, 2"""

ORDER_VALUE_FORECAST = f"""
SELECT region_name AS o_custkey, step, period_dt, yhat
FROM ({blend_forecast_sql(forecast_origins_sql(_ORDER_VALUES, "period_dt"))})"""

SMOOTHING_FORECAST = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT region_name, max(period_dt) AS last_dt, list(price ORDER BY period_dt) AS y
    FROM ({GAP_FILLED_PANEL}) GROUP BY 1 HAVING count(*) >= 8
), walk AS (
    SELECT region_name, 4 AS t, m AS level, (list_avg(y[5:8]) - m) / 4 AS trend,
        [y[1] - m, y[2] - m, y[3] - m, y[4] - m] AS s
    FROM (SELECT *, list_avg(y[1:4]) AS m FROM series)
    UNION ALL
    SELECT region_name, t + 1, n, 0.1e0 * (n - level) + 0.9e0 * trend,
        list_append(s, 0.3e0 * (y[t + 1] - n) + 0.7e0 * s[t - 3])
    FROM (
        SELECT *, 0.5e0 * (y[t + 1] - s[t - 3]) + 0.5e0 * (level + trend) AS n
        FROM walk JOIN series USING (region_name) WHERE t < len(y)
    )
), steps AS (
    SELECT *, unnest(range(1, 13))::INT AS step FROM walk JOIN series USING (region_name) WHERE t = len(y)
)
SELECT region_name, step, {quarter_start_sql("last_dt", "step")} AS period_dt,
    level + step * trend + s[t - 3 + (step - 1) % 4] AS yhat
FROM steps"""

REGION_TREND_FORECAST = f"""
WITH points AS (
    SELECT *, quarter(period_dt) AS season, date_diff('quarter', DATE '2000-01-01', period_dt) AS t,
        ln(price) AS y
    FROM ({QUARTER_PRICES}) WHERE price > 0
), centres AS (
    SELECT region_name, season, avg(t) AS mean_t, avg(y) AS mean_y FROM points GROUP BY 1, 2
), fits AS (
    SELECT region_name, count(*)::INT AS n_prices, max(period_dt) AS last_dt, max(t) AS last_t,
        regr_slope(y - mean_y, t - mean_t) AS slope, unnest(range(1, 13))::INT AS step
    FROM points JOIN centres USING (region_name, season)
    GROUP BY 1 HAVING count(*) >= 8 AND count(DISTINCT season) = 4
), steps AS (
    SELECT *, {quarter_start_sql("last_dt", "step")} AS period_dt, quarter(period_dt) AS season FROM fits
)
SELECT region_name, step, period_dt, n_prices, exp(4 * slope) AS yearly_factor,
    exp(mean_y + slope * (last_t + step - mean_t)) AS yhat
FROM steps JOIN centres USING (region_name, season)"""

REPORT_REGION_CHOICE = f"""
WITH available AS (SELECT DISTINCT region_name FROM ({OBSERVED_HISTORY}))
SELECT *, CASE WHEN matched THEN wanted_region ELSE (SELECT min(region_name) FROM available) END AS chosen_region
FROM (
    SELECT request_id, wanted_region,
        coalesce(wanted_region <> '' AND wanted_region IN (FROM available), false) AS matched
    FROM report_requests
)"""

HISTORY_WITH_FORECAST = f"""
WITH points AS (
    SELECT region_name, 'history' AS kind, period_dt, obs_id, price FROM ({OBSERVED_HISTORY})
    UNION ALL
    SELECT region_name, 'forecast', period_dt, step, yhat FROM ({HISTORY_FORECAST})
)
SELECT region_name, row_number() OVER (PARTITION BY region_name ORDER BY kind DESC, period_dt, obs_id) AS point_no,
    kind, period_dt, price
FROM points WHERE region_name IN (SELECT chosen_region FROM ({REPORT_REGION_CHOICE}))"""
