"""DuckDB SQL equivalents of the pipeline step queries."""

from quartercast.queries.common_sql import (
    CLEANED_CELLS,
    HISTORY_FEATURES,
    HISTORY_SPLIT,
    LOADED_EXTRACT,
    OBSERVED_HISTORY,
    TEXT_COLUMNS,
    date,
    number,
    forecast_origins_sql,
    quarter_start_sql,
    trim_sql,
)
from quartercast.queries.forecasts_sql import FORECAST_START_STATE
from quartercast.queries.series_sql import REGION_SLOTS

_EMPTY_TO_NULL_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}" for name in ("source_file", *TEXT_COLUMNS)
)

CSV_ROUND_TRIP = (
    f"SELECT row_id::VARCHAR AS row_id, {_EMPTY_TO_NULL_COLUMNS} FROM price_extract"
)

TRIM_STRINGS = f"""
SELECT row_id, source_file, {", ".join(f"{trim_sql(name)} AS {name}" for name in TEXT_COLUMNS)} FROM price_extract"""

NULL_MARKERS = CLEANED_CELLS

PARSE_DAYFIRST_DATE = (
    f"SELECT row_id, {date('period_dt')} AS period_dt FROM ({CLEANED_CELLS})"
)

COERCE_NUMERIC = f"""
SELECT row_id, {number("all_price")} AS all_price, {number("all_advance")} AS all_advance,
    {number("all_income")} AS all_income
FROM ({CLEANED_CELLS})"""

SELECT_SEGMENT = f"""
SELECT row_id, period_dt, period_label, region_name, region_code, all_price AS price, 'All dwellings' AS segment
FROM ({LOADED_EXTRACT})"""

DROP_MISSING_TARGET = "SELECT * FROM price_history WHERE isfinite(price)"

SORT_PANEL = (
    "SELECT * FROM price_history ORDER BY region_name NULLS LAST, period_dt, obs_id"
)

COMPLETE_CASES = f"SELECT * FROM ({HISTORY_FEATURES}) WHERE yoy_growth IS NOT NULL"

ONE_HOT_ENCODE = f"""
SELECT obs_id, region_name, is_test, slot FROM ({HISTORY_SPLIT}) LEFT JOIN ({REGION_SLOTS}) USING (region_name)"""

NAIVE_BASELINE = f"""
SELECT region_name, period_dt, obs_id, price, lag_1 AS baseline FROM ({HISTORY_SPLIT}) WHERE is_test"""

FORECAST_ORIGIN = forecast_origins_sql(OBSERVED_HISTORY)

FUTURE_QUARTERS = f"""
SELECT region_name, step, {quarter_start_sql("origin_dt", "step")} AS period_dt
FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM ({FORECAST_ORIGIN}))"""

FORECAST_GUARD = f"""
SELECT region_name, next_period_dt, lag_1, lag_2, lag_4, roll_mean_4, yoy_growth, quarter
FROM ({FORECAST_START_STATE}) WHERE ready"""
