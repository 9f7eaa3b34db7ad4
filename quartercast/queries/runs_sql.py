"""DuckDB SQL equivalent of the forecast run that needs no training."""

from quartercast.queries.common_sql import (
    EXTRACT_HISTORY,
    blend_forecast_sql,
    forecast_origins_sql,
)

FORECAST_RUN_RESTART = f"""
SELECT region_name, step, period_dt, 'All dwellings' AS segment, yhat
FROM ({blend_forecast_sql(forecast_origins_sql(EXTRACT_HISTORY, "period_dt, row_id"))})"""
