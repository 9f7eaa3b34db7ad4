"""DuckDB SQL equivalents of the streaming queries' final tables, computed in batch over the full feed."""

from quartercast.queries.common_sql import (
    LATEST_REVISIONS,
    VALID_COMPLETIONS,
    VALID_REVISIONS,
    blend_forecast_sql,
    forecast_origins_sql,
    quarter_start_sql,
)

STREAM_CURRENT_PRICES = f"""
SELECT region_name, period_dt, price, revision_id FROM ({LATEST_REVISIONS}) WHERE NOT withdrawn"""

STREAM_FORECAST_UPDATE = blend_forecast_sql(
    forecast_origins_sql(STREAM_CURRENT_PRICES, "period_dt")
)

STREAM_FORECAST_ERRORS = f"""
SELECT revision_id, revision.region_name, revision.period_dt, price, forecast_id, issued_price,
    issued_price - price AS error, 10 * abs(issued_price - price) > abs(price) AS alert
FROM ({VALID_REVISIONS}) revision JOIN issued_forecasts issued
    ON issued.region_name = revision.region_name AND {quarter_start_sql("issued.period_dt")} = revision.period_dt
    AND issued_on < published_at::DATE
WHERE NOT withdrawn
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY issued_on DESC, forecast_id DESC) = 1"""

STREAM_QUARTER_AVERAGES = f"""
SELECT region_code, period_dt, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
    avg(price) FILTER (on_time) AS mean_price, avg(advance) FILTER (on_time) AS mean_advance,
    avg(income) FILTER (on_time) AS mean_income
FROM (
    SELECT *, reported_at < {quarter_start_sql("period_dt", "1")} + INTERVAL 90 DAY AS on_time
    FROM ({VALID_COMPLETIONS})
) GROUP BY 1, 2"""
