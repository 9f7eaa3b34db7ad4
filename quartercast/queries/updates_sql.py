"""DuckDB SQL equivalents of the update queries, each expressed as a full rebuild."""

from quartercast.queries.common_sql import (
    LATEST_REVISIONS,
    EXTRACT_HISTORY,
    DEDUPLICATED_ISSUED_FORECASTS,
    QUARTER_PRICES,
    VALID_REVISIONS,
    blend_forecast_sql,
    time_features_sql,
    forecast_origins_sql,
    quarter_start_sql,
)

EXTRACT_MERGE = f"""
WITH incoming AS (
    SELECT region_name, {quarter_start_sql("period_dt")} AS period_dt, arg_max(price, row_id) AS price
    FROM ({EXTRACT_HISTORY}) WHERE region_name IS NOT NULL GROUP BY 1, 2
)
SELECT region_name, period_dt, coalesce(incoming.price, stored.price) AS price, stored.price AS old_price,
    CASE WHEN stored.price IS NULL THEN 'inserted' WHEN incoming.price <> stored.price THEN 'updated'
        ELSE 'kept' END AS outcome
FROM ({QUARTER_PRICES}) stored FULL JOIN incoming USING (region_name, period_dt)"""

REVISION_MERGE = f"""
SELECT region_name, period_dt, coalesce(revision.price, stored.price) AS price, revision_id
FROM ({QUARTER_PRICES}) stored FULL JOIN ({LATEST_REVISIONS}) revision USING (region_name, period_dt)
WHERE withdrawn IS NOT TRUE"""

FEATURES_REFRESH = time_features_sql(
    f"SELECT * EXCLUDE (revision_id) FROM ({REVISION_MERGE})", "period_dt"
)

FORECAST_REFRESH = f"""
SELECT region_name, renewed.step, period_dt, renewed.yhat, earlier.yhat AS old_yhat,
    region_name IN (SELECT region_name FROM ({VALID_REVISIONS})) AS refreshed
FROM ({blend_forecast_sql(forecast_origins_sql(REVISION_MERGE, "period_dt"))}) renewed
LEFT JOIN ({blend_forecast_sql(forecast_origins_sql(QUARTER_PRICES, "period_dt"))}) earlier USING (region_name, period_dt)"""

PRICE_VERSIONS = f"""
SELECT revision_id, region_name, period_dt, row_number() OVER figure AS version_no,
    CASE WHEN NOT withdrawn THEN price END AS price, published_at AS valid_from,
    lead(published_at) OVER figure AS valid_to, valid_to IS NULL AND NOT withdrawn AS is_current
FROM ({VALID_REVISIONS})
WINDOW figure AS (PARTITION BY region_name, period_dt ORDER BY published_at, revision_id)"""

_POINT_IN_TIME_LAGS = ", ".join(f"""(
    SELECT CASE WHEN NOT known.withdrawn THEN known.price END FROM usable known
    WHERE known.region_name = release.region_name AND known.published_at < release.published_at
        AND known.period_dt = {quarter_start_sql("release.period_dt", f"-{lag}")}
    ORDER BY known.published_at DESC, known.revision_id DESC LIMIT 1
    ) AS lag_{lag}""" for lag in (1, 2, 4))

AS_KNOWN_LAGS = f"""
WITH usable AS ({VALID_REVISIONS}), releases AS (
    SELECT * FROM usable WHERE NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY region_name, period_dt ORDER BY published_at, revision_id) = 1
)
SELECT region_name, period_dt, revision_id, price, {_POINT_IN_TIME_LAGS} FROM releases release"""

REVISION_SIZES = f"""
WITH ends AS (
    SELECT period_dt, first(price ORDER BY version_no) AS released, max(price) FILTER (is_current) AS final
    FROM ({PRICE_VERSIONS}) WHERE price IS NOT NULL GROUP BY region_name, period_dt
)
SELECT period_dt, count(*) AS n_released, count(*) FILTER (final <> released) AS n_changed,
    count(*) - count(final) AS n_withdrawn, avg(final / nullif(released, 0) - 1) AS mean_change,
    avg(abs(final / nullif(released, 0) - 1)) AS mean_absolute_change
FROM ends GROUP BY 1"""

ISSUED_FORECAST_UPSERT = f"""
SELECT region_name, period_dt, issued_on, issued_price, lag(issued_on) OVER figure AS previous_issued_on,
    lag(issued_price) OVER figure AS previous_price, count(*) OVER figure AS n_issues
FROM ({DEDUPLICATED_ISSUED_FORECASTS})
WINDOW figure AS (PARTITION BY region_name, period_dt ORDER BY issued_on)
QUALIFY lead(issued_on) OVER figure IS NULL"""
