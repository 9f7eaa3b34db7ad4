"""DuckDB SQL equivalents of the area queries."""

from quartercast.queries.common_sql import (
    HISTORY_FORECAST,
    QUARTER_PRICES,
    VALID_COMPLETIONS,
    blend_forecast_sql,
    forecast_origins_sql,
    quarter_start_sql,
)

COMPLETIONS_TO_EXTRACT = f"""
SELECT region_code, period_dt, printf('%04d Q%d', year(period_dt), quarter(period_dt)) AS period_label,
    region_name, count(*) AS n_completions, avg(price) AS all_price, avg(advance) AS all_advance,
    avg(income) AS all_income, avg(price) FILTER (is_new) AS new_price,
    avg(price) FILTER (NOT is_new) AS resale_price, avg(price) FILTER (is_first_buyer) AS first_buyer_price
FROM ({VALID_COMPLETIONS}) JOIN area_register USING (region_code) GROUP BY ALL"""

LINKED_SERIES = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT region_name, region_code FROM price_history WHERE region_name IS NOT NULL
), reach AS (
    SELECT region_name, region_name AS reached FROM uses
    UNION
    SELECT reach.region_name, onward.region_name
    FROM reach JOIN uses via ON via.region_name = reached JOIN uses onward USING (region_code)
), members AS (
    SELECT region_name, min(reached) AS root FROM reach GROUP BY 1
), described AS (
    SELECT root, first(region_name ORDER BY period_dt DESC, obs_id DESC) AS current_name,
        count(DISTINCT region_name) AS n_names, count(DISTINCT region_code) AS n_codes, count(*) AS n_rows
    FROM price_history JOIN members USING (region_name) GROUP BY 1
)
SELECT region_name, current_name, n_names, n_codes, n_rows FROM members JOIN described USING (root)"""

_LINKED_PRICES = f"""
SELECT current_name AS region_name, {quarter_start_sql("period_dt")} AS period_dt, arg_max(price, obs_id) AS price
FROM price_history JOIN ({LINKED_SERIES}) USING (region_name) WHERE isfinite(price) GROUP BY 1, 2"""

LINKED_SERIES_FORECAST = f"""
SELECT region_name, step, period_dt, yhat FROM ({blend_forecast_sql(forecast_origins_sql(_LINKED_PRICES, "period_dt"))})"""

FORECAST_ROLLUP = f"""
WITH RECURSIVE own AS (
    SELECT * FROM area_register JOIN ({HISTORY_FORECAST}) USING (region_name)
), above AS (
    SELECT region_code AS leaf, parent_code AS ancestor FROM area_register area
    WHERE dwellings > 0 AND NOT EXISTS (FROM area_register child WHERE child.parent_code = area.region_code)
    UNION
    SELECT leaf, parent_code FROM above JOIN area_register ON region_code = ancestor
), rolled AS (
    SELECT ancestor AS region_code, period_dt, count(*) AS n_leaves,
        sum(yhat * dwellings) / sum(dwellings) AS rolled_yhat
    FROM above JOIN own ON own.region_code = leaf GROUP BY 1, 2
)
SELECT region_code, period_dt, area.area_level, n_leaves, rolled_yhat, yhat AS own_yhat
FROM rolled JOIN area_register area USING (region_code) LEFT JOIN own USING (region_code, period_dt)"""

SHORT_SERIES_FORECAST = f"""
WITH RECURSIVE forecast AS ({HISTORY_FORECAST}), prices AS ({QUARTER_PRICES}), paths AS (
    SELECT region_code AS donor_code, period_dt, price
    FROM (FROM prices UNION ALL SELECT region_name, period_dt, yhat FROM forecast)
    JOIN area_register USING (region_name) WHERE price > 0
), short AS (
    SELECT region_code, parent_code, max(period_dt) AS origin_dt, arg_max(price, period_dt) AS last_price
    FROM area_register JOIN prices USING (region_name) ANTI JOIN forecast USING (region_name)
    WHERE price > 0 GROUP BY ALL
), above AS (
    SELECT region_code AS area, origin_dt, parent_code AS donor_code, [region_code] AS visited FROM short
    UNION ALL
    SELECT area, origin_dt, parent_code, list_append(visited, donor_code)
    FROM above JOIN area_register ON region_code = donor_code WHERE NOT list_contains(visited, donor_code)
), donors AS (
    SELECT area AS region_code, donor_code, list(price ORDER BY period_dt) AS path
    FROM above JOIN paths USING (donor_code) WHERE period_dt BETWEEN origin_dt AND {quarter_start_sql("origin_dt", "12")}
    GROUP BY area, donor_code, visited HAVING count(*) = 13
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY len(visited)) = 1
)
SELECT region_code, step::INT AS step, {quarter_start_sql("origin_dt", "step")} AS period_dt, last_price, donor_code,
    coalesce(last_price * path[step + 1] / path[1], last_price) AS yhat
FROM short LEFT JOIN donors USING (region_code), range(1, 13) steps(step)"""

LOAN_BOOK_PROJECTION = f"""
WITH loans AS (
    SELECT region_code, loan.region_name, completed_on, loan.price, advance, known.price AS base
    FROM (FROM ({VALID_COMPLETIONS}) JOIN area_register USING (region_code) WHERE advance > 0) loan
    ASOF JOIN (FROM ({QUARTER_PRICES}) WHERE price > 0) known
        ON known.region_name = loan.region_name AND completed_on >= known.period_dt
), revalued AS (
    SELECT *, price * yhat / base AS worth
    FROM loans JOIN ({HISTORY_FORECAST}) USING (region_name) WHERE period_dt > completed_on
)
SELECT region_code, step, period_dt, count(*) AS n_loans, try_cast(sum(advance) AS BIGINT) AS total_advance,
    sum(worth) AS total_value, count(*) FILTER (advance > worth) AS n_underwater,
    sum(greatest(advance - worth, 0)) AS shortfall
FROM revalued GROUP BY ALL"""
