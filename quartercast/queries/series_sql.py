"""DuckDB SQL equivalents of the series queries."""

from quartercast.queries.common_sql import (
    HISTORY_FEATURES,
    HISTORY_SPLIT,
    OBSERVED_HISTORY,
    QUARTER_PRICES,
    quarter_start_sql,
)


def _quarter_grid_sql(prices_sql: str) -> str:
    return f"""
    WITH prices AS ({prices_sql}), grid AS (
        SELECT region_name,
            unnest(generate_series(min(period_dt), max(period_dt), INTERVAL 3 MONTH))::DATE AS period_dt
        FROM prices GROUP BY 1
    )
    SELECT grid.*, earlier.period_dt AS from_dt, earlier.price AS from_price,
        later.period_dt AS to_dt, later.price AS to_price
    FROM grid
    ASOF JOIN prices earlier ON grid.region_name = earlier.region_name AND grid.period_dt >= earlier.period_dt
    ASOF JOIN prices later ON grid.region_name = later.region_name AND grid.period_dt <= later.period_dt"""


def _fill_gaps_sql(prices_sql: str) -> str:
    return f"""
    SELECT region_name, period_dt,
        CASE WHEN from_dt = to_dt THEN from_price ELSE from_price + (to_price - from_price)
            * date_diff('quarter', from_dt, period_dt) / date_diff('quarter', from_dt, to_dt) END AS price,
        from_dt < to_dt AS is_filled
    FROM ({_quarter_grid_sql(prices_sql)})"""


TIME_FEATURES = HISTORY_FEATURES

CALENDAR_FEATURES = f"""
WITH prices AS ({QUARTER_PRICES}), pairs AS (
    SELECT own.*, other.price AS earlier, date_diff('quarter', other.period_dt, own.period_dt) AS back
    FROM prices own JOIN prices other USING (region_name) WHERE back BETWEEN 0 AND 4
)
SELECT region_name, period_dt, price,
    max(earlier) FILTER (back = 1) AS lag_1, max(earlier) FILTER (back = 2) AS lag_2,
    max(earlier) FILTER (back = 4) AS lag_4,
    CASE WHEN count(*) = 5 THEN avg(earlier) FILTER (back > 0) END AS roll_mean_4,
    lag_1 / nullif(lag_4, 0) - 1 AS lagged_growth, quarter(period_dt)::INT AS quarter
FROM pairs GROUP BY 1, 2, 3"""

HOLDOUT_SPLIT = f"SELECT obs_id, region_name, period_dt, price, rank_desc, is_test FROM ({HISTORY_SPLIT})"

REGION_SLOTS = f"""
SELECT region_name, row_number() OVER (ORDER BY region_name) - 1 AS slot
FROM ({HISTORY_SPLIT}) WHERE NOT is_test GROUP BY 1"""

DESIGN_MATRIX = f"""
WITH split AS ({HISTORY_SPLIT}), slots AS ({REGION_SLOTS}), cells AS (
    SELECT obs_id, slot, 1e0 AS slot_value, is_test FROM split JOIN slots USING (region_name)
    UNION ALL
    SELECT obs_id, (SELECT count(*) FROM slots) + unnest(range(6)),
        unnest([lag_1, lag_2, lag_4, roll_mean_4, yoy_growth, quarter]), is_test
    FROM split
)
SELECT obs_id, slot, slot_value, (SELECT count(*) FROM slots) + 6 AS width, is_test FROM cells"""

SERIES_FRESHNESS = f"""
SELECT *, date_diff('quarter', last_period_dt, max(last_period_dt) OVER ())::INT AS quarters_behind,
    min(last_period_dt) OVER () AS stalest_period_dt
FROM (SELECT region_name, max(period_dt) AS last_period_dt FROM ({OBSERVED_HISTORY}) GROUP BY 1)"""

REPEATED_QUARTERS = f"""
SELECT region_name, {quarter_start_sql("period_dt")} AS period_dt, count(*) AS n_rows,
    count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price,
    max(obs_id) AS last_obs_id, arg_max(price, obs_id) AS last_price
FROM ({OBSERVED_HISTORY}) GROUP BY 1, 2 HAVING count(*) > 1"""

PANEL_GAPS = f"""
SELECT region_name, min(period_dt) AS gap_start, max(period_dt) AS gap_end, count(*)::INT AS n_quarters
FROM ({_quarter_grid_sql(QUARTER_PRICES)}) WHERE from_dt < to_dt GROUP BY region_name, from_dt"""

GAP_FILLED_PANEL = _fill_gaps_sql(QUARTER_PRICES)

PRICE_SPIKES = f"""
WITH prices AS ({QUARTER_PRICES}), compared AS (
    SELECT own.*, count(other.price)::INT AS n_neighbours, median(other.price) AS local_median
    FROM prices own LEFT JOIN prices other ON own.region_name = other.region_name
        AND other.period_dt BETWEEN own.period_dt - INTERVAL 1 YEAR AND own.period_dt + INTERVAL 1 YEAR
        AND other.period_dt <> own.period_dt
    GROUP BY ALL
)
SELECT *, CASE WHEN price <= 0 THEN 'not_positive'
    WHEN n_neighbours >= 3 AND price > 2 * local_median THEN 'high'
    WHEN n_neighbours >= 3 AND price < local_median / 2 THEN 'low' END AS reason
FROM compared WHERE reason IS NOT NULL"""

REPAIRED_PANEL = _fill_gaps_sql(
    f"FROM ({QUARTER_PRICES}) ANTI JOIN ({PRICE_SPIKES}) USING (region_name, period_dt)"
)

LAG_CORRELATIONS = f"""
WITH pairs AS (
    SELECT region_name, price, unnest([1, 2, 4]) AS lag_rows, unnest([lag_1, lag_2, lag_4]) AS earlier
    FROM ({HISTORY_FEATURES}) WHERE region_name IS NOT NULL
)
SELECT region_name, lag_rows, count(earlier) AS n_pairs,
    CASE WHEN n_pairs >= 3 AND count(DISTINCT earlier) > 1
        AND count(DISTINCT price) FILTER (earlier IS NOT NULL) > 1 THEN corr(price, earlier) END AS correlation
FROM pairs GROUP BY 1, 2"""

SEASONAL_ADJUSTMENT = f"""
WITH prices AS (SELECT *, quarter(period_dt) AS season FROM ({QUARTER_PRICES}) WHERE price > 0), pairs AS (
    SELECT own.*, other.price AS nearby, abs(date_diff('quarter', other.period_dt, own.period_dt)) AS away
    FROM prices own JOIN prices other USING (region_name) WHERE away <= 2
), trends AS (
    SELECT region_name, period_dt, price, season,
        CASE WHEN count(*) = 5 THEN sum(nearby * CASE WHEN away = 2 THEN 1 ELSE 2 END) / 8 END AS trend
    FROM pairs GROUP BY 1, 2, 3, 4
), ratios AS (
    SELECT region_name, season, avg(price / trend) AS ratio FROM trends GROUP BY 1, 2
), indices AS (
    SELECT *, CASE WHEN count(ratio) OVER region = 4 THEN ratio / avg(ratio) OVER region END AS seasonal_index
    FROM ratios WINDOW region AS (PARTITION BY region_name)
)
SELECT region_name, period_dt, price, trend, seasonal_index, price / seasonal_index AS adjusted_price
FROM trends JOIN indices USING (region_name, season)"""

GROWTH_LEADERS = f"""
WITH prices AS (FROM ({QUARTER_PRICES}) WHERE price > 0), growths AS (
    SELECT own.*, other.price AS year_ago_price, own.price / other.price - 1 AS growth
    FROM prices own JOIN prices other
        ON own.region_name = other.region_name AND own.period_dt = other.period_dt + INTERVAL 1 YEAR
), placed AS (
    SELECT *, 'top' AS side, row_number() OVER (PARTITION BY period_dt ORDER BY growth DESC, region_name) AS place
    FROM growths
    UNION ALL
    SELECT *, 'bottom', row_number() OVER (PARTITION BY period_dt ORDER BY growth, region_name) FROM growths
)
SELECT period_dt, side, place::INT AS place, region_name, price, year_ago_price, growth
FROM placed WHERE place <= 10"""

SEASONAL_PROFILES = f"""
SELECT region_name,
    median(ln(price / lag_1)) FILTER (quarter = 1) AS change_q1,
    median(ln(price / lag_1)) FILTER (quarter = 2) AS change_q2,
    median(ln(price / lag_1)) FILTER (quarter = 3) AS change_q3,
    median(ln(price / lag_1)) FILTER (quarter = 4) AS change_q4
FROM ({CALENDAR_FEATURES}) WHERE price > 0 AND lag_1 > 0 GROUP BY 1 HAVING count(DISTINCT quarter) = 4"""
