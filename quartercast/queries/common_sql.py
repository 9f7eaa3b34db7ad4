"""DuckDB SQL for the inputs shared by several queries. Each query constant is a single SELECT."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_MISSING_MARKERS = "'', '[x]', 'x', 'X', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A'"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def clean_cell_sql(expr: str) -> str:
    return f"CASE WHEN {trim_sql(expr)} NOT IN ({_MISSING_MARKERS}) THEN {trim_sql(expr)} END"


def number(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def date(expr: str) -> str:
    date_pattern = (
        r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d\d?\.\d\d?\.\d{4}"
    )
    return f"""CASE WHEN regexp_full_match({expr}, '{date_pattern}') AND NOT contains({expr}, '0000')
        THEN try_strptime({expr}, ['%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y', '%Y-%m-%d'])::DATE END"""


def quarter_start_sql(date_expr: str, quarter_offset: str = "0") -> str:
    return f"(date_trunc('quarter', {date_expr}) + to_months((3 * ({quarter_offset}))::INT))::DATE"


def time_features_sql(history: str, order_by: str = "period_dt, obs_id") -> str:
    return f"""
    SELECT *, price / nullif(lag_4, 0) - 1 AS yoy_growth, quarter(period_dt)::INT AS quarter
    FROM (
        SELECT *,
            CASE WHEN region_name IS NOT NULL THEN lag(price, 1) OVER series END AS lag_1,
            CASE WHEN region_name IS NOT NULL THEN lag(price, 2) OVER series END AS lag_2,
            CASE WHEN region_name IS NOT NULL THEN lag(price, 4) OVER series END AS lag_4,
            (lag_4 + lag(price, 3) OVER series + lag_2 + lag_1) / 4 AS roll_mean_4
        FROM ({history}) WHERE isfinite(price)
        WINDOW series AS (PARTITION BY region_name ORDER BY {order_by})
    )"""


def forecast_origins_sql(
    history: str, order_by: str = "period_dt, obs_id", only_last: bool = True
) -> str:
    return f"""
    SELECT region_name, period_dt AS origin_dt, price AS lag_1, lag(price, 1) OVER series AS lag_2,
        lag(price, 2) OVER series AS lag_3, lag(price, 3) OVER series AS lag_4
    FROM ({history}) WHERE isfinite(price) AND region_name IS NOT NULL
    WINDOW series AS (PARTITION BY region_name ORDER BY {order_by})
    QUALIFY lead(price) OVER series IS NULL OR NOT {only_last}"""


def blend_forecast_sql(origins: str, first_step_factor: str = "1") -> str:
    return f"""
    WITH RECURSIVE walk AS (
        SELECT region_name, origin_dt, 0 AS step, lag_1, lag_2, lag_3, lag_4 FROM ({origins})
        UNION ALL
        SELECT region_name, origin_dt, step + 1,
            (0.5e0 * lag_1 + 0.25e0 * lag_4 + 0.25e0 * ((lag_4 + lag_3 + lag_2 + lag_1) / 4)
                + 1000 * (lag_1 / lag_4 - 1) + 10 * quarter({quarter_start_sql("origin_dt", "step + 1")}))
                * CASE WHEN step = 0 THEN {first_step_factor} ELSE 1 END,
            lag_1, lag_2, lag_3
        FROM walk WHERE step < 12 AND lag_4 <> 0
    )
    SELECT region_name, step, origin_dt, {quarter_start_sql("origin_dt", "step")} AS period_dt, lag_1 AS yhat
    FROM walk WHERE step > 0"""


def interval_bounds_sql(backtest_pairs: str) -> str:
    return f"""
    SELECT step, n AS n_pairs, ratios[(n + 9) // 10] AS low, ratios[(9 * n + 9) // 10] AS high FROM (
        SELECT step, count(*) AS n, list(actual / yhat ORDER BY actual / yhat) AS ratios
        FROM ({backtest_pairs}) WHERE yhat > 0 AND actual > 0 GROUP BY 1
    )"""


def errors(actual: str, predicted: str, prefix: str = "") -> str:
    return f"""avg(abs({actual} - {predicted})) AS {prefix}mae,
        sqrt(avg(pow({actual} - {predicted}, 2))) AS {prefix}rmse,
        avg(abs(({actual} - {predicted}) / nullif({actual}, 0))) AS {prefix}mape"""


TEXT_COLUMNS = (
    "period_label region_name region_code all_price all_advance all_income new_price resale_price "
    "first_buyer_price footnote period_dt"
).split()

CLEANED_CELLS = f"""
SELECT row_id, source_file, {", ".join(f"{clean_cell_sql(name)} AS {name}" for name in TEXT_COLUMNS)} FROM price_extract"""

LOADED_EXTRACT = f"""
SELECT * FROM (
    SELECT * REPLACE (
        {date("period_dt")} AS period_dt, {number("all_price")} AS all_price,
        {number("all_advance")} AS all_advance, {number("all_income")} AS all_income
    ) FROM ({CLEANED_CELLS})
) QUALIFY bool_and(period_dt IS NOT NULL) OVER (PARTITION BY source_file)"""

EXTRACT_HISTORY = f"""
SELECT row_id, period_dt, period_label, region_name, region_code, all_price AS price, 'All dwellings' AS segment
FROM ({LOADED_EXTRACT}) WHERE all_price IS NOT NULL"""

OBSERVED_HISTORY = (
    "SELECT * FROM price_history WHERE region_name IS NOT NULL AND isfinite(price)"
)

QUARTER_PRICES = f"""
SELECT region_name, {quarter_start_sql("period_dt")} AS period_dt, arg_max(price, obs_id) AS price
FROM ({OBSERVED_HISTORY}) GROUP BY 1, 2"""

HISTORY_FEATURES = time_features_sql("FROM price_history")

HISTORY_SPLIT = f"""
SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY period_dt DESC, obs_id) AS rank_desc,
    rank_desc <= 4 AS is_test
FROM ({HISTORY_FEATURES}) WHERE yoy_growth IS NOT NULL"""

HISTORY_FORECAST = blend_forecast_sql(forecast_origins_sql("FROM price_history"))

BACKTEST_PAIRS = f"""
SELECT forecast.*, actual.price AS actual, origin.price AS baseline
FROM ({blend_forecast_sql(forecast_origins_sql(QUARTER_PRICES, "period_dt", only_last=False))}) forecast
JOIN ({QUARTER_PRICES}) actual USING (region_name, period_dt)
JOIN ({QUARTER_PRICES}) origin ON origin.region_name = forecast.region_name AND origin.period_dt = origin_dt"""

VALID_REVISIONS = f"""
SELECT DISTINCT revision_id, region_name, {quarter_start_sql("period_dt")} AS period_dt, price, withdrawn, published_at
FROM price_revisions WHERE region_name IS NOT NULL AND (withdrawn OR isfinite(price))"""

LATEST_REVISIONS = f"""
SELECT * FROM ({VALID_REVISIONS})
QUALIFY row_number() OVER (PARTITION BY region_name, period_dt ORDER BY published_at DESC, revision_id DESC) = 1"""

VALID_COMPLETIONS = f"""
SELECT DISTINCT *, {quarter_start_sql("completed_on")} AS period_dt FROM mortgage_completions
WHERE region_code IS NOT NULL AND completed_on IS NOT NULL AND price > 0"""

DEDUPLICATED_ISSUED_FORECASTS = f"""
SELECT issued_on, region_name, {quarter_start_sql("period_dt")} AS period_dt,
    arg_max(issued_price, forecast_id) AS issued_price
FROM issued_forecasts GROUP BY 1, 2, 3"""
