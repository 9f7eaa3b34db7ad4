"""DuckDB SQL equivalents of the extract queries."""

from quartercast.queries.common_sql import (
    EXTRACT_HISTORY,
    LOADED_EXTRACT,
    clean_cell_sql,
    date,
    number,
    quarter_start_sql,
    trim_sql,
)

CSV_HEADER_CHECK = r"""
WITH headers AS (
    SELECT file_id, file_name, coalesce(list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{feff}', ''), '\r?\n'), lambda line: line <> ''
    )[1], '') AS header
    FROM extract_files
), named AS (
    SELECT *, list_transform(
        regexp_extract_all(header, '(?:"[^"]*"?|[^,"])+'), lambda cell: regexp_replace(cell, '(?s)^"(.*)"$', '\1')
    ) AS names
    FROM headers
), checked AS (
    SELECT *, list_filter(
        ['All dwellings Price', 'Period', 'Period_dt', 'Region', 'Region code'],
        lambda required: NOT list_contains(names, required)
    ) AS missing
    FROM named
)
SELECT file_id, file_name, coalesce(array_to_string(missing, '|'), '') AS missing_columns,
    len(missing)::INT AS n_missing, len(missing) = 0 AS header_ok
FROM checked"""

EXTRACT_LOAD = LOADED_EXTRACT

HISTORY_CLEAN = EXTRACT_HISTORY

SEGMENT_HISTORY = f"""
SELECT * FROM (
    SELECT row_id, unnest(['All dwellings', 'New dwellings', 'Resold dwellings', 'First-time buyers']) AS segment,
        period_dt, region_name, region_code,
        unnest([all_price, {number("new_price")}, {number("resale_price")}, {number("first_buyer_price")}])
            AS price
    FROM ({LOADED_EXTRACT})
) WHERE price IS NOT NULL"""

LATEST_FIVE_YEARS = f"""
SELECT row_id, period_label, region_name, region_code, all_price, all_advance, all_income, period_dt
FROM ({LOADED_EXTRACT}) QUALIFY date_diff('quarter', period_dt, max(period_dt) OVER ()) < 20"""

BAD_DATE_CHECK = f"""
WITH marked AS (
    SELECT *, {date(trim_sql("period_dt"))} IS NULL AS is_bad, count(*) OVER (PARTITION BY source_file) AS n_rows
    FROM price_extract
)
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY row_id))::INT AS example_no, row_id,
    {clean_cell_sql("period_label")} AS period_label, period_dt AS raw_period_dt,
    count(*) OVER (PARTITION BY source_file) AS n_bad, n_rows
FROM marked WHERE is_bad QUALIFY example_no <= 5"""

EXTRACT_QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT source_file, column_name, cell, {clean_cell_sql("cell")} AS kept
    FROM price_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        period_label, region_name, region_code, period_dt, all_price, all_advance, all_income
    ))
)
SELECT source_file, column_name, count(*) AS n_rows,
    count(*) FILTER (cell <> {trim_sql("cell")}) AS n_padded,
    count(*) FILTER (kept IS NULL) AS n_missing,
    count(kept) FILTER (
        column_name = 'period_dt' AND {date("kept")} IS NULL
        OR column_name LIKE 'all%' AND {number("kept")} IS NULL
    ) AS n_unreadable
FROM cells GROUP BY 1, 2"""

PERIOD_LABEL_CHECK = f"""
SELECT row_id, source_file, period_dt, period_label,
    printf('%04d Q%d', year(period_dt), quarter(period_dt)) AS expected_label,
    CASE WHEN period_label IS NULL THEN 'missing'
        WHEN regexp_full_match(period_label, '[0-9]{{4}} Q[1-4]') THEN 'other_quarter'
        ELSE 'malformed' END AS problem
FROM ({LOADED_EXTRACT}) WHERE period_label IS DISTINCT FROM expected_label"""

AFFORDABILITY_RATIOS = f"""
WITH quarters AS (
    SELECT * FROM ({LOADED_EXTRACT})
    WHERE region_name IS NOT NULL AND all_price > 0 AND all_advance > 0 AND all_income > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY region_name, {quarter_start_sql("period_dt")})
)
SELECT region_name, year(period_dt)::INT AS calendar_year, count(*)::INT AS n_quarters,
    avg(all_price) AS mean_price, sum(all_price) / sum(all_income) AS price_to_income,
    sum(all_advance) / sum(all_price) AS advance_to_price, sum(all_advance) / sum(all_income) AS advance_to_income
FROM quarters GROUP BY 1, 2"""
