"""Data quality reports for source extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from quartercast.functions.cells import clean_text, parse_date, parse_number, strip
from quartercast.functions.quarters import quarter_label
from quartercast.operators.cleaning import (
    AMOUNT_COLUMNS,
    IDENTIFIER_COLUMNS,
    get_bad_date_examples,
)

_PARSERS = {"period_dt": parse_date, **dict.fromkeys(AMOUNT_COLUMNS, parse_number)}


def build_bad_date_report(raw: DataFrame) -> DataFrame:
    """Return example records with invalid dates for each file, with its invalid and total record counts."""
    is_invalid = parse_date("period_dt").isNull()
    counts = raw.groupBy("source_file").agg(
        count_if(is_invalid).alias("n_bad"), count("*").alias("n_rows")
    )
    return get_bad_date_examples(raw).join(
        counts.filter(col("n_bad") > 0), "source_file"
    )


def profile_cells(raw: DataFrame) -> DataFrame:
    """Count whitespace-padded, missing and unparseable cells per file and column."""

    def build_column_profile(name: str) -> Column:
        cell = clean_text(name)
        is_unparseable = (
            cell.isNotNull() & _PARSERS[name](name).isNull()
            if name in _PARSERS
            else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(strip(name) != col(name)).alias("n_padded"),
            count_if(cell.isNull()).alias("n_missing"),
            count_if(is_unparseable).alias("n_unreadable"),
        )

    present_cols = [
        name for name in (*IDENTIFIER_COLUMNS, *AMOUNT_COLUMNS) if name in raw.columns
    ]
    per_file = raw.groupBy("source_file").agg(
        array(*map(build_column_profile, present_cols)).alias("_columns")
    )
    return per_file.select("source_file", inline("_columns"))


def find_label_mismatches(loaded: DataFrame) -> DataFrame:
    """Return records whose period label does not match their date, with ``expected_label`` and ``problem``."""
    label = col("period_label")
    problem = (
        when(label.isNull(), "missing")
        .when(label.rlike(r"\A[0-9]{4} Q[1-4]\z"), "other_quarter")
        .otherwise("malformed")
    )
    checked = loaded.withColumns(
        {"expected_label": quarter_label("period_dt"), "problem": problem}
    )
    return checked.filter(~label.eqNullSafe(col("expected_label")))
