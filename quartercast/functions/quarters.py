"""Calendar quarter arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import add_months, concat, lit, lpad, quarter, trunc, year

QUARTERS_OF_YEAR = (1, 2, 3, 4)


def quarter_start(date: Column | str) -> Column:
    return trunc(date, "quarter")


def quarters_after(date: Column | str, n_quarters: Column | int) -> Column:
    """Return the first day of the quarter ``n_quarters`` after the one containing ``date``."""
    return add_months(quarter_start(date), n_quarters * 3)


def quarter_index(date: Column | str) -> Column:
    """Return a sequential quarter number, for use in differences and window range frames."""
    return year(date) * 4 + quarter(date) - 1


def quarters_between(start: Column | str, end: Column | str) -> Column:
    return quarter_index(end) - quarter_index(start)


def quarter_label(date: Column | str) -> Column:
    """Format a date as a quarter label, such as ``2024 Q2``."""
    return concat(
        lpad(year(date).cast("string"), 4, "0"), lit(" Q"), quarter(date).cast("string")
    )
