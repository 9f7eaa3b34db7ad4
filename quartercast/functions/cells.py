"""Parse string cells into typed values. Unparseable cells become null instead of raising."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    when,
)

# Whole-cell values treated as null: statistical suppression markers, then the common CSV null strings.
MISSING_MARKERS = (
    "",
    "[x]",
    "x",
    "X",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "#N/A",
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DAY_FIRST_DATE = r"\A([0-9]{1,2})([/.-])([0-9]{1,2})\2(?!0000)([0-9]{4})\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Fast paths, tried first: these formats cover nearly all cells and are much cheaper to parse.
_WHOLE_NUMBER = r"\A[0-9]{1,15}\z"
_DD_MM_YYYY_DATE = r"\A[0-9]{2}/[0-9]{2}/[1-9][0-9]{3}\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that CSV headers may contain."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(*values: Column | str) -> Column:
    return reduce(operator.and_, (as_column(value).isNotNull() for value in values))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def strip(cell: Column | str) -> Column:
    """Trim Unicode whitespace, skipping the trim for cells that start and end with visible ASCII."""
    cell = as_column(cell).cast("string")
    is_trimmed = cell.between("!", "~") & substring(cell, -1, 1).between("!", "~")
    return when(is_trimmed, cell).otherwise(_strip_whitespace(cell))


def null_if_marker(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return when(~cell.isin(*markers), cell)


def clean_text(cell: Column | str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return null_if_marker(strip(cell), markers)


def parse_number(cell: Column | str) -> Column:
    """Trim and parse a finite decimal number. A plain cast would also accept ``12d`` and ``inf``."""
    cell = as_column(cell).cast("string")
    trimmed = _strip_whitespace(cell)
    number = trimmed.try_cast("double")
    fast_path = when(cell.rlike(_WHOLE_NUMBER), cell.try_cast("long").cast("double"))
    return fast_path.when(trimmed.rlike(_NUMBER) & is_finite(number), number)


def parse_date(cell: Column | str) -> Column:
    """Trim and parse a date like ``1/10/2025``, ``01.10.2025`` or ``2025-10-01``. Never parses as month-first."""
    cell = as_column(cell).cast("string")
    trimmed = _strip_whitespace(cell)
    year_first = (
        when(
            cell.rlike(_DD_MM_YYYY_DATE),
            concat_ws("-", cell.substr(7, 4), cell.substr(4, 2), cell.substr(1, 2)),
        )
        .when(
            trimmed.rlike(_DAY_FIRST_DATE),
            regexp_replace(trimmed, _DAY_FIRST_DATE, "$4-$3-$1"),
        )
        .when(trimmed.rlike(_ISO_DATE), trimmed)
    )
    return year_first.try_cast("date")


def _strip_whitespace(cell: Column) -> Column:
    return btrim(cell, lit(WHITE_SPACE))
