"""Clean and parse the string columns of a raw extract into a typed price history."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform_values,
)

from quartercast.config import ALL_DWELLINGS
from quartercast.functions.cells import (
    MISSING_MARKERS,
    clean_text,
    is_finite,
    named,
    null_if_marker,
    parse_date,
    parse_number,
    strip,
)
from quartercast.functions.quarters import quarters_after
from quartercast.operators.features import drop_missing_values
from quartercast.operators.lookup import LookupTable
from quartercast.operators.ordered import get_top_n_per_group
from quartercast.panel import EXTRACT, Panel, require_columns

AMOUNT_COLUMNS = ("all_price", "all_advance", "all_income")
IDENTIFIER_COLUMNS = ("period_dt", "period_label", "region_name", "region_code")
REQUIRED_COLUMNS = (*IDENTIFIER_COLUMNS, "all_price")
MAX_BAD_DATE_EXAMPLES = 5

# The price column of each market segment.
SEGMENT_PRICE_COLUMNS = {
    ALL_DWELLINGS: "all_price",
    "New dwellings": "new_price",
    "Resold dwellings": "resale_price",
    "First-time buyers": "first_buyer_price",
}


class FileValidationResult(NamedTuple):
    """The rows of the accepted files, and one row with a ``reason`` for each rejected file."""

    rows: DataFrame
    refusals: DataFrame


def trim_text(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Trim leading and trailing whitespace from every string column not in ``skip``."""
    return df.withColumns(
        {name: strip(named(name)) for name in _get_string_columns(df, skip)}
    )


def nullify_missing_markers(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS, skip: Sequence[str] = ()
) -> DataFrame:
    """Replace string values that exactly match one of ``markers`` with null."""
    return df.withColumns(
        {
            name: null_if_marker(named(name), markers)
            for name in _get_string_columns(df, skip)
        }
    )


def parse_numbers(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Parse ``columns`` as finite numbers, skipping absent columns. Invalid values become null."""
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: parse_number(named(name)) for name in existing_columns}
    )


def parse_dates(df: DataFrame, column: str = "period_dt") -> DataFrame:
    """Parse ``column`` as a day-first or ISO date. Invalid values become null."""
    return require_columns(df, [column]).withColumn(column, parse_date(named(column)))


def get_bad_date_examples(
    raw_df: DataFrame,
    file_key: str = "source_file",
    panel: Panel = EXTRACT,
    limit: int = MAX_BAD_DATE_EXAMPLES,
) -> DataFrame:
    """Return the first ``limit`` records per file whose date is missing or cannot be parsed."""
    require_columns(raw_df, [file_key, *panel.order])
    label = (
        clean_text("period_label")
        if "period_label" in raw_df.columns
        else lit(None).cast("string")
    )
    invalid_df = raw_df.filter(parse_date(panel.date).isNull()).select(
        *dict.fromkeys([file_key, *panel.load_order]),
        label.alias("period_label"),
        col(panel.date).cast("string").alias("raw_period_dt"),
    )
    return get_top_n_per_group(
        invalid_df, [file_key], panel.load_order, limit, "example_no"
    )


def load_extract(
    raw_df: DataFrame,
    file_key: str = "source_file",
    panel: Panel = EXTRACT,
    markers: Sequence[str] = MISSING_MARKERS,
) -> FileValidationResult:
    """Trim and parse the columns of an extract, rejecting any file that contains an invalid date.

    An invalid number only nulls that value. An invalid date suggests that the whole file uses a different
    format, in which case the dates that do parse may be wrong as well.
    """
    examples_df = get_bad_date_examples(raw_df, file_key, panel)
    label = coalesce("period_label", "raw_period_dt", lit("?")).alias("shown")
    sorted_labels = sort_array(collect_list(struct("example_no", label)))["shown"]
    reason = concat(lit("bad date in periods: "), array_join(sorted_labels, ", "))
    rejected_files = LookupTable(
        examples_df.groupBy(file_key).agg(reason.alias("reason")), [file_key]
    )

    accepted_df = rejected_files.join(raw_df, "left_anti", panel.load_order).select(
        *map(named, raw_df.columns)
    )
    # Parsing already handles surrounding whitespace and any marker that cannot be mistaken for a number.
    skip_columns = [
        file_key,
        panel.date,
        *(() if re.search("[0-9]", "".join(markers)) else AMOUNT_COLUMNS),
    ]
    clean_df = nullify_missing_markers(
        trim_text(accepted_df, skip_columns), markers, skip_columns
    )
    for name in (
        name for name, dtype in raw_df.dtypes if dtype == "map<string,string>"
    ):
        clean_df = clean_df.withColumn(
            name, transform_values(named(name), lambda _, v: clean_text(v, markers))
        )
    return FileValidationResult(
        parse_numbers(parse_dates(clean_df, panel.date)), rejected_files.table
    )


def select_segment_columns(
    extract_df: DataFrame, segment: str = ALL_DWELLINGS, panel: Panel = EXTRACT
) -> DataFrame:
    """Select the identifier columns and one segment's price from the wide extract."""
    require_columns(extract_df, [*IDENTIFIER_COLUMNS, SEGMENT_PRICE_COLUMNS[segment]])
    price = col(SEGMENT_PRICE_COLUMNS[segment]).alias("price")
    typed_df = _ensure_numeric_columns(extract_df, [SEGMENT_PRICE_COLUMNS[segment]])
    return typed_df.select(
        *panel.load_order, *IDENTIFIER_COLUMNS, price, lit(segment).alias("segment")
    )


def price_history(
    extract_df: DataFrame, segment: str = ALL_DWELLINGS, panel: Panel = EXTRACT
) -> DataFrame:
    """Return every record that has a price for ``segment``, including duplicates."""
    return drop_missing_values(select_segment_columns(extract_df, segment, panel))


def unpivot_segments(
    extract_df: DataFrame,
    segments: Mapping[str, str] = SEGMENT_PRICE_COLUMNS,
    panel: Panel = EXTRACT,
) -> DataFrame:
    """Unpivot the extract to long format, with one row per record and segment that has a price."""
    prices = [col(column).alias(segment) for segment, column in segments.items()]
    return (
        _ensure_numeric_columns(
            require_columns(extract_df, segments.values()), list(segments.values())
        )
        .unpivot(
            list(dict.fromkeys([*panel.load_order, *IDENTIFIER_COLUMNS])),
            prices,
            "segment",
            "price",
        )
        .filter(is_finite("price"))
    )


def filter_latest_quarters(
    df: DataFrame, n_quarters: int, date_column: str = "period_dt"
) -> DataFrame:
    """Keep rows from the table's latest quarter and the ``n_quarters - 1`` quarters before it."""
    start_date = df.agg(quarters_after(F.max(date_column), 1 - n_quarters)).first()[0]
    return df.filter(col(date_column) >= lit(start_date))


def _get_string_columns(df: DataFrame, skip: Sequence[str] = ()) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string" and name not in skip]


def _ensure_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parse_numbers(
        df, [name for name in _get_string_columns(df) if name in columns]
    )
