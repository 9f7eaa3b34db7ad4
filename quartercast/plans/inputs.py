"""Read forecast input from a CSV file, a directory of CSV files, or a ``.parquet`` table of raw strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from quartercast.operators.cleaning import (
    REQUIRED_COLUMNS,
    FileValidationResult,
    load_extract,
)
from quartercast.panel import EXTRACT, Panel, require_columns
from quartercast.sources.csv import EXTRACT_HEADERS, SEGMENT_HEADERS
from quartercast.sources.deliveries import read_delivery_folder

CSV_FILES = Panel(load_order=("source_file", "record_no"))


def get_input_panel(input_path: str) -> Panel:
    """Return the input's column roles. Load order is ``row_id`` for Parquet, file path and record number for CSV."""
    return EXTRACT if str(input_path).rstrip("/").endswith(".parquet") else CSV_FILES


def read_extract(
    spark: SparkSession, input_path: str, headers: Mapping[str, str] = EXTRACT_HEADERS
) -> FileValidationResult:
    """Read, trim and cast the input records, rejecting files that are malformed or have invalid dates.

    For CSV files, ``headers`` maps each column to read to its header. All other columns are kept in the
    ``further_cells`` map, keyed by header. Market segment prices are also extracted into their own columns.
    """
    if get_input_panel(input_path) is EXTRACT:
        return load_extract(
            require_columns(spark.read.parquet(str(input_path)), REQUIRED_COLUMNS)
        )
    raw, unreadable_files = read_delivery_folder(
        spark, input_path, headers, further=True
    )
    loaded, invalid_date_files = load_extract(raw, panel=CSV_FILES)
    extra_columns = col("further_cells")
    segment_columns = {
        name: extra_columns[header]
        for name, header in SEGMENT_HEADERS.items()
        if name not in headers
    }
    return FileValidationResult(
        loaded.withColumns(segment_columns),
        unreadable_files.unionByName(invalid_date_files),
    )
