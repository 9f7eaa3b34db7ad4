"""Queries that load, validate and reshape delivered extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from quartercast.operators.cleaning import (
    AMOUNT_COLUMNS,
    filter_latest_quarters,
    load_extract,
    price_history,
    unpivot_segments,
)
from quartercast.operators.features import sort_by_series
from quartercast.operators.market import compute_affordability_ratios
from quartercast.operators.quality import (
    build_bad_date_report,
    find_label_mismatches,
    profile_cells,
)
from quartercast.panel import EXTRACT
from quartercast.plans.inputs import read_extract
from quartercast.plans.reporting import handle_rejected_files
from quartercast.queries.common import read_cleaned_extract, read_raw_extract
from quartercast.sources.csv import write_csv, write_extract
from quartercast.sources.deliveries import (
    check_headers,
    parse_deliveries,
    unpack_deliveries,
    parse_unpacked_file_id,
)
from quartercast.sources.tables import read_table, table_path
from quartercast.workspace import unique_path, materialize


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each delivered file's header."""
    return check_headers(read_table(spark, data_dir, "extract_files"))


def csv_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records from all readable deliveries, regardless of column order, and report rejected files."""
    records = parse_deliveries(read_table(spark, data_dir, "extract_files"))
    return handle_rejected_files(records, unique_path(spark, "reports"))


def csv_further_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned values of delivered columns beyond the seven known ones, each with its source record."""
    work_dir = unique_path(spark, "further-columns")
    unpack_deliveries(read_table(spark, data_dir, "extract_files"), f"{work_dir}/inbox")
    extract = handle_rejected_files(
        read_extract(spark, f"{work_dir}/inbox"), f"{work_dir}/reports"
    )
    extra_cells = extract.select(
        "*", explode("further_cells").alias("column_name", "cell")
    )
    file_id = parse_unpacked_file_id("source_file").alias("file_id")
    return extra_cells.select(
        file_id,
        "record_no",
        "column_name",
        "region_name",
        "period_dt",
        "all_price",
        "cell",
    )


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract with trimmed text and typed dates and amounts. Reject and report files with invalid dates."""
    return handle_rejected_files(
        load_extract(read_raw_extract(spark, data_dir)), unique_path(spark, "reports")
    )


def history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract's all-dwellings price history as CSV and read it back."""
    work_dir = unique_path(spark, "history")
    extract = handle_rejected_files(
        read_extract(spark, table_path(data_dir, "price_extract")),
        f"{work_dir}/reports",
    )
    return write_csv(
        sort_by_series(materialize(price_history(extract)), EXTRACT),
        f"{work_dir}/history",
    )


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the prices of all four market segments into a long-format history."""
    segments = unpivot_segments(read_cleaned_extract(spark, data_dir))
    return segments.select(
        "row_id", "segment", "period_dt", "region_name", "region_code", "price"
    )


def latest_five_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the extract to its latest twenty quarters and write them as CSV input for a forecast run."""
    columns = (
        "row_id",
        "period_label",
        "region_name",
        "region_code",
        *AMOUNT_COLUMNS,
        "period_dt",
    )
    recent_rows = filter_latest_quarters(
        materialize(read_cleaned_extract(spark, data_dir).select(*columns)), 20
    )
    write_extract(recent_rows.orderBy("row_id"), unique_path(spark, "five-years"))
    return recent_rows


def bad_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five records with invalid dates from each file rejected on load."""
    return build_bad_date_report(read_raw_extract(spark, data_dir)).select(
        "source_file",
        "example_no",
        "row_id",
        "period_label",
        "raw_period_dt",
        "n_bad",
        "n_rows",
    )


def extract_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are trimmed or converted to null on load, per file and column."""
    return profile_cells(read_raw_extract(spark, data_dir))


def period_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose period label does not match their date, a sign of swapped days and months or shifted rows."""
    return find_label_mismatches(read_cleaned_extract(spark, data_dir)).select(
        "row_id",
        "source_file",
        "period_dt",
        "period_label",
        "expected_label",
        "problem",
    )


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price-to-income, loan-to-value and loan-to-income ratios per region and year."""
    return compute_affordability_ratios(read_cleaned_extract(spark, data_dir))
