"""One query per forecast pipeline step, for tracing an output value back to its source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.models.encoding import IndicatorEncoding
from quartercast.operators.cleaning import (
    AMOUNT_COLUMNS,
    nullify_missing_markers,
    parse_dates,
    parse_numbers,
    select_segment_columns,
    trim_text,
)
from quartercast.operators.evaluation import add_baseline
from quartercast.operators.features import (
    FEATURES,
    add_time_features,
    filter_complete_rows,
    drop_missing_values,
    sort_by_series,
)
from quartercast.operators.forecast import (
    add_first_step_inputs,
    add_future_quarters,
    has_next_step_inputs,
    get_latest_origins,
)
from quartercast.operators.holdout import get_holdout_rows, get_training_rows
from quartercast.panel import HISTORY
from quartercast.queries.common import (
    read_history_split,
    read_cleaned_extract,
    read_raw_extract,
    read_price_history,
)
from quartercast.sources.csv import read_csv, write_csv
from quartercast.workspace import unique_path, materialize


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw extract to CSV and read it back with all columns as strings. Empty values become null."""
    path = unique_path(spark, "extract")
    write_csv(read_raw_extract(spark, data_dir), path)
    return read_csv(spark, path)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the values in the raw extract."""
    return trim_text(read_raw_extract(spark, data_dir), skip=["source_file"])


def null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the trimmed extract with nulls."""
    return nullify_missing_markers(trim_strings(spark, data_dir), skip=["source_file"])


def parse_dayfirst_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date, returning null if it is invalid. No files are rejected at this step."""
    return parse_dates(read_raw_extract(spark, data_dir)).select("row_id", "period_dt")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's price, advance and income as numbers. Non-numeric values become null."""
    return parse_numbers(read_raw_extract(spark, data_dir)).select(
        "row_id", *AMOUNT_COLUMNS
    )


def select_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the all-dwellings price from the cleaned extract, keeping rows with missing prices."""
    return select_segment_columns(read_cleaned_extract(spark, data_dir))


def drop_missing_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price history to rows with a finite price."""
    return drop_missing_values(read_price_history(spark, data_dir))


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the price history by region, date and load order, matching the output files."""
    return sort_by_series(read_price_history(spark, data_dir))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a complete set of model features."""
    return filter_complete_rows(add_time_features(read_price_history(spark, data_dir)))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete row's one-hot region index, or null if the region has no training rows."""
    split_df = materialize(
        read_history_split(spark, data_dir).select("obs_id", "region_name", "is_test")
    )
    return (
        IndicatorEncoding.fit(get_training_rows(split_df), HISTORY)
        .transform(split_df, HISTORY.load_order)
        .drop("series_seen")
    )


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rows with the previous price as a naive baseline prediction."""
    return add_baseline(get_holdout_rows(read_history_split(spark, data_dir))).select(
        *HISTORY.columns, "baseline"
    )


def forecast_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's forecast origin: its latest date and last four prices."""
    return get_latest_origins(read_price_history(spark, data_dir))


def future_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the twelve quarters after each region's latest date."""
    return add_future_quarters(forecast_origin(spark, data_dir)).select(
        "region_name", "step", "period_dt"
    )


def forecast_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs for the first forecast step, excluding regions with incomplete inputs."""
    inputs_df = add_first_step_inputs(
        forecast_origin(spark, data_dir).filter(has_next_step_inputs())
    )
    return inputs_df.select("region_name", "next_period_dt", *FEATURES)
