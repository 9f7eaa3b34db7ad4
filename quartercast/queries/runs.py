"""End-to-end forecast runs, from raw extracts to written results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quartercast.cli import parse_options, run_command
from quartercast.config import ALL_DWELLINGS, ForecastConfig, TreeSettings
from quartercast.functions.quarters import quarters_between
from quartercast.models.linear import BLEND
from quartercast.operators.cleaning import IDENTIFIER_COLUMNS, unpivot_segments
from quartercast.operators.completions import build_extract
from quartercast.operators.forecast import add_last_price, get_latest_origins
from quartercast.operators.quarterly import deduplicate_quarterly_rows
from quartercast.operators.reports import add_summary_columns
from quartercast.panel import QUARTERLY, Panel
from quartercast.plans.forecast_job import run_forecast, run_on_history
from quartercast.plans.inputs import read_extract
from quartercast.plans.reporting import handle_rejected_files
from quartercast.plans.resumable import ResumableRun
from quartercast.plans.segments import forecast_segments
from quartercast.queries.common import read_price_history
from quartercast.sources.csv import write_extract
from quartercast.sources.deliveries import unpack_deliveries
from quartercast.sources.tables import read_table, table_path
from quartercast.workspace import unique_path, materialize


def forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the extract table and return the twelve-quarter forecast as written."""
    work_dir = unique_path(spark, "run")
    extract_path = table_path(data_dir, "price_extract")
    return run_forecast(
        spark, extract_path, f"{work_dir}/outputs", f"{work_dir}/reports"
    ).forecast


def forecast_command_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived deliveries to CSV files, run the CLI job on them and return its summary row."""
    work_dir = unique_path(spark, "command")
    unpack_deliveries(read_table(spark, data_dir, "extract_files"), f"{work_dir}/inbox")
    argv = [
        f"{work_dir}/inbox",
        f"--output-dir={work_dir}/outputs",
        f"--reports-dir={work_dir}/reports",
    ]
    return run_command(spark, parse_options(argv)).summary


def forecast_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fixed-blend job through its feature stage, then resume it in a second run to produce the forecast."""
    extract_path = table_path(data_dir, "price_extract")
    work_dir = unique_path(spark, "resumed-run")
    ResumableRun(spark, extract_path, work_dir, BLEND).features()
    return ResumableRun(spark, extract_path, work_dir, BLEND).forecast()


def segment_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve quarters per region with a separate model for each market segment."""
    work_dir = unique_path(spark, "segments")
    extract = handle_rejected_files(
        read_extract(spark, table_path(data_dir, "price_extract")),
        f"{work_dir}/reports",
    )
    forecast = forecast_segments(
        unpivot_segments(extract), f"{work_dir}/outputs", f"{work_dir}/reports"
    )
    return forecast.drop("n_prices", "train_rows", "baseline_mae")


def completions_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual completions into a CSV extract, then forecast every market segment from it."""
    work_dir = unique_path(spark, "completions-run")
    panel = Panel(load_order=("region_code",))
    completions = read_table(spark, data_dir, "mortgage_completions")
    write_extract(
        build_extract(completions, read_table(spark, data_dir, "area_register")),
        f"{work_dir}/extract",
    )
    extract = handle_rejected_files(
        read_extract(spark, f"{work_dir}/extract"), f"{work_dir}/reports"
    )
    return forecast_segments(
        unpivot_segments(extract, panel=panel),
        f"{work_dir}/outputs",
        f"{work_dir}/reports",
        panel=panel,
    )


def province_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job for the country and its provinces, with region indicator features and extract-style headers."""
    areas = read_table(spark, data_dir, "area_register").filter(
        col("area_level").isin("country", "province")
    )
    area_prices = deduplicate_quarterly_rows(read_price_history(spark, data_dir)).join(
        areas, "region_name", "left_semi"
    )
    history = materialize(
        area_prices.select(
            *IDENTIFIER_COLUMNS, "price", lit(ALL_DWELLINGS).alias("segment")
        )
    )
    work_dir = unique_path(spark, "provinces")
    config = ForecastConfig(trees=TreeSettings(series_input="indicators"))
    output_dir = f"{work_dir}/outputs"
    reports_dir = f"{work_dir}/reports"
    run = run_on_history(
        history, QUARTERLY, output_dir, reports_dir, config=config, source_headers=True
    )

    model = run.training.model
    origins = model.prepare(add_last_price(get_latest_origins(history, QUARTERLY)))
    return add_summary_columns(
        run.forecast.join(origins, "region_name"), run.training.metrics
    ).select(
        "region_name",
        quarters_between("origin_dt", "period_dt").alias("step"),
        "period_dt",
        "segment",
        "last_price",
        col("slot").alias("region_slot"),
        lit(model.trees.numFeatures).cast("long").alias("width"),
        "train_rows",
        "mae",
        "baseline_mae",
        "yhat",
    )
