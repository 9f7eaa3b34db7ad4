"""Command-line interface that runs the forecast job and prints a summary."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quartercast.config import FeatureSpec, ForecastConfig, TreeSettings
from quartercast.plans.forecast_job import ForecastRun, run_forecast
from quartercast.session import start_session


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="quartercast",
        description="Clean quarterly price extracts, train one model for all regions and forecast each.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add(
        "input",
        help="a CSV file, a folder of CSV files, or a .parquet table of text cells",
    )
    add(
        "--region",
        help="whose timeline to report; the first region if unknown or not given",
    )
    add(
        "--output-dir",
        default="outputs",
        help="where history, features and forecast go",
    )
    add("--reports-dir", default="reports", help="where the report tables go")
    add(
        "--horizon",
        type=int,
        default=ForecastConfig.horizon,
        help="quarters to forecast",
    )
    add(
        "--holdout-rows",
        type=int,
        default=ForecastConfig.holdout_rows,
        help="test rows per region",
    )
    add("--trees", type=int, default=TreeSettings.n_trees, help="size of the ensemble")
    add(
        "--learning-rate",
        type=float,
        default=TreeSettings.learning_rate,
        help="weight of each tree",
    )
    add(
        "--lags",
        type=int,
        nargs="+",
        default=FeatureSpec.lags,
        help="how many rows back the model looks",
    )
    add(
        "--mean-over",
        type=int,
        default=FeatureSpec.mean_over,
        help="rows in the trailing mean",
    )
    add(
        "--one-hot",
        action="store_true",
        help="give the model one indicator per region, not the region's mean price",
    )
    add(
        "--source-headers",
        action="store_true",
        help="head the outputs like the extracts",
    )
    add(
        "--leak-free",
        action="store_true",
        help="train on the growth input that forecasting uses",
    )
    add("--strict", action="store_true", help="stop if any input file is refused")
    return parser.parse_args(argv)


def run_command(spark: SparkSession, options: argparse.Namespace) -> ForecastRun:
    tree_settings = TreeSettings(
        options.trees,
        options.learning_rate,
        series_input="indicators" if options.one_hot else "mean",
    )
    feature_spec = FeatureSpec(tuple(options.lags), options.mean_over)
    config = ForecastConfig(
        options.horizon,
        options.holdout_rows,
        options.leak_free,
        tree_settings,
        feature_spec,
    )
    paths = (options.input, options.output_dir, options.reports_dir)
    return run_forecast(
        spark, *paths, options.region, config, options.strict, options.source_headers
    )


def format_run_summary(run: ForecastRun) -> str:
    """Format the run's summary row and output paths, one field per line."""
    fields = {
        **run.summary.first().asDict(),
        "refused_files": run.refusals.count(),
        "forecast": run.forecast_path,
        "reports": run.reports_dir,
        "requested_region": run.requested_region,
        "timeline_region": run.timeline_region,
    }
    rounded = {
        name: round(value, 6) if isinstance(value, float) else value
        for name, value in fields.items()
    }
    return "\n".join(
        f"{name:<20}{value}" for name, value in rounded.items() if value is not None
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    try:
        run = run_command(start_session(), options)
    except (ValueError, FileExistsError, AnalysisException) as exc:
        raise SystemExit(f"quartercast: {exc}") from exc
    print(format_run_summary(run))
