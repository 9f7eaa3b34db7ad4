"""Area queries: mortgage completions, region name linkage and the area hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.models.linear import BLEND
from quartercast.operators.completions import (
    build_extract,
    compute_price_quartiles,
    project_loans,
)
from quartercast.operators.forecast import forecast_series
from quartercast.operators.hierarchy import (
    forecast_from_ancestors,
    roll_up_forecasts,
    collect_series_by_area,
)
from quartercast.operators.linkage import link_names, map_to_current_names
from quartercast.operators.quarterly import deduplicate_quarterly_values
from quartercast.operators.reconciliation import reconcile
from quartercast.panel import QUARTERLY
from quartercast.queries.common import read_quarter_prices, read_price_history
from quartercast.sources.csv import write_extract
from quartercast.sources.tables import read_table
from quartercast.workspace import unique_path, materialize


def completions_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average individual completions into the wide extract and write it as CSV input for a forecast run."""
    completions = read_table(spark, data_dir, "mortgage_completions")
    extract = materialize(
        build_extract(completions, read_table(spark, data_dir, "area_register"))
    )
    write_extract(extract, unique_path(spark, "extract"))
    return extract


def median_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and quartile prices per area and quarter, as a target that is robust to outliers."""
    return compute_price_quartiles(read_table(spark, data_dir, "mortgage_completions"))


def linked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link region names that refer to the same area through any chain of name and code changes."""
    return link_names(read_price_history(spark, data_dir))


def linked_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the blend model after merging each renamed area's history under its current name."""
    quarterly = deduplicate_quarterly_values(
        map_to_current_names(read_price_history(spark, data_dir))
    )
    return forecast_series(quarterly, BLEND, QUARTERLY)


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf-area forecasts as weighted averages, alongside each ancestor's own forecast."""
    forecast = forecast_series(read_price_history(spark, data_dir), BLEND)
    return roll_up_forecasts(read_table(spark, data_dir, "area_register"), forecast)


def forecast_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile area forecasts with the smallest adjustment that makes every parent consistent with its children."""
    forecast = forecast_series(read_price_history(spark, data_dir), BLEND)
    return reconcile(read_table(spark, data_dir, "area_register"), forecast)


def short_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For areas that cannot be forecast, project the last price twelve quarters using the nearest ancestor's growth."""
    forecast = forecast_series(read_price_history(spark, data_dir), BLEND)
    return forecast_from_ancestors(
        read_table(spark, data_dir, "area_register"),
        read_quarter_prices(spark, data_dir),
        forecast,
    )


def loan_book_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each mortgaged property using its area's forecast and report projected negative equity."""
    forecast = forecast_series(read_price_history(spark, data_dir), BLEND)
    series = collect_series_by_area(
        read_table(spark, data_dir, "area_register"),
        read_quarter_prices(spark, data_dir),
        forecast,
    )
    return project_loans(read_table(spark, data_dir, "mortgage_completions"), series)
