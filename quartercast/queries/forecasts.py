"""Forecast queries that need no training, using a fixed formula or a classical method per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quartercast.config import ALL_DWELLINGS
from quartercast.models.classical import (
    holt_winters_forecast,
    trend_and_season_forecast,
)
from quartercast.models.linear import BLEND
from quartercast.operators.backtest import (
    add_prediction_intervals,
    build_backtest_pairs,
)
from quartercast.operators.forecast import (
    forecast_scenarios,
    forecast_series,
    build_start_states,
)
from quartercast.operators.lookup import LookupTable
from quartercast.operators.quarterly import fill_gaps, compute_quarterly_means
from quartercast.operators.reports import choose_regions, preview, timeline
from quartercast.panel import HISTORY, Panel
from quartercast.plans.reporting import write_report
from quartercast.queries.common import read_quarter_prices, read_price_history
from quartercast.sources.tables import read_table
from quartercast.workspace import unique_path, materialize

SHOCK_PERCENTS = (-20, -10, 0, 10)


def forecast_start_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's forecast origin, its first-step features and whether it can be forecast."""
    date_columns = ("last_period_dt", "next_period_dt", "quarter")
    feature_columns = ("lag_1", "lag_2", "lag_4", "roll_mean_4", "yoy_growth")
    states = build_start_states(read_price_history(spark, data_dir)).withColumnRenamed(
        "origin_dt", "last_period_dt"
    )
    return states.select(
        "region_name", "n_prices", *date_columns, *feature_columns, "ready"
    )


def formula_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve quarters per region with the fixed blend, feeding each prediction back as the latest price."""
    forecast = forecast_series(read_price_history(spark, data_dir), BLEND)
    return forecast.select(
        "region_name", "step", "period_dt", lit(ALL_DWELLINGS).alias("segment"), "yhat"
    )


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of `formula_forecast`, ordered by region and period."""
    forecast = formula_forecast(spark, data_dir).select(
        "period_dt", "region_name", "segment", "yhat"
    )
    return preview(forecast, ["region_name", "period_dt"])


def scenario_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `formula_forecast` under each of four shocks to next quarter's price."""
    return forecast_scenarios(
        read_price_history(spark, data_dir), BLEND, SHOCK_PERCENTS
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `formula_forecast` with 80% prediction intervals derived from the same model's backtest errors."""
    backtest_pairs = build_backtest_pairs(read_quarter_prices(spark, data_dir), BLEND)
    return add_prediction_intervals(
        forecast_series(read_price_history(spark, data_dir), BLEND), backtest_pairs
    )


def order_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's quarterly mean order value, as an example on non-housing data."""
    panel = Panel(
        keys=("o_custkey",), date="o_orderdate", value="o_totalprice", load_order=()
    )
    return forecast_series(
        compute_quarterly_means(read_table(spark, data_dir, "orders"), panel),
        BLEND,
        panel,
    )


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve quarters per region by additive Holt-Winters smoothing of the gap-filled prices."""
    return holt_winters_forecast(fill_gaps(read_quarter_prices(spark, data_dir)))


def region_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve quarters per region from its own exponential trend and seasonal levels."""
    return trend_and_season_forecast(read_quarter_prices(spark, data_dir))


def report_region_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each report request's region, falling back to the first region if the requested one is unknown."""
    return choose_regions(
        read_price_history(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each requested region's observed and forecast prices into one timeline and write it as a report."""
    selected_regions = report_region_choice(spark, data_dir).select(
        col("chosen_region").alias("region_name")
    )
    region_lookup = LookupTable(selected_regions.distinct(), HISTORY.keys)
    history = read_price_history(spark, data_dir).select(*HISTORY.columns)
    history = materialize(region_lookup.join(history, "left_semi", HISTORY.load_order))
    return write_report(
        timeline(history, forecast_series(history, BLEND)),
        unique_path(spark, "reports"),
        "timeline",
    )
