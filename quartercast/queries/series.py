"""Feature engineering and time series profiling queries over the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.models.classical import adjust_seasonally
from quartercast.models.clusters import assign_clusters, seasonal_profiles
from quartercast.models.encoding import IndicatorEncoding
from quartercast.operators.features import (
    FEATURES,
    add_calendar_features,
    add_time_features,
)
from quartercast.operators.holdout import get_training_rows
from quartercast.operators.market import correlate_lags, find_growth_extremes
from quartercast.operators.quarterly import (
    fill_gaps,
    find_gaps,
    find_duplicate_quarters,
    flag_spikes,
    compute_freshness,
    repair_spikes,
)
from quartercast.panel import HISTORY
from quartercast.queries.common import (
    read_history_split,
    read_quarter_prices,
    read_price_history,
)
from quartercast.sources.csv import write_csv
from quartercast.workspace import unique_path, materialize


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag, rolling mean, year-over-year growth and quarter features, write them to CSV and read them back."""
    return write_csv(
        add_time_features(read_price_history(spark, data_dir), sort=True),
        unique_path(spark, "features"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar-quarter lag features to the quarterly prices. No feature includes the current price."""
    return add_calendar_features(read_quarter_prices(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with complete features, flagging the latest four per region as the test set."""
    return read_history_split(spark, data_dir).select(
        "obs_id", "region_name", "period_dt", "price", "rank_desc", "is_test"
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix: one-hot encoded training regions followed by the six features."""
    split_df = materialize(
        read_history_split(spark, data_dir).select(
            "obs_id", "region_name", "is_test", *FEATURES
        )
    )
    encoding = IndicatorEncoding.fit(get_training_rows(split_df), HISTORY)
    return encoding.matrix(split_df, HISTORY.load_order).select(
        "obs_id", "slot", "slot_value", "width", "is_test"
    )


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's last observed date, its staleness in quarters, and the stalest date across regions."""
    return compute_freshness(read_price_history(spark, data_dir))


def repeated_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters with multiple prices for a region. These duplicates distort row-based lags."""
    return find_duplicate_quarters(read_price_history(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing quarters within each series. These gaps make row-based lags look too far back."""
    return find_gaps(read_quarter_prices(spark, data_dir))


def gap_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per region and quarter, interpolating interior gaps."""
    return fill_gaps(read_quarter_prices(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarterly price outliers that look like zero placeholders or digit entry errors."""
    return flag_spikes(read_quarter_prices(spark, data_dir)).dropna(subset="reason")


def repaired_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate over gaps and spikes to produce a regular panel for training or smoothing."""
    return repair_spikes(read_quarter_prices(spark, data_dir))


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the price and each of its lags, per region."""
    return correlate_lags(
        add_time_features(HISTORY.observed(read_price_history(spark, data_dir)))
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarterly price with its trend, regional seasonal index and seasonally adjusted value."""
    return adjust_seasonally(read_quarter_prices(spark, data_dir))


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten regions per quarter by year-over-year growth."""
    return find_growth_extremes(read_quarter_prices(spark, data_dir))


def region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions by trend and seasonality into five groups that could each share a model."""
    return assign_clusters(seasonal_profiles(read_quarter_prices(spark, data_dir)))
