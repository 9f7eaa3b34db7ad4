"""Incremental table updates from new extracts, revisions and issued forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quartercast.models.linear import BLEND
from quartercast.operators.cleaning import price_history
from quartercast.operators.quarterly import deduplicate_quarterly_values
from quartercast.operators.revisions import (
    compute_point_in_time_lags,
    summarize_revisions,
    build_version_history,
)
from quartercast.panel import EXTRACT
from quartercast.plans.inputs import read_extract
from quartercast.plans.reporting import handle_rejected_files
from quartercast.plans.upkeep import (
    CurrentForecasts,
    ExtractPrices,
    RevisedPrices,
    create_feature_table,
    create_forecast_table,
    refresh_forecasts,
)
from quartercast.queries.common import read_quarter_prices, read_revision_feed
from quartercast.sources.tables import read_table, table_path
from quartercast.workspace import unique_path

SECOND_BATCH_FROM = datetime.date(2025, 1, 1)


def extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract into the stored quarterly prices and return each row with its merge outcome."""
    base_dir = unique_path(spark, "extract-merge")
    price_table = ExtractPrices(spark, f"{base_dir}/prices")
    price_table.merge(read_quarter_prices(spark, data_dir))
    extract_df = handle_rejected_files(
        read_extract(spark, table_path(data_dir, "price_extract")),
        f"{base_dir}/reports",
    )
    return price_table.merge(
        deduplicate_quarterly_values(price_history(extract_df), EXTRACT)
    )


def revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored quarterly prices after applying all releases, corrections and withdrawals."""
    price_table = RevisedPrices(spark, unique_path(spark, "prices"))
    price_table.load(read_quarter_prices(spark, data_dir))
    price_table.apply(read_revision_feed(spark, data_dir))
    return price_table.read()


def features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after applying two revision batches, each recomputing only the affected regions."""
    feature_table = create_feature_table(spark, unique_path(spark, "features"))
    feature_table.load(read_quarter_prices(spark, data_dir))
    revisions_df = read_revision_feed(spark, data_dir)
    in_first_batch = col("received_at").cast("date") < SECOND_BATCH_FROM
    feature_table.apply(revisions_df.filter(in_first_batch))
    feature_table.apply(revisions_df.filter(~in_first_batch))
    return feature_table.read()


def forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute forecasts for the revised regions and return all stored forecasts with their previous values."""
    forecast_table = create_forecast_table(
        spark, unique_path(spark, "forecasts"), BLEND
    )
    forecast_table.load(read_quarter_prices(spark, data_dir))
    refreshed_df = refresh_forecasts(
        forecast_table, read_revision_feed(spark, data_dir)
    )
    return refreshed_df.select(
        "region_name", "step", "period_dt", "yhat", "old_yhat", "refreshed"
    )


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published price version with its validity interval (SCD Type 2) to Parquet and read it back."""
    versions_df = build_version_history(read_revision_feed(spark, data_dir))
    path = unique_path(spark, "price-versions")
    versions_df.write.parquet(path)
    return spark.read.schema(versions_df.schema).parquet(path)


def as_known_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first release with point-in-time lags, so later corrections cannot leak into backtests."""
    return compute_point_in_time_lags(read_revision_feed(spark, data_dir))


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change from first release to final value per quarter, a noise floor for forecast error."""
    return summarize_revisions(read_revision_feed(spark, data_dir))


def issued_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current forecasts table from earlier forecasts, then upsert those with the latest issue date."""
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    is_latest = col("issued_on") == lit(forecasts_df.agg(F.max("issued_on")).first()[0])
    forecast_table = CurrentForecasts(spark, unique_path(spark, "current-forecasts"))
    forecast_table.upsert(forecasts_df.filter(~is_latest))
    forecast_table.upsert(forecasts_df.filter(is_latest))
    return forecast_table.read()
