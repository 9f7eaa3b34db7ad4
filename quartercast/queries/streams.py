"""Queries that backfill each streaming job from its archived feed, stopping and restarting it partway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.models.linear import BLEND
from quartercast.queries.common import read_quarter_prices, read_revision_feed
from quartercast.sources.tables import read_table
from quartercast.streaming.completions import QuarterAveragesJob
from quartercast.streaming.deliveries import ExtractIngestJob
from quartercast.streaming.prices import (
    CurrentPricesJob,
    ForecastErrorsJob,
    ForecastUpdateJob,
)
from quartercast.streaming.retraining import RetrainingJob
from quartercast.workspace import unique_path, materialize


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history from incoming CSV files. A redelivered file replaces its previous version."""
    job = ExtractIngestJob(spark, unique_path(spark, "ingest"))
    return job.replay(read_table(spark, data_dir, "extract_files"))


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price for each region and quarter from the revision stream."""
    return CurrentPricesJob(spark, unique_path(spark, "current-prices")).replay(
        read_revision_feed(spark, data_dir)
    )


def stream_forecast_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region with the fixed blend model, recomputing whenever the feed changes its prices."""
    job = ForecastUpdateJob(spark, unique_path(spark, "live-forecast"), BLEND)
    return job.replay(read_revision_feed(spark, data_dir))


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each published price against the forecast in effect at the time, flagging errors above 10%."""
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    return ForecastErrorsJob(spark, unique_path(spark, "errors"), forecasts_df).replay(
        read_revision_feed(spark, data_dir)
    )


def stream_quarter_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running averages of mortgage completions per region and quarter, counting late records separately."""
    job = QuarterAveragesJob(spark, unique_path(spark, "averages"))
    return job.replay(read_table(spark, data_dir, "mortgage_completions"))


def stream_drift_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model and baseline errors for each batch, and whether the model was replaced.

    The initial model is trained on stored prices for quarters published before the feed started. Later
    quarters are added to the training data as the feed advances past them.
    """
    revisions_df = read_revision_feed(spark, data_dir)
    job = RetrainingJob(
        spark,
        unique_path(spark, "retraining"),
        materialize(read_quarter_prices(spark, data_dir)),
    )
    job.initialise(revisions_df.agg(F.min("received_at").cast("date")).first()[0])
    return job.replay(revisions_df, n_runs=4)
