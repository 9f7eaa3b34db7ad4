"""Streaming jobs that consume the feed of price releases, corrections and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quartercast.config import HORIZON_QUARTERS
from quartercast.models.base import Predictor
from quartercast.operators.issues import (
    compute_errors_at_publication,
    collect_issues_by_quarter,
)
from quartercast.operators.lookup import LookupTable
from quartercast.operators.revisions import PRICE_KEY, filter_valid_revisions
from quartercast.plans.upkeep import RevisedPrices, create_forecast_table
from quartercast.sources.stored import BatchLog
from quartercast.sources.tables import REVISIONS_SCHEMA
from quartercast.streaming.base import FeedJob, DeduplicatingFeedJob


class RevisionJob(FeedJob):
    schema = REVISIONS_SCHEMA
    arrival_column = "received_at"


class CurrentPricesJob(RevisionJob):
    """Maintains the current price for each region and quarter. There is no cutoff for late-arriving revisions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._prices = RevisedPrices(spark, f"{folder}/prices")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._prices.apply(batch_df)

    def result(self) -> DataFrame:
        return self._prices.read()


class ForecastUpdateJob(RevisionJob):
    """Recomputes the forecast for each region that has a revision in the micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Predictor,
        horizon: int = HORIZON_QUARTERS,
    ) -> None:
        super().__init__(spark, folder)
        self._forecasts = create_forecast_table(spark, self.folder, model, horizon)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._forecasts.apply(batch_df)

    def result(self) -> DataFrame:
        return self._forecasts.read()


class ForecastErrorsJob(RevisionJob, DeduplicatingFeedJob):
    """Logs the error between each price and the forecast in effect at its publication, with an ``alert`` flag.

    The issued forecasts are read once, when the job is created.
    """

    id_column = "revision_id"

    def __init__(self, spark: SparkSession, folder: str, issued: DataFrame) -> None:
        super().__init__(spark, folder)
        self._issues = LookupTable(collect_issues_by_quarter(issued), PRICE_KEY)
        self._log = BatchLog(
            spark,
            f"{folder}/errors",
            "revision_id bigint, region_name string, period_dt date, price double, forecast_id bigint, "
            "issued_price double, error double, alert boolean",
        )

    def usable(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_revisions(stream_df).filter(col("price").isNotNull())

    def handle_new(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(
            compute_errors_at_publication(batch_df, self._issues), batch_id
        )

    def result(self) -> DataFrame:
        return self._log.read()
