"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators.cleaning import load_extract, price_history
from quartercast.operators.lookup import LookupTable
from quartercast.panel import Panel
from quartercast.sources.deliveries import parse_deliveries
from quartercast.sources.stored import BatchLog, StoredTable
from quartercast.sources.tables import DELIVERIES_SCHEMA
from quartercast.streaming.base import FeedJob

_RECORDS_PANEL = Panel(load_order=("file_id", "record_no"))
_DELIVERY_SCHEMA = "file_id bigint, file_name string, delivered_at timestamp_ntz"


class ExtractIngestJob(FeedJob):
    """Maintains a price history from the latest accepted delivery for each file name.

    Rejected deliveries are quarantined with a reason and leave the history unchanged.
    """

    schema = DELIVERIES_SCHEMA
    arrival_column = "delivered_at"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._refused = BatchLog(
            spark, f"{folder}/refused", f"{DELIVERIES_SCHEMA}, reason string"
        )
        self._in_force = StoredTable(
            spark, f"{folder}/deliveries", _DELIVERY_SCHEMA, ["file_name"]
        )
        self._history = StoredTable(
            spark,
            f"{folder}/history",
            "file_id bigint, record_no bigint, file_name string, period_dt date, period_label string, "
            "region_name string, region_code string, price double, segment string",
            ["file_name"],
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        raw, parse_errors = parse_deliveries(batch_df)
        loaded, date_errors = load_extract(raw, "file_id", _RECORDS_PANEL)
        rejected = parse_errors.unionByName(date_errors)
        self._refused.append(batch_df.join(rejected, "file_id"), batch_id)

        accepted = batch_df.drop("csv_text").join(rejected, "file_id", "left_anti")
        self._in_force.upsert(accepted, ["delivered_at", "file_id"])
        latest_deliveries = self._in_force.read_groups(
            batch_df.select("file_name").distinct()
        )
        delivery_lookup = LookupTable(
            latest_deliveries.join(batch_df, "file_id", "left_semi"), ["file_id"]
        )
        prices = delivery_lookup.join(
            price_history(loaded, panel=_RECORDS_PANEL),
            "inner",
            spread_by=["record_no"],
        )
        self._history.replace(prices, delivery_lookup.table)

    def result(self) -> DataFrame:
        return self._history.read()

    def refused(self) -> DataFrame:
        """Return the quarantined deliveries with their CSV text and rejection ``reason``."""
        return self._refused.read()
