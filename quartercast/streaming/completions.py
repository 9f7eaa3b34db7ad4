"""Running quarterly averages from the stream of mortgage completions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.operators.completions import (
    AREA_QUARTER_KEYS,
    MEASURES,
    compute_averages_from_totals,
    aggregate_quarterly_totals,
    filter_valid_completions,
)
from quartercast.sources.stored import StoredTable
from quartercast.sources.tables import COMPLETIONS_SCHEMA
from quartercast.streaming.base import DeduplicatingFeedJob


class QuarterAveragesJob(DeduplicatingFeedJob):
    """Maintains mean price, advance and income per area and quarter, and counts late reports separately.

    Lateness is based on the dates in a report rather than processing time, so a backfill produces the
    same table as the live run.
    """

    schema = COMPLETIONS_SCHEMA
    arrival_column = "reported_at"
    id_column = "completion_id"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        columns = [
            "region_code string, period_dt date, n_on_time bigint, n_late bigint"
        ]
        columns += [f"{name}_sum decimal(38), {name}_count bigint" for name in MEASURES]
        self._totals = StoredTable(
            spark, f"{folder}/averages", ", ".join(columns), AREA_QUARTER_KEYS
        )

    def usable(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_completions(stream_df).drop("completed_on")

    def handle_new(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.update(
            aggregate_quarterly_totals(batch_df), _merge_totals, batch_id
        )

    def result(self) -> DataFrame:
        return compute_averages_from_totals(self._totals.read())


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in stored.drop(*AREA_QUARTER_KEYS).columns)
    return stored.unionByName(new).groupBy(*AREA_QUARTER_KEYS).agg(*sums)
