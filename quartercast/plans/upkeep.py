"""Incremental updates to stored price, feature and forecast tables.

All updates are idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from quartercast.config import HORIZON_QUARTERS
from quartercast.models.base import Predictor
from quartercast.operators.features import add_time_features
from quartercast.operators.forecast import forecast_from_origins, get_latest_origins
from quartercast.operators.issues import current_forecasts, deduplicate_issued_forecasts
from quartercast.operators.ordered import get_latest_per_key
from quartercast.operators.revisions import (
    PRICE_KEY,
    PUBLICATION_ORDER,
    filter_valid_revisions,
)
from quartercast.panel import QUARTERLY
from quartercast.sources.stored import StoredTable
from quartercast.workspace import materialize

_REGION_KEYS = ["region_name"]
_QUARTER_PRICE_SCHEMA = "region_name string, period_dt date, price double"


class ExtractPrices:
    """Stores one price per region and quarter. Each new extract overwrites the rows with matching keys."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, _QUARTER_PRICE_SCHEMA, PRICE_KEY, _REGION_KEYS
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, quarterly_prices: DataFrame) -> DataFrame:
        """Upsert quarterly prices and return the updated table with each row's ``old_price`` and ``outcome``."""
        join_keys = list(PRICE_KEY)
        old_prices = self.read().withColumnRenamed("price", "old_price")
        self._table.replace(quarterly_prices)
        old_price = col("old_price")
        outcome = (
            when(old_price.isNull(), "inserted")
            .when(old_price != col("price"), "updated")
            .otherwise("kept")
        )
        return (
            self.read()
            .join(old_prices, join_keys, "left")
            .withColumn("outcome", outcome)
        )


class RevisedPrices:
    """Stores one price per region and quarter, taken from the latest published revision.

    A withdrawal is stored as a tombstone (a row with a null price), so a late-arriving older revision
    cannot restore the price.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{_QUARTER_PRICE_SCHEMA}, published_at timestamp_ntz, revision_id bigint"
        )
        self._table = StoredTable(spark, path, schema, PRICE_KEY, _REGION_KEYS)

    def read(self, regions: DataFrame | None = None) -> DataFrame:
        """Return the current prices with their ``revision_id``, optionally filtered to ``regions``."""
        df = self._table.read() if regions is None else self._table.read_groups(regions)
        return df.filter(col("price").isNotNull()).drop("published_at")

    def n_stored_rows(self) -> int:
        return self._table.n_stored_rows()

    def load(self, quarterly_prices: DataFrame) -> None:
        """Load initial prices. Any revision takes precedence over them."""
        self._table.upsert(quarterly_prices, PUBLICATION_ORDER)

    def apply(self, feed: DataFrame) -> DataFrame:
        """Upsert revisions. The stored result is unaffected by arrival order, duplicates or batching.

        Returns each region and quarter that has a valid revision, whether or not its price changed.
        """
        return self._table.upsert(filter_valid_revisions(feed), PUBLICATION_ORDER)

    def preview(self, feed: DataFrame) -> DataFrame:
        """Dry-run `apply` and return the resulting prices for the regions in ``feed``, with an ``is_new`` flag."""
        revisions = materialize(
            get_latest_per_key(
                filter_valid_revisions(feed), PRICE_KEY, PUBLICATION_ORDER
            )
        )
        stored = self._table.read_groups(
            revisions.select(*_REGION_KEYS).distinct()
        ).withColumn("_stored", lit(True))
        # Each region has at most two rows per quarter. Downstream windows reuse this shuffle and sort.
        combined = stored.unionByName(
            revisions.withColumn("_stored", lit(False))
        ).repartition(*_REGION_KEYS)
        latest_prices = get_latest_per_key(
            combined, PRICE_KEY, [*PUBLICATION_ORDER, "_stored"]
        ).filter(col("price").isNotNull())
        return latest_prices.withColumn("is_new", ~col("_stored")).drop(
            "published_at", "_stored"
        )


class DerivedTable:
    """A per-region materialized view of `RevisedPrices`, refreshed only for the regions affected by a batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        derive: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.prices = RevisedPrices(spark, f"{path}/prices")
        self._table = StoredTable(spark, f"{path}/derived", schema, _REGION_KEYS)
        self._derive = derive

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, quarterly_prices: DataFrame) -> None:
        """Load initial prices and compute the full derived table."""
        self.prices.load(quarterly_prices)
        self._table.replace(
            self._derive(self.prices.read()), expected_rows=self.prices.n_stored_rows()
        )

    def apply(self, feed: DataFrame) -> DataFrame:
        """Upsert revisions, then refresh and return the affected regions."""
        revised_keys = self.prices.apply(feed)
        affected_regions = materialize(revised_keys.select(*_REGION_KEYS).distinct())
        self._table.replace(
            self._derive(self.prices.read(affected_regions)), affected_regions
        )
        return affected_regions


def create_feature_table(spark: SparkSession, path: str) -> DerivedTable:
    """Create a derived table of time features computed from the current prices."""
    feature_schema = "lag_1 double, lag_2 double, lag_4 double, roll_mean_4 double, yoy_growth double, quarter int"
    return DerivedTable(
        spark,
        path,
        f"{_QUARTER_PRICE_SCHEMA}, {feature_schema}",
        lambda df: add_time_features(df, QUARTERLY),
    )


def create_forecast_table(
    spark: SparkSession, path: str, model: Predictor, horizon: int = HORIZON_QUARTERS
) -> DerivedTable:
    """Create a derived table of forecasts computed from the current prices."""
    schema = "region_name string, step int, origin_dt date, period_dt date, yhat double"
    return DerivedTable(
        spark,
        path,
        schema,
        lambda df: forecast_from_origins(
            get_latest_origins(df, QUARTERLY), model, horizon
        ),
    )


def refresh_forecasts(table: DerivedTable, feed: DataFrame) -> DataFrame:
    """Apply revisions to a table from `create_forecast_table` and return it with ``old_yhat`` and ``refreshed``."""
    old_forecasts = table.read().select(*PRICE_KEY, col("yhat").alias("old_yhat"))
    affected_regions = table.apply(feed).withColumn("refreshed", lit(True))
    comparison = (
        table.read()
        .join(old_forecasts, list(PRICE_KEY), "left")
        .join(affected_regions, _REGION_KEYS, "left")
    )
    return comparison.fillna({"refreshed": False})


class CurrentForecasts:
    """Stores the current and previous published forecast for each region and quarter."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "region_name string, period_dt date, issued_on date, issued_price double, previous_issued_on date, "
            "previous_price double, n_issues bigint, "
            "issues array<struct<issued_on: date, forecast_id: bigint, issued_price: double>>"
        )
        self._table = StoredTable(spark, path, schema, PRICE_KEY, _REGION_KEYS)

    def read(self) -> DataFrame:
        return self._table.read().drop("issues")

    def upsert(self, issued: DataFrame) -> None:
        """Upsert issued forecasts. Each row keeps its issue history to handle duplicate and out-of-order input."""

        def merge_issues(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return current_forecasts(
                stored.select(*PRICE_KEY, inline("issues")).unionByName(incoming)
            )

        self._table.update(deduplicate_issued_forecasts(issued), merge_issues)
