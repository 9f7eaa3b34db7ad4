"""Version history and accuracy metrics for issued forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    inline,
    max_by,
    size,
    sort_array,
    struct,
)

from quartercast.functions.errors import error_metrics
from quartercast.functions.quarters import quarter_start, quarters_between
from quartercast.operators.lookup import LookupTable
from quartercast.operators.revisions import PRICE_KEY

# A forecast raises an alert if its absolute error exceeds the absolute price divided by this value.
ALERT_THRESHOLD_DIVISOR = 10


def deduplicate_issued_forecasts(issued: DataFrame) -> DataFrame:
    """Keep the last appended forecast per issue date, region and quarter, dated at the quarter start."""
    return issued.groupBy(
        "region_name", quarter_start("period_dt").alias("period_dt"), "issued_on"
    ).agg(
        F.max("forecast_id").alias("forecast_id"),
        max_by("issued_price", "forecast_id").alias("issued_price"),
    )


def collect_issues_by_quarter(issued: DataFrame) -> DataFrame:
    """Collect an ``issues`` array per region and quarter, newest first, with at most one forecast per day."""
    entries = collect_list(struct("issued_on", "forecast_id", "issued_price"))
    return (
        deduplicate_issued_forecasts(issued)
        .groupBy(*PRICE_KEY)
        .agg(sort_array(entries, asc=False).alias("issues"))
    )


def current_forecasts(issued: DataFrame) -> DataFrame:
    """Return `collect_issues_by_quarter` with the current and previous forecasts as top-level columns."""
    latest = get("issues", 0)
    previous = get("issues", 1)
    return collect_issues_by_quarter(issued).select(
        *PRICE_KEY,
        latest["issued_on"].alias("issued_on"),
        latest["issued_price"].alias("issued_price"),
        previous["issued_on"].alias("previous_issued_on"),
        previous["issued_price"].alias("previous_price"),
        size("issues").cast("long").alias("n_issues"),
        "issues",
    )


def compute_issue_accuracy(issued: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Compute error metrics against observed prices per issue date and forecast horizon."""
    horizon = quarters_between("issued_on", "period_dt").alias("quarters_ahead")
    with_actuals = deduplicate_issued_forecasts(issued).join(
        quarterly, list(PRICE_KEY), "left"
    )
    return with_actuals.groupBy("issued_on", horizon).agg(
        count("*").alias("n_forecasts"),
        count("price").alias("n_matched"),
        avg(col("issued_price") - col("price")).alias("bias"),
        *error_metrics("price", "issued_price"),
    )


def compute_errors_at_publication(prices: DataFrame, issues: LookupTable) -> DataFrame:
    """Compare each published price with the latest forecast issued before its publication date.

    ``issues`` holds the output of `collect_issues_by_quarter`. Prices without a prior forecast are dropped.
    """
    issued_before = F.filter(
        "issues", lambda issue: issue["issued_on"] < col("published_at").cast("date")
    )
    error = col("issued_price") - col("price")
    return (
        issues.join(prices, "inner", spread_by=["revision_id"])
        .select(
            "revision_id", *PRICE_KEY, "price", inline(F.slice(issued_before, 1, 1))
        )
        .drop("issued_on")
        .withColumns(
            {
                "error": error,
                "alert": ALERT_THRESHOLD_DIVISOR * F.abs(error) > F.abs("price"),
            }
        )
    )
