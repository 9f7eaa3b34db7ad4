"""Operators for the quarterly price revision feed: first releases, corrections and withdrawals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from quartercast.config import LAGS
from quartercast.functions.cells import is_finite
from quartercast.functions.quarters import quarter_start, quarters_after
from quartercast.operators.features import growth
from quartercast.operators.lookup import LookupTable
from quartercast.operators.ordered import OrderedGroups
from quartercast.workspace import materialize

PRICE_KEY = ("region_name", "period_dt")
PUBLICATION_ORDER = ("published_at", "revision_id")


def filter_valid_revisions(feed: DataFrame) -> DataFrame:
    """Keep revisions with a region and either a finite price or a withdrawal, truncating dates to the quarter.

    In the result, a null ``price`` marks a withdrawal. Duplicates are not removed.
    """
    is_withdrawn = col("withdrawn")
    return feed.filter(
        col("region_name").isNotNull() & (is_withdrawn | is_finite("price"))
    ).select(
        "region_name",
        quarter_start("period_dt").alias("period_dt"),
        when(~is_withdrawn, col("price")).alias("price"),
        *PUBLICATION_ORDER,
    )


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each price, with version numbers and validity intervals."""
    revisions = materialize(filter_valid_revisions(feed).distinct())
    versions = (
        OrderedGroups.balanced(revisions, PRICE_KEY, PUBLICATION_ORDER)
        .shift("published_at", {"valid_to": -1})
        .row_number("version_no")
        .result()
    )
    return versions.select(
        "revision_id",
        *PRICE_KEY,
        "version_no",
        "price",
        col("published_at").alias("valid_from"),
        "valid_to",
        (col("valid_to").isNull() & col("price").isNotNull()).alias("is_current"),
    )


def get_first_releases(feed: DataFrame) -> DataFrame:
    """Return the earliest published revision with a price for each region and quarter."""
    priced_revisions = filter_valid_revisions(feed).filter(col("price").isNotNull())
    first_releases = priced_revisions.groupBy(*PRICE_KEY).agg(
        F.min(struct(*PUBLICATION_ORDER, "price")).alias("_first")
    )
    return first_releases.select(*PRICE_KEY, "_first.*")


def summarize_revisions(feed: DataFrame) -> DataFrame:
    """Count the first releases later changed or withdrawn in each quarter, and compute the mean relative change."""
    version = struct(*PUBLICATION_ORDER, "price")
    revisions_by_key = filter_valid_revisions(feed).groupBy(*PRICE_KEY)
    first_and_final = revisions_by_key.agg(
        F.min(when(col("price").isNotNull(), version))["price"].alias("first"),
        F.max(version)["price"].alias("final"),
    )
    relative_change = growth("final", "first")
    return (
        first_and_final.filter(col("first").isNotNull())
        .groupBy("period_dt")
        .agg(
            count("*").alias("n_released"),
            count_if(col("final") != col("first")).alias("n_changed"),
            count_if(col("final").isNull()).alias("n_withdrawn"),
            avg(relative_change).alias("mean_change"),
            avg(F.abs(relative_change)).alias("mean_absolute_change"),
        )
    )


def compute_point_in_time_lags(
    feed: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Return each first release with its lagged prices as of just before its publication.

    Each quarter's revisions are joined to the few later releases that use it as a lag, then filtered and
    aggregated directly. This avoids collecting or sorting a quarter's revisions.
    """
    releases = materialize(get_first_releases(feed))
    lag_cutoffs = (
        releases.withColumn("_lag", explode(lit(list(lags))))
        .groupBy(
            "region_name", quarters_after("period_dt", -col("_lag")).alias("period_dt")
        )
        .agg(
            collect_list(
                struct("_lag", col("published_at").alias("_released_at"))
            ).alias("_askers")
        )
    )
    version = struct(*PUBLICATION_ORDER, "price")
    lagged_prices = (
        LookupTable(lag_cutoffs, PRICE_KEY)
        .join(
            filter_valid_revisions(feed).distinct(), "inner", spread_by=["revision_id"]
        )
        .select("*", inline("_askers"))
        .filter(col("published_at") < col("_released_at"))
        .groupBy(
            "region_name", quarters_after("period_dt", col("_lag")).alias("period_dt")
        )
        .agg(
            *(
                F.max(when(col("_lag") == lag, version))["price"].alias(f"lag_{lag}")
                for lag in lags
            )
        )
    )
    return releases.drop("published_at").join(lagged_prices, list(PRICE_KEY), "left")
