"""Descriptive housing market statistics and model diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from quartercast.config import LAGS, QUARTERS_PER_YEAR, TreeSettings
from quartercast.functions.quarters import quarter_start
from quartercast.operators.cleaning import AMOUNT_COLUMNS
from quartercast.operators.features import add_quarter_window_aggregates, growth, total
from quartercast.operators.forecast import get_latest_origins
from quartercast.operators.ordered import get_top_n_per_group
from quartercast.operators.quantiles import count_below_and_above
from quartercast.panel import HISTORY, QUARTERLY, Panel

_QUARTER_START_MONTHS = (1, 4, 7, 10)


def compute_affordability_ratios(loaded: DataFrame) -> DataFrame:
    """Compute yearly price, advance and income ratios per region from each quarter's last complete record.

    A single aggregation selects the records of all four quarters, so a task shuffles one row per region and year.
    """
    complete = loaded.filter(col("region_name").isNotNull())
    for name in AMOUNT_COLUMNS:
        complete = complete.filter(col(name) > 0)
    # Records with a null date are grouped into a single quarter under a null year.
    with_quarter = complete.withColumn(
        "_first_month", coalesce(F.month(quarter_start("period_dt")), lit(1))
    )
    quarter_conditions = [
        col("_first_month") == month for month in _QUARTER_START_MONTHS
    ]
    # Use one struct per quarter: twelve separate amounts would double the memory use when a task sees
    # only one quarter of each year.
    records = [
        max_by(struct(*AMOUNT_COLUMNS), when(in_quarter, col("row_id")))
        for in_quarter in quarter_conditions
    ]
    price, advance, income = (
        total(coalesce(record[name], lit(0.0)) for record in records)
        for name in AMOUNT_COLUMNS
    )
    return with_quarter.groupBy(
        "region_name", year("period_dt").alias("calendar_year")
    ).agg(
        total(
            bool_or(in_quarter).cast("int") for in_quarter in quarter_conditions
        ).alias("n_quarters"),
        try_divide(
            price, total(record.isNotNull().cast("int") for record in records)
        ).alias("mean_price"),
        try_divide(price, income).alias("price_to_income"),
        try_divide(advance, price).alias("advance_to_price"),
        try_divide(advance, income).alias("advance_to_income"),
    )


def find_growth_extremes(
    quarterly: DataFrame, panel: Panel = QUARTERLY, count: int = 10
) -> DataFrame:
    """Return the top and bottom ``count`` series by year-over-year growth for each quarter."""
    year_ago = {
        "year_ago_price": (F.max(panel.value), -QUARTERS_PER_YEAR, -QUARTERS_PER_YEAR)
    }
    candidates = (
        add_quarter_window_aggregates(
            quarterly.filter(col(panel.value) > 0), year_ago, panel
        )
        .filter(col("year_ago_price").isNotNull())
        .withColumn("growth", growth(panel.value, "year_ago_price"))
        .withColumn("side", explode(lit(["top", "bottom"])))
        .withColumn(
            "_extreme_first",
            when(col("side") == "top", -col("growth")).otherwise(col("growth")),
        )
    )
    ranked = get_top_n_per_group(
        candidates,
        [panel.date, "side"],
        ["_extreme_first", *panel.keys],
        count,
        "place",
    )
    return ranked.select(
        panel.date,
        "side",
        "place",
        *panel.keys,
        panel.value,
        "year_ago_price",
        "growth",
    )


def correlate_lags(
    features: DataFrame, panel: Panel = HISTORY, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute the Pearson correlation between the value and each of its lags, per series.

    The correlation is null if there are fewer than three pairs or either side is constant.
    """

    def build_correlation_struct(lag: int) -> Column:
        lagged = col(f"lag_{lag}")
        current = when(lagged.isNotNull(), col(panel.value))
        is_defined = (
            (F.count(lagged) >= 3)
            & (F.min(lagged) < F.max(lagged))
            & (F.min(current) < F.max(current))
        )
        pearson = try_divide(
            covar_pop(lagged, current), stddev_pop(lagged) * stddev_pop(current)
        )
        return struct(
            lit(lag).alias("lag_rows"),
            F.count(lagged).alias("n_pairs"),
            when(is_defined, greatest(lit(-1.0), least(lit(1.0), pearson))).alias(
                "correlation"
            ),
        )

    per_series = features.filter(panel.has_key).groupBy(*panel.keys)
    return per_series.agg(
        array(*map(build_correlation_struct, lags)).alias("_lags")
    ).select(*panel.keys, inline("_lags"))


def assess_extrapolation_risk(
    history: DataFrame,
    training: DataFrame,
    panel: Panel = HISTORY,
    min_leaf_rows: int = TreeSettings.min_leaf_rows,
) -> DataFrame:
    """Count the training values below and above each series' latest value.

    A tree predicts means of at least ``min_leaf_rows`` rows, so it cannot track a series with fewer training
    values than that either below or above it. Such a series is flagged as ``at_edge``.
    """
    latest = get_latest_origins(history, panel).select(
        *panel.keys, col("lag_1").alias("last_price")
    )
    population = training.select(col(panel.value).alias("last_price"))
    with_counts = count_below_and_above(
        latest, population, "last_price", spread_by=panel.keys
    )
    at_edge = least("n_below", "n_above") < min_leaf_rows
    return with_counts.select(
        *latest.columns, "n_below", "n_above", at_edge.alias("at_edge")
    )
