"""Quarterly resampling of panels, with checks for duplicates, gaps, spikes and freshness.

Resampling to quarters is a simple aggregation that mostly runs before the shuffle. Each series then has at
most one row per calendar quarter, regardless of its input size, so windows over whole series are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lead,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from quartercast.functions.quarters import (
    quarter_start,
    quarters_after,
    quarters_between,
)
from quartercast.operators.features import add_quarter_window_aggregates
from quartercast.operators.ordered import get_latest_per_key
from quartercast.panel import HISTORY, QUARTERLY, Panel


def deduplicate_quarterly_values(
    history: DataFrame, panel: Panel = HISTORY
) -> DataFrame:
    """Return the last loaded finite value for each series and quarter, dated at the quarter start."""
    return _group_by_quarter(history, panel).agg(
        max_by(panel.value, _load_order_expr(panel)).alias(panel.value)
    )


def deduplicate_quarterly_rows(history: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Deduplicate as in `deduplicate_quarterly_values`, but keep full rows with their original dates."""
    with_quarter = panel.observed(history).withColumn(
        "_quarter", quarter_start(panel.date)
    )
    return get_latest_per_key(
        with_quarter, [*panel.keys, "_quarter"], panel.load_order
    ).drop("_quarter")


def compute_quarterly_means(events: DataFrame, panel: Panel) -> DataFrame:
    """Average the finite values for each series and quarter, dated at the quarter start."""
    return _group_by_quarter(events, panel).agg(avg(panel.value).alias(panel.value))


def find_duplicate_quarters(history: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Return quarters in which a series has multiple rows, with the value range and last loaded value."""
    per_value = _group_by_quarter(history, panel, panel.value).agg(
        F.count("*").alias("n_rows"),
        F.max(_load_order_expr(panel)).alias("last_obs_id"),
    )
    return (
        per_value.groupBy(*panel.keys, panel.date)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_prices"),
            F.min(panel.value).alias("min_price"),
            F.max(panel.value).alias("max_price"),
            F.max("last_obs_id").alias("last_obs_id"),
            max_by(panel.value, "last_obs_id").alias("last_price"),
        )
        .filter(col("n_rows") > 1)
    )


def find_gaps(quarterly: DataFrame, panel: Panel = QUARTERLY) -> DataFrame:
    """Return the ranges of missing quarters between consecutive observations of each series."""
    return (
        quarterly.withColumn("_next", lead(panel.date).over(panel.window))
        .select(
            *panel.keys,
            quarters_after(panel.date, 1).alias("gap_start"),
            quarters_after("_next", -1).alias("gap_end"),
            (quarters_between(panel.date, "_next") - 1).alias("n_quarters"),
        )
        .filter(col("n_quarters") > 0)
    )


def fill_gaps(quarterly: DataFrame, panel: Panel = QUARTERLY) -> DataFrame:
    """Fill missing quarters between the observations of each series by linear interpolation."""
    span = quarters_between(panel.date, lead(panel.date).over(panel.window))
    value_delta = lead(panel.value).over(panel.window) - col(panel.value)
    offset = col("_offset")
    interpolated = col(panel.value) + col("_rise") * offset / col("_span")
    return (
        quarterly.withColumns({"_span": coalesce(span, lit(1)), "_rise": value_delta})
        .withColumn("_offset", explode(sequence(lit(0), col("_span") - 1)))
        .select(
            *panel.keys,
            quarters_after(panel.date, offset).alias(panel.date),
            when(offset > 0, interpolated)
            .otherwise(col(panel.value))
            .alias(panel.value),
            (offset > 0).alias("is_filled"),
        )
    )


def flag_spikes(
    quarterly: DataFrame,
    panel: Panel = QUARTERLY,
    window_radius: int = 4,
    factor: float = 2.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Flag outliers in a ``reason`` column, which is null for all other values.

    A value is an outlier if it is not positive, or differs by more than a factor of ``factor`` from the
    ``local_median`` of the series' other values within ``window_radius`` quarters.
    """
    values = collect_list(panel.value)
    with_neighbours = add_quarter_window_aggregates(
        quarterly,
        {"_before": (values, -window_radius, -1), "_after": (values, 1, window_radius)},
        panel,
    )
    value = col(panel.value)
    count = col("n_neighbours")
    median = col("local_median")
    middle_values = [
        get("_sorted", shiftright(position, 1)) for position in (count - 1, count)
    ]
    reason = (
        when(value <= 0, "not_positive")
        .when(count < min_neighbours, None)
        .when(value > median * factor, "high")
        .when(value < median / factor, "low")
    )
    return (
        with_neighbours.withColumn("_sorted", sort_array(concat("_before", "_after")))
        .withColumn("n_neighbours", size("_sorted"))
        .withColumn("local_median", (middle_values[0] + middle_values[1]) / 2)
        .withColumn("reason", reason)
        .drop("_before", "_after", "_sorted")
    )


def repair_spikes(quarterly: DataFrame, panel: Panel = QUARTERLY) -> DataFrame:
    """Drop outliers and interpolate with `fill_gaps`. Outliers at either end of a series are not replaced."""
    valid_df = flag_spikes(quarterly, panel).filter(col("reason").isNull())
    return fill_gaps(valid_df.select(*panel.columns), panel)


def get_last_observed_dates(history: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Return each series' latest date with an observed value as ``last_period_dt``."""
    return (
        panel.observed(history)
        .groupBy(*panel.keys)
        .agg(F.max(panel.date).alias("last_period_dt"))
    )


def compute_freshness(history: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Return each series' last date, its lag in quarters behind the freshest series, and the earliest last date."""
    last_dates = get_last_observed_dates(history, panel)
    date_bounds = struct(
        F.min("last_period_dt").alias("stalest"),
        F.max("last_period_dt").alias("newest"),
    )
    return last_dates.withColumn("_ends", last_dates.agg(date_bounds).scalar()).select(
        *last_dates.columns,
        quarters_between("last_period_dt", "_ends.newest").alias("quarters_behind"),
        col("_ends.stalest").alias("stalest_period_dt"),
    )


def _group_by_quarter(df: DataFrame, panel: Panel, *extra_keys: str) -> GroupedData:
    return panel.observed(df).groupBy(
        *panel.keys, quarter_start(panel.date).alias(panel.date), *extra_keys
    )


def _load_order_expr(panel: Panel) -> Column:
    """Return the load order key. A single column is not wrapped, as a struct would force a sort-based aggregate."""
    return (
        col(*panel.load_order)
        if len(panel.load_order) == 1
        else struct(*panel.load_order)
    )
