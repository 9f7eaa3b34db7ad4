"""Classical time series methods, fitted per series of a quarterly panel. Unlike trees, they extrapolate trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    exp,
    get,
    log,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from quartercast.config import HORIZON_QUARTERS, QUARTERS_PER_YEAR
from quartercast.functions.quarters import QUARTERS_OF_YEAR, quarter_index
from quartercast.operators.features import (
    add_quarter_window_aggregates,
    row_mean,
    total,
)
from quartercast.operators.forecast import add_future_quarters
from quartercast.panel import QUARTERLY, Panel

MIN_QUARTERS = 2 * QUARTERS_PER_YEAR
# Weights of a centred one-year moving average, keyed by offset in quarters.
_TREND_WEIGHTS = {-2: 1, -1: 2, 0: 2, 1: 2, 2: 1}


def adjust_seasonally(quarterly: DataFrame, panel: Panel = QUARTERLY) -> DataFrame:
    """Decompose positive values into a ``trend`` and a multiplicative ``seasonal_index``, then divide by the index.

    Each series' four indices are normalised to a mean of 1. They are null if any quarter of the year has no trend
    estimate.
    """
    value = col(panel.value)
    season = F.quarter(panel.date)
    offset_aggs = {
        f"_near_{n}": (F.max(value), offset, offset)
        for n, offset in enumerate(_TREND_WEIGHTS)
    }
    weighted_sum = total(
        col(name) * weight for name, weight in zip(offset_aggs, _TREND_WEIGHTS.values())
    )
    series_window = Window.partitionBy(*panel.keys)
    ratios = {
        f"_ratio_{quarter}": avg(when(season == quarter, value / col("trend"))).over(
            series_window
        )
        for quarter in QUARTERS_OF_YEAR
    }
    return (
        add_quarter_window_aggregates(quarterly.filter(value > 0), offset_aggs, panel)
        .withColumn("trend", weighted_sum / sum(_TREND_WEIGHTS.values()))
        .withColumns(ratios)
        .withColumn(
            "seasonal_index",
            element_at(array(*ratios), season) / row_mean(list(ratios)),
        )
        .withColumn("adjusted_price", value / col("seasonal_index"))
        .drop(*offset_aggs, *ratios)
    )


def holt_winters_forecast(
    regular_df: DataFrame,
    panel: Panel = QUARTERLY,
    horizon: int = HORIZON_QUARTERS,
    alpha: float = 0.5,
    beta: float = 0.1,
    gamma: float = 0.3,
) -> DataFrame:
    """Return additive Holt-Winters forecasts for series with at least two years of data. The panel must have no gaps.

    ``alpha``, ``beta`` and ``gamma`` are the smoothing parameters for level, trend and seasonality. The recurrence is
    computed as a fold over an array with one value per calendar quarter.
    """
    values = col("_values")
    first_year_mean = row_mean([values[t] for t in range(QUARTERS_PER_YEAR)])
    second_year_mean = row_mean(
        [values[t] for t in range(QUARTERS_PER_YEAR, 2 * QUARTERS_PER_YEAR)]
    )
    initial_state = struct(
        first_year_mean.alias("level"),
        ((second_year_mean - first_year_mean) / QUARTERS_PER_YEAR).alias("trend"),
        array(*(values[t] - first_year_mean for t in range(QUARTERS_PER_YEAR))).alias(
            "seasons"
        ),
    )

    def update_state(state: Column, value: Column) -> Column:
        """Apply one smoothing step. ``seasons`` is a queue with the next quarter's seasonal component first."""
        season = state["seasons"][0]
        level = alpha * (value - season) + (1 - alpha) * (
            state["level"] + state["trend"]
        )
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        updated_season = gamma * (value - level) + (1 - gamma) * season
        seasons = array(
            *(state["seasons"][t] for t in range(1, QUARTERS_PER_YEAR)), updated_season
        )
        return struct(
            level.alias("level"), trend.alias("trend"), seasons.alias("seasons")
        )

    ordered_values = sort_array(collect_list(struct(panel.date, panel.value)))[
        panel.value
    ]
    fitted = (
        regular_df.groupBy(*panel.keys)
        .agg(
            count("*").alias("_length"),
            F.max(panel.date).alias("origin_dt"),
            ordered_values.alias("_values"),
        )
        .filter(col("_length") >= MIN_QUARTERS)
        .withColumn(
            "_end",
            aggregate(
                F.slice(values, QUARTERS_PER_YEAR + 1, size(values)),
                initial_state,
                update_state,
            ),
        )
    )
    final_state, step = col("_end"), col("step")
    yhat = (
        final_state["level"]
        + step * final_state["trend"]
        + get(final_state["seasons"], (step - 1) % QUARTERS_PER_YEAR)
    )
    return add_future_quarters(fitted, horizon).select(
        *panel.keys, "step", "period_dt", yhat.alias("yhat")
    )


def trend_and_season_forecast(
    quarterly: DataFrame, panel: Panel = QUARTERLY, horizon: int = HORIZON_QUARTERS
) -> DataFrame:
    """Forecast each series from a log-linear trend with one intercept per season.

    The least-squares fit has a closed form: the slope uses the pooled within-season covariance of time and log
    value, and each season's line passes through that season's means.
    """
    time = quarter_index(panel.date).cast("double")
    log_value = log(panel.value)
    positive_df = quarterly.filter(col(panel.value) > 0).repartition(*panel.keys)
    season_stats = positive_df.groupBy(
        *panel.keys, F.quarter(panel.date).alias("_season")
    ).agg(
        count("*").alias("_n"),
        F.max(panel.date).alias("_last"),
        struct(avg(time).alias("time"), avg(log_value).alias("level")).alias("_centre"),
        covar_pop(time, log_value).alias("_covariance"),
        var_pop(time).alias("_variance"),
    )
    slope = try_divide(
        F.sum(col("_n") * col("_covariance")), F.sum(col("_n") * col("_variance"))
    )
    fitted = (
        season_stats.groupBy(*panel.keys)
        .agg(
            F.sum("_n").cast("int").alias("n_prices"),
            F.max("_last").alias("origin_dt"),
            slope.alias("_slope"),
            map_from_entries(collect_list(struct("_season", "_centre"))).alias(
                "_centres"
            ),
        )
        .filter(
            (col("n_prices") >= MIN_QUARTERS) & (size("_centres") == QUARTERS_PER_YEAR)
        )
    )
    season_means = element_at("_centres", F.quarter("period_dt"))
    log_forecast = season_means["level"] + col("_slope") * (
        quarter_index("period_dt") - season_means["time"]
    )
    return add_future_quarters(fitted, horizon).select(
        *panel.keys,
        "step",
        "period_dt",
        "n_prices",
        exp(col("_slope") * QUARTERS_PER_YEAR).alias("yearly_factor"),
        exp(log_forecast).alias("yhat"),
    )
