"""Rolling-origin backtests of recursive forecasts, and prediction intervals derived from their errors."""

from __future__ import annotations

import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from quartercast.config import HORIZON_QUARTERS
from quartercast.functions.errors import error_metrics, mae
from quartercast.functions.quarters import quarter_index
from quartercast.models.base import Predictor, get_feature_spec
from quartercast.operators.evaluation import add_baseline
from quartercast.operators.forecast import get_all_origins, forecast_from_origins
from quartercast.operators.lookup import LookupTable
from quartercast.operators.quantiles import compute_exact_quantiles
from quartercast.panel import HISTORY, QUARTERLY, Panel
from quartercast.workspace import materialize


def build_backtest_pairs(
    quarterly_df: DataFrame,
    model: Predictor,
    panel: Panel = QUARTERLY,
    horizon: int = HORIZON_QUARTERS,
) -> DataFrame:
    """Forecast from every past quarter and pair each ``yhat`` with the ``actual`` value, where one exists.

    Future actuals are attached to each origin row to avoid shuffling the pairs, which outnumber the input
    rows by a factor of ``horizon``. ``baseline`` is the value at the origin.
    """
    indexed_df = quarterly_df.withColumn("_origin", quarter_index(panel.date))
    actuals = collect_list(struct("_origin", panel.value)).over(
        panel.window.rowsBetween(1, horizon)
    )
    origins_df = get_all_origins(
        indexed_df.withColumn("_ahead", map_from_entries(actuals)),
        panel,
        get_feature_spec(model),
    )
    return (
        forecast_from_origins(add_baseline(origins_df), model, horizon)
        .withColumn("actual", try_element_at("_ahead", col("_origin") + col("step")))
        .filter(col("actual").isNotNull())
        .drop("_origin", "_ahead")
    )


def compute_backtest_errors(pairs_df: DataFrame) -> DataFrame:
    """Compute error metrics per origin and step across all series, from the output of `build_backtest_pairs`."""
    return pairs_df.groupBy("origin_dt", "step").agg(
        count("*").alias("n_pairs"),
        *error_metrics("actual", "yhat"),
        mae("actual", "baseline").alias("baseline_mae"),
    )


def add_prediction_intervals(
    forecast_df: DataFrame,
    pairs_df: DataFrame,
    panel: Panel = HISTORY,
    coverage: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Add prediction intervals using per-step quantiles of the backtest's actual-to-forecast ratios."""
    positive_df = pairs_df.filter((col("yhat") > 0) & (col("actual") > 0))
    ratios_df = materialize(
        positive_df.select("step", (col("actual") / col("yhat")).alias("ratio"))
    )
    tail_prob = (1 - coverage) / 2
    bounds_df = compute_exact_quantiles(
        ratios_df,
        ["step"],
        "ratio",
        {"_low": tail_prob, "_high": 1 - tail_prob},
        "n_pairs",
    )
    endpoints = [col("yhat") * col(ratio) for ratio in ("_low", "_high")]
    return (
        LookupTable(bounds_df, ["step"])
        .join(forecast_df, "left", spread_by=panel.keys)
        .select(
            *forecast_df.columns,
            least(*endpoints).alias("yhat_low"),
            greatest(*endpoints).alias("yhat_high"),
            coalesce("n_pairs", lit(0)).alias("n_pairs"),
        )
    )


def compute_interval_coverage(
    pairs_df: DataFrame, cutoff: datetime.date | None, panel: Panel = QUARTERLY
) -> DataFrame:
    """Compute per-step coverage of intervals calibrated up to ``cutoff``, for forecasts made on or after that date."""
    train_df = pairs_df.filter(col("period_dt") <= cutoff)
    test_df = pairs_df.filter(col("origin_dt") >= cutoff)
    actual = col("actual")
    low = col("yhat_low")
    high = col("yhat_high")
    flags = {
        "share_below": actual < low,
        "share_inside": actual.between(low, high),
        "share_above": actual > high,
    }
    return (
        add_prediction_intervals(test_df, train_df, panel)
        .filter(col("n_pairs") > 0)
        .groupBy("step", "n_pairs")
        .agg(
            count("*").alias("n_checked"),
            *(avg(flag.cast("int")).alias(name) for name, flag in flags.items()),
        )
    )
