"""Accuracy queries for the baseline, supplied models and published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.config import HORIZON_QUARTERS
from quartercast.functions.quarters import quarters_after
from quartercast.models.champions import pick_champions
from quartercast.models.linear import BLEND, least_squares_summary
from quartercast.operators.backtest import (
    compute_backtest_errors,
    build_backtest_pairs,
    compute_interval_coverage,
)
from quartercast.operators.evaluation import (
    compute_baseline_errors,
    compute_error_percentiles,
    compute_errors_by_series,
    compute_feature_drift,
    score,
)
from quartercast.operators.explanation import (
    rank_importance,
    compute_permutation_importance,
)
from quartercast.operators.features import FEATURES
from quartercast.operators.holdout import get_holdout_rows, get_training_rows
from quartercast.operators.issues import compute_issue_accuracy
from quartercast.operators.market import assess_extrapolation_risk
from quartercast.panel import HISTORY
from quartercast.queries.common import (
    read_history_split,
    read_quarter_prices,
    read_price_history,
)
from quartercast.sources.tables import read_table
from quartercast.workspace import materialize


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the naive previous-price baseline that any model should outperform."""
    return compute_baseline_errors(read_history_split(spark, data_dir))


def formula_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete history row with the fixed blend model and the baseline."""
    return score(read_history_split(spark, data_dir), BLEND).select(
        "obs_id",
        "region_name",
        "period_dt",
        "price",
        "is_test",
        "prediction",
        "baseline",
    )


def region_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors per region for the blend model and the baseline."""
    return compute_errors_by_series(get_holdout_rows(formula_scores(spark, data_dir)))


def error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blend and baseline relative error percentiles per quarter, exposing tail errors that means hide."""
    return compute_error_percentiles(formula_scores(spark, data_dir))


def formula_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the blend model's features by permutation importance on the holdout."""
    return rank_importance(
        compute_permutation_importance(
            get_holdout_rows(read_history_split(spark, data_dir)), BLEND
        ),
        decimals=4,
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the blend model's recursive forecast from every past quarter and return errors by origin and step."""
    return compute_backtest_errors(
        build_backtest_pairs(read_quarter_prices(spark, data_dir), BLEND)
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-step coverage over the last three years for 80% prediction intervals calibrated on earlier data."""
    latest_date = HISTORY.observed(read_price_history(spark, data_dir)).agg(
        F.max("period_dt").alias("day")
    )
    cutoff = latest_date.select(quarters_after("day", -HORIZON_QUARTERS)).first()[0]
    return compute_interval_coverage(
        build_backtest_pairs(read_quarter_prices(spark, data_dir), BLEND), cutoff
    )


def candidate_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate model that best fits each region's training data and report its holdout error."""
    return pick_champions(
        read_history_split(spark, data_dir),
        read_table(spark, data_dir, "candidate_models"),
    )


def linear_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and errors of a least-squares model, an interpretable alternative to tree models."""
    split = read_history_split(spark, data_dir).select("price", "is_test", *FEATURES)
    return least_squares_summary(materialize(split))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and holdout sets."""
    return compute_feature_drift(read_history_split(spark, data_dir))


def extrapolation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's latest price with the training prices to assess extrapolation risk for tree models."""
    training_rows = get_training_rows(read_history_split(spark, data_dir))
    return assess_extrapolation_risk(read_price_history(spark, data_dir), training_rows)


def issued_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts against actual prices, by issue and forecast horizon."""
    return compute_issue_accuracy(
        read_table(spark, data_dir, "issued_forecasts"),
        read_quarter_prices(spark, data_dir),
    )
