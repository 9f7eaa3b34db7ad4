"""End-to-end job that reads raw extracts and writes the history, features, forecast and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quartercast.config import ForecastConfig
from quartercast.operators.cleaning import price_history
from quartercast.operators.explanation import (
    rank_importance,
    compute_permutation_importance,
)
from quartercast.operators.features import build_grouped_features
from quartercast.operators.forecast import forecast_series
from quartercast.operators.holdout import split_series
from quartercast.operators.quarterly import get_last_observed_dates
from quartercast.operators.reports import choose_region, build_scatter_table, timeline
from quartercast.panel import Panel
from quartercast.plans.inputs import get_input_panel, read_extract
from quartercast.plans.reporting import (
    handle_rejected_files,
    write_report,
    write_forecast,
)
from quartercast.plans.training import Examples, Training, train
from quartercast.session import run_concurrently
from quartercast.sources.csv import SOURCE_HEADERS, write_csv
from quartercast.workspace import materialize, materialize_with_count


@dataclass(frozen=True)
class HistoryRunResult:
    """The outputs of a forecast run on a cleaned history.

    ``features`` and ``forecast`` read from the written outputs. ``summary`` is a single row with the holdout
    metrics, the forecast row count and the last observed date of the stalest series.
    """

    config: ForecastConfig
    history: DataFrame
    features: DataFrame
    training: Training
    forecast: DataFrame
    summary: DataFrame
    forecast_path: str
    reports_dir: str
    requested_region: str | None
    timeline_region: str


@dataclass(frozen=True)
class ForecastRun(HistoryRunResult):
    """A `HistoryRunResult` with the loaded ``extract`` and the rejected input files (``refusals``)."""

    extract: DataFrame
    refusals: DataFrame


def run_forecast(
    spark: SparkSession,
    input_path: str,
    output_dir: str = "outputs",
    reports_dir: str = "reports",
    region: str | None = None,
    config: ForecastConfig = ForecastConfig(),
    strict: bool = False,
    source_headers: bool = False,
) -> ForecastRun:
    """Clean the input, train and evaluate one model for all regions, and forecast each region.

    Writes ``history``, ``features`` and ``forecast`` to ``output_dir``. Writes ``refused_files``, ``summary``,
    ``actual_vs_predicted``, ``importances`` and ``timeline`` to ``reports_dir``. The timeline covers ``region``,
    falling back to the first region if it is unknown. Each output is a CSV directory overwritten on every run.

    Rejected files are skipped. They fail the run if ``strict`` is set or no prices remain. With
    ``source_headers``, the three outputs use the source extracts' headers and omit the load order columns.
    """
    extract = read_extract(spark, input_path)
    panel = get_input_panel(input_path)
    history, n_prices = materialize_with_count(price_history(extract.rows, panel=panel))
    handle_rejected_files(extract, reports_dir, strict=strict or not n_prices)
    result = run_on_history(
        history, panel, output_dir, reports_dir, region, config, source_headers
    )
    return ForecastRun(**vars(result), extract=extract.rows, refusals=extract.refusals)


def run_on_history(
    history: DataFrame,
    panel: Panel,
    output_dir: str,
    reports_dir: str,
    region: str | None = None,
    config: ForecastConfig = ForecastConfig(),
    source_headers: bool = False,
) -> HistoryRunResult:
    """Run the remaining steps of `run_forecast` on a cleaned, materialized history.

    Features are computed and sorted once, then reused for both the history output and the holdout split.
    """
    spark = history.sparkSession
    feature_spec = config.features
    series = build_grouped_features(
        history, panel, feature_spec, sort=True
    ).checkpointed()
    examples = Examples.of(
        split_series(series, panel, config.holdout_rows, feature_spec),
        panel,
        feature_spec,
    )
    examples.require_both_sides()

    headers = SOURCE_HEADERS if source_headers else None
    sorted_features = series.result().drop(
        *(panel.load_order if source_headers else ())
    )
    training, timeline_region, features, _ = run_concurrently(
        spark,
        lambda: train(examples, config),
        lambda: choose_region(history, region, panel),
        lambda: write_csv(sorted_features, f"{output_dir}/features", headers),
        lambda: write_csv(
            sorted_features.drop(*feature_spec.names()),
            f"{output_dir}/history",
            headers,
        ),
    )
    forecast_steps = materialize(
        forecast_series(history, training.model, panel, config.horizon)
    )

    forecast_path = f"{output_dir}/forecast"
    summary = _build_summary(
        training,
        get_last_observed_dates(history, panel),
        forecast_steps,
        config.horizon,
    )
    summary_report = _add_string_literals(
        summary,
        forecast=forecast_path,
        requested_region=region,
        timeline_region=timeline_region,
    )
    forecast, *_ = run_concurrently(
        spark,
        lambda: write_forecast(forecast_steps, forecast_path, headers=headers),
        lambda: write_report(
            _compute_feature_importances(training, panel), reports_dir, "importances"
        ),
        lambda: write_report(
            _build_region_timeline(timeline_region, history, forecast_steps, panel),
            reports_dir,
            "timeline",
        ),
        lambda: write_report(
            build_scatter_table(training.holdout, panel),
            reports_dir,
            "actual_vs_predicted",
        ),
        lambda: write_report(summary_report, reports_dir, "summary"),
    )
    return HistoryRunResult(
        config=config,
        history=history,
        features=features,
        training=training,
        forecast=forecast,
        summary=summary,
        forecast_path=forecast_path,
        reports_dir=str(reports_dir),
        requested_region=region,
        timeline_region=timeline_region,
    )


def _compute_feature_importances(training: Training, panel: Panel) -> DataFrame:
    return rank_importance(
        compute_permutation_importance(
            training.holdout, training.model, training.model.features, panel
        )
    )


def _build_region_timeline(
    region: str, history: DataFrame, forecast_steps: DataFrame, panel: Panel
) -> DataFrame:
    in_region = col("region_name") == region
    return timeline(
        history.filter(in_region), forecast_steps.filter(in_region), panel
    ).orderBy("point_no")


def _build_summary(
    training: Training,
    last_observed_dates: DataFrame,
    forecast_steps: DataFrame,
    horizon: int,
) -> DataFrame:
    return training.metrics.select(
        "*",
        lit(horizon).alias("horizon_quarters"),
        forecast_steps.agg(count("*")).scalar().alias("forecast_rows"),
        last_observed_dates.agg(F.min("last_period_dt"))
        .scalar()
        .alias("stalest_period_dt"),
    )


def _add_string_literals(df: DataFrame, **literals: str | None) -> DataFrame:
    return df.withColumns(
        {name: lit(value).cast("string") for name, value in literals.items()}
    )
