"""Forecast every market segment of an extract in one run."""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from quartercast.config import ForecastConfig
from quartercast.operators.forecast import (
    add_last_price,
    forecast_from_origins,
    get_latest_origins,
)
from quartercast.operators.reports import add_summary_columns
from quartercast.panel import EXTRACT, Panel
from quartercast.plans.reporting import write_report, write_forecast
from quartercast.plans.training import history_examples, train
from quartercast.session import run_concurrently
from quartercast.sources.tables import literal_table
from quartercast.workspace import materialize, materialize_partitioned

_FORECAST_SCHEMA = (
    "segment string, region_name string, step int, period_dt date, n_prices bigint, last_price double, "
    "train_rows bigint, baseline_mae double, yhat double"
)


def forecast_segments(
    segments: DataFrame,
    output_dir: str,
    reports_dir: str,
    config: ForecastConfig = ForecastConfig(),
    panel: Panel = EXTRACT,
) -> DataFrame:
    """Train, evaluate and forecast with a separate model for each segment of a long-format history.

    Writes ``forecast`` to ``output_dir`` and ``metrics`` to ``reports_dir``, in a subdirectory named after
    each segment. Assumes a small number of segments and skips those without training rows.
    """
    spark = segments.sparkSession
    histories = materialize_partitioned(
        segments.select("segment", *panel.columns), "segment"
    )
    empty_forecast = literal_table(spark, [], _FORECAST_SCHEMA)

    def forecast_segment(segment: str) -> DataFrame:
        history = histories[segment]
        examples = history_examples(history, config, panel)
        if not examples.n_train:
            return empty_forecast
        training = train(examples, config)
        segment_dir = re.sub(r"\W+", "_", segment.lower())
        labelled_metrics = training.metrics.select(lit(segment).alias("segment"), "*")
        metrics = write_report(labelled_metrics, reports_dir, f"{segment_dir}/metrics")

        price_counts = (
            panel.observed(history)
            .groupBy(*panel.keys)
            .agg(count("*").alias("n_prices"))
        )
        origins = add_last_price(
            get_latest_origins(history, panel, config.features)
        ).join(price_counts, list(panel.keys))
        forecast = materialize(
            forecast_from_origins(origins, training.model, config.horizon)
        )
        write_forecast(forecast, f"{output_dir}/{segment_dir}/forecast", segment)
        return add_summary_columns(forecast, metrics).select(*empty_forecast.columns)

    forecasts = run_concurrently(
        spark, *(partial(forecast_segment, segment) for segment in sorted(histories))
    )
    return reduce(DataFrame.unionByName, forecasts, empty_forecast)
