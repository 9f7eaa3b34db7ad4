"""Chart data for forecast reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from quartercast.operators.features import group_ordered_series
from quartercast.operators.lookup import LookupTable
from quartercast.panel import HISTORY, Panel
from quartercast.workspace import materialize_with_metrics


def build_scatter_table(scored: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Return actual and predicted values with shared limits for both axes of the scatter plot."""
    points = scored.select(
        *panel.load_order,
        *panel.keys,
        panel.date,
        col(panel.value).alias("actual"),
        "baseline",
        col("prediction").alias("predicted"),
    )
    points, axis_limits = materialize_with_metrics(
        points,
        axis_low=F.min(least("actual", "predicted")),
        axis_high=F.max(greatest("actual", "predicted")),
    )
    return points.withColumns(
        {
            name: lit(axis_limits[name]).cast("double")
            for name in ("axis_low", "axis_high")
        }
    )


def add_summary_columns(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the values of a single-row ``summary`` to ``df`` as literal columns."""
    summary_row = summary.first()
    return df.withColumns(
        {
            field.name: lit(summary_row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def choose_region(
    history: DataFrame, requested_region: str | None, panel: Panel = HISTORY
) -> str | None:
    """Return the requested region if it is in the history, otherwise the first region in code point order."""
    region_name = col("region_name")
    is_requested = coalesce(region_name == lit(requested_region or None), lit(False))
    default_region, found = (
        panel.observed(history).agg(F.min(region_name), bool_or(is_requested)).first()
    )
    return requested_region if found else default_region


def choose_regions(
    history: DataFrame, requests: DataFrame, panel: Panel = HISTORY
) -> DataFrame:
    """Resolve each request as in `choose_region`, adding ``matched`` and ``chosen_region`` columns."""
    region_names = (
        panel.observed(history)
        .select(col("region_name").alias("wanted_region"))
        .distinct()
    )
    region_lookup = LookupTable(
        region_names.withColumn("_known", lit(True)), ["wanted_region"]
    )
    default_region = region_lookup.table.agg(F.min("wanted_region")).scalar()
    requested_region = col("wanted_region")
    matched = coalesce(col("_known") & (requested_region != ""), lit(False))
    return region_lookup.join(requests, "left", spread_by=["request_id"]).select(
        *requests.columns,
        matched.alias("matched"),
        when(matched, requested_region)
        .otherwise(default_region)
        .alias("chosen_region"),
    )


def timeline(
    history: DataFrame, forecast: DataFrame, panel: Panel = HISTORY
) -> DataFrame:
    """Return each series' observed values followed by its forecast, numbered by ``point_no``."""
    observed = panel.observed(history)
    history_points = (
        group_ordered_series(observed, panel).row_number("point_no").result()
    )
    history_points = history_points.select(
        *panel.keys, "point_no", lit("history").alias("kind"), panel.date, panel.value
    )
    forecast_points = forecast.join(
        observed.groupBy(*panel.keys).count(), list(panel.keys)
    )
    return history_points.union(
        forecast_points.select(
            *panel.keys,
            col("count") + col("step"),
            lit("forecast"),
            "period_dt",
            "yhat",
        )
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, numbered by ``row_no``. Avoids a full sort."""
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in order_by)
    )
    top_rows = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(row_struct)).alias("_rows"))
    )
    numbered = top_rows.select(posexplode("_rows"))
    return numbered.select(
        (col("pos") + 1).alias("row_no"), *(f"col.{name}" for name in df.columns)
    )
