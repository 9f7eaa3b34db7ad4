"""Lag, rolling mean and growth features computed within each series."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, quarter, try_divide, when

from quartercast.config import LAGS, QUARTERS_PER_YEAR, FeatureSpec
from quartercast.functions.cells import all_not_null, as_column, is_finite
from quartercast.functions.quarters import quarter_index
from quartercast.operators.ordered import OrderedGroups
from quartercast.operators.skew import repartition_by_range
from quartercast.panel import HISTORY, QUARTERLY, Panel, require_columns

# The standard model features, and a variant whose growth feature does not leak the target.
FEATURES = FeatureSpec().names()
LEAK_FREE_FEATURES = FeatureSpec().names(leak_free=True)


def growth(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``current``, or null if ``previous`` is zero."""
    return try_divide(current, previous) - 1


def total(values: Iterable[Column | str]) -> Column:
    return reduce(operator.add, map(as_column, values))


def row_mean(values: Sequence[Column | str]) -> Column:
    """Return the mean across columns, or null if any of them is null."""
    return total(values) / len(values)


def group_ordered_series(rows: DataFrame, panel: Panel) -> OrderedGroups:
    """Group rows into time-ordered series, splitting skewed ones if the panel can have any."""
    if panel.load_order:
        return OrderedGroups.balanced(rows, panel.keys, panel.order)
    return OrderedGroups(rows, panel.keys, panel.order)


def drop_missing_values(history: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    return history.filter(is_finite(panel.value))


def sort_by_series(rows: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Sort by series, date and load order. Including load order lets Spark split one series across tasks.

    ``rows`` is counted and then sampled to choose the range boundaries, so materialize expensive inputs first.
    """
    sort_keys = [*map(asc_nulls_last, panel.keys), *panel.order]
    return repartition_by_range(rows, rows.count(), *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def build_grouped_features(
    history: DataFrame,
    panel: Panel = HISTORY,
    spec: FeatureSpec = FeatureSpec(),
    sort: bool = False,
) -> OrderedGroups:
    """Like `add_time_features`, but keep the result grouped so later per-series steps avoid another shuffle."""
    require_columns(history, panel.columns)
    offsets = sorted({*spec.lags, QUARTERS_PER_YEAR, *range(1, spec.mean_over + 1)})
    lag_names = {offset: f"_back_{offset}" for offset in offsets}

    series_features = {f"lag_{lag}": col(lag_names[lag]) for lag in spec.lags}
    series_features[spec.mean_name] = row_mean(
        [lag_names[lag] for lag in range(spec.mean_over, 0, -1)]
    )
    series_features["yoy_growth"] = growth(panel.value, lag_names[QUARTERS_PER_YEAR])
    has_key = panel.has_key
    columns = {name: when(has_key, value) for name, value in series_features.items()}
    columns["quarter"] = quarter(panel.date)

    return (
        group_ordered_series(drop_missing_values(history, panel), panel)
        .shift(
            col(panel.value).cast("double"),
            {name: lag for lag, name in lag_names.items()},
            sort_groups=sort,
        )
        .transform(lambda rows: rows.withColumns(columns).drop(*lag_names.values()))
    )


def add_time_features(
    history: DataFrame,
    panel: Panel = HISTORY,
    spec: FeatureSpec = FeatureSpec(),
    sort: bool = False,
) -> DataFrame:
    """Keep rows with a finite value and add ``lag_k``, the mean of prior values, ``yoy_growth`` and ``quarter``.

    Lags are row-based, so they skip missing quarters and count a duplicate date as another step. Rows with
    a null key belong to no series and get only ``quarter``. Other columns pass through.

    With ``sort``, the output is ordered as in `sort_by_series` without an extra shuffle.
    """
    return build_grouped_features(history, panel, spec, sort).result()


def add_lagged_growth(features: DataFrame) -> DataFrame:
    """Add ``lagged_growth``, the growth from ``lag_4`` to ``lag_1``, which does not leak the target."""
    return features.withColumn("lagged_growth", growth("lag_1", "lag_4"))


def filter_complete_rows(
    features: DataFrame, panel: Panel = HISTORY, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Keep the rows usable for training, where the target and all features are non-null."""
    return features.filter(all_not_null(panel.value, *spec.names()))


def build_leak_free_examples(history: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Build complete feature rows from a history, including all of `LEAK_FREE_FEATURES`."""
    return add_lagged_growth(
        filter_complete_rows(add_time_features(history, panel), panel)
    )


def add_quarter_window_aggregates(
    quarterly_df: DataFrame,
    frames: Mapping[str, tuple[Column, int, int]],
    panel: Panel = QUARTERLY,
) -> DataFrame:
    """Add per-series window aggregates over range frames measured in calendar quarters.

    ``frames`` maps column names to ``(aggregate, start_offset, end_offset)``. All windows share one sort.
    """
    window = Window.partitionBy(*panel.keys).orderBy("_quarter_index")
    columns = {
        name: aggregate.over(window.rangeBetween(start_offset, end_offset))
        for name, (aggregate, start_offset, end_offset) in frames.items()
    }
    indexed_df = quarterly_df.withColumn("_quarter_index", quarter_index(panel.date))
    return indexed_df.withColumns(columns).drop("_quarter_index")


def add_calendar_features(
    quarterly_df: DataFrame, panel: Panel = QUARTERLY
) -> DataFrame:
    """Add leak-free features whose lags are measured in calendar quarters rather than rows."""
    lag_frames = {
        f"_back_{lag}": (F.max(panel.value), -lag, -lag)
        for lag in range(QUARTERS_PER_YEAR, 0, -1)
    }
    return (
        add_quarter_window_aggregates(quarterly_df, lag_frames, panel)
        .withColumns({f"lag_{lag}": col(f"_back_{lag}") for lag in LAGS})
        .withColumn("roll_mean_4", row_mean(list(lag_frames)))
        .transform(add_lagged_growth)
        .withColumn("quarter", quarter(panel.date))
        .drop(*lag_frames)
    )
