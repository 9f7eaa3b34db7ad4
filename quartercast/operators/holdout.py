"""Train/test splitting that holds out the latest rows of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quartercast.config import HOLDOUT_ROWS, FeatureSpec
from quartercast.operators.features import (
    filter_complete_rows,
    group_ordered_series,
    build_grouped_features,
)
from quartercast.operators.ordered import OrderedGroups
from quartercast.panel import HISTORY, Panel, require_columns


def split_features(
    features: DataFrame,
    panel: Panel = HISTORY,
    holdout_rows: int = HOLDOUT_ROWS,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Keep complete rows, rank them newest first per series in ``rank_desc`` and add the ``is_test`` flag.

    Ties on date are broken by load order, with the first loaded row ranked as newer.
    """
    require_columns(features, [*panel.columns, *spec.names()])
    return split_series(
        group_ordered_series(features, panel), panel, holdout_rows, spec
    )


def split_history(
    history: DataFrame,
    panel: Panel = HISTORY,
    holdout_rows: int = HOLDOUT_ROWS,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Build time features from the history and split them as in `split_features`, sharing one shuffle."""
    return split_series(
        build_grouped_features(history, panel, spec), panel, holdout_rows, spec
    )


def split_series(
    series: OrderedGroups, panel: Panel, holdout_rows: int, spec: FeatureSpec
) -> DataFrame:
    """Split already grouped features as in `split_features`."""
    ranked = (
        series.transform(lambda df: filter_complete_rows(df, panel, spec))
        .recency_rank("rank_desc")
        .result()
    )
    return ranked.withColumn("is_test", col("rank_desc") <= holdout_rows)


def get_training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(~col("is_test"))


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("is_test"))
