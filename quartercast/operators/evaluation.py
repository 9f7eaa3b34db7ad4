"""Score models and compare their errors with the last-value baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    count,
    count_if,
    from_json,
    lit,
    percentile_approx,
    size,
    try_divide,
    when,
)

from quartercast.functions.errors import error_metrics, mae, relative_error
from quartercast.functions.quarters import quarter_start
from quartercast.models.base import Predictor
from quartercast.operators.features import FEATURES
from quartercast.panel import HISTORY, Panel
from quartercast.sources.tables import literal_table

_SKETCH_ACCURACY = 1_000
_DRIFT_GRID_POINTS = 500


def add_baseline(features_df: DataFrame) -> DataFrame:
    """Add ``baseline``, the naive prediction that the last value repeats."""
    return features_df.withColumn("baseline", col("lag_1"))


def score(features_df: DataFrame, model: Predictor) -> DataFrame:
    """Add the model's ``prediction`` and the ``baseline`` to complete feature rows."""
    transform = getattr(model, "transform_in_bulk", model.transform)
    return add_baseline(
        transform(features_df).select(*features_df.columns, "prediction")
    )


def split_count_exprs() -> list[Column]:
    is_test = col("is_test")
    return [
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
    ]


def compute_baseline_errors(split_df: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Return one row with the train and test row counts and the baseline's errors over all test rows."""
    test_value = when(col("is_test"), col(panel.value))
    return add_baseline(split_df).agg(
        *split_count_exprs(), *error_metrics(test_value, "baseline", "baseline_")
    )


def model_and_baseline_error_exprs(actual: str) -> list[Column]:
    return [
        *error_metrics(actual, "prediction"),
        *error_metrics(actual, "baseline", "baseline_"),
    ]


def compute_errors_by_predictor(
    df: DataFrame, actual: str, predictors: Sequence[str]
) -> DataFrame:
    """Return one row of pooled error metrics for each prediction column in ``predictors``."""
    unpivoted_df = df.unpivot(actual, list(predictors), "predictor", "prediction")
    return unpivoted_df.groupBy("predictor").agg(*error_metrics(actual, "prediction"))


def compute_errors_by_series(scored_df: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Compute error metrics per series. A ``relative_mae`` below 1 means that the model beats the baseline."""
    errors_df = scored_df.groupBy(*panel.keys).agg(
        count("*").alias("test_rows"),
        *error_metrics(panel.value, "prediction"),
        mae(panel.value, "baseline").alias("baseline_mae"),
    )
    return errors_df.withColumn("relative_mae", try_divide("mae", "baseline_mae"))


def compute_error_percentiles(
    scored_df: DataFrame, panel: Panel = HISTORY
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of the relative error per predictor and quarter."""
    errors_df = scored_df.filter(col(panel.value) != 0).select(
        quarter_start(panel.date).alias(panel.date),
        relative_error(panel.value, "prediction").alias("model"),
        relative_error(panel.value, "baseline").alias("baseline"),
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = percentile_approx("error", list(percentiles.values()), _SKETCH_ACCURACY)
    return (
        errors_df.unpivot(panel.date, ["model", "baseline"], "predictor", "error")
        .groupBy("predictor", panel.date)
        .agg(
            count("*").alias("n_rows"),
            *(sketch[index].alias(name) for index, name in enumerate(percentiles)),
            F.max("error").alias("max_error"),
        )
    )


def compute_feature_drift(
    split_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's train and test means and the Kolmogorov-Smirnov distance between the two splits.

    The distance is computed from 500 evenly spaced quantiles per split, collected in a single pass.
    The grid and the sketch each add about 0.001 of error to a split's CDF, so the result is accurate to 0.005.
    """
    grid = [(point + 0.5) / _DRIFT_GRID_POINTS for point in range(_DRIFT_GRID_POINTS)]
    levels = from_json(lit(str(grid)), "array<double>")
    splits = {
        "train": when(~col("is_test"), col("value")),
        "test": when(col("is_test"), col("value")),
    }

    def cdf_distance(threshold: Column) -> Column:
        train_count, test_count = (
            size(F.filter(split, lambda quantile: quantile <= threshold))
            for split in splits
        )
        return F.abs(train_count - test_count) / _DRIFT_GRID_POINTS

    # A row with a null is_test affects no metric, but keeps every feature in the output if both splits are empty.
    placeholder_df = literal_table(split_df.sparkSession, [(None,)], "is_test boolean")
    return (
        split_df.unionByName(placeholder_df, allowMissingColumns=True)
        .unpivot("is_test", list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            *split_count_exprs(),
            *(avg(values).alias(f"{split}_mean") for split, values in splits.items()),
            *(
                percentile_approx(values, levels, _SKETCH_ACCURACY).alias(split)
                for split, values in splits.items()
            ),
        )
        .withColumn("distance", array_max(F.transform(concat(*splits), cdf_distance)))
        .drop(*splits)
    )
