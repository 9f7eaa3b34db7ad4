"""Linear price models with fixed or least-squares coefficients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from quartercast.functions.errors import mae, rmse
from quartercast.operators.features import FEATURES
from quartercast.operators.holdout import get_training_rows
from quartercast.panel import HISTORY, Panel

_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearRule:
    """Predicts the intercept plus a weighted sum of feature columns."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @property
    def features(self) -> Sequence[str]:
        return tuple(self.weights)

    @property
    def prediction(self) -> Column:
        terms = (
            f"`{name}` * double('{weight}')" for name, weight in self.weights.items()
        )
        return expr(" + ".join([f"double('{self.intercept}')", *terms]))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction)


# A fixed blend of recent prices, for jobs that need a model whose predictions can be verified by hand.
BLEND = LinearRule(
    {
        "lag_1": 0.5,
        "lag_4": 0.25,
        "roll_mean_4": 0.25,
        "yoy_growth": 1000,
        "quarter": 10,
    }
)


def fit_least_squares(
    df: DataFrame, label: str, features: Sequence[str] = FEATURES
) -> LinearRule | None:
    """Fit an ordinary least-squares model, or return None if ``df`` is empty.

    One pass computes the means and a second the covariances. The small system is solved on standardised
    features with a pseudo-inverse, so constant and collinear features still give an exact minimum.
    """
    columns = (*features, label)
    n_rows, *means = df.agg(count("*"), *map(avg, columns)).first()
    if not n_rows:
        return None
    centred = [col(name) - mean for name, mean in zip(columns, means)]
    upper_indices = np.triu_indices(len(columns))
    entries = df.agg(
        *(F.sum(centred[i] * centred[j]) / n_rows for i, j in zip(*upper_indices))
    ).first()

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = entries
    stddev = np.sqrt(np.diag(covariance)[:-1])
    scale = np.where(stddev > _RANK_TOLERANCE * np.abs(means[:-1]), stddev, np.inf)
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(
            correlation, covariance[:-1, -1] / scale, rcond=_RANK_TOLERANCE
        )[0]
        / scale
    )
    return LinearRule(
        dict(zip(features, weights.tolist())), float(means[-1] - weights @ means[:-1])
    )


def least_squares_summary(split_df: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Fit on the training set and return each ``term`` with its ``coefficient`` and the model's error metrics."""
    model = fit_least_squares(get_training_rows(split_df), panel.value) or LinearRule(
        {}
    )
    terms = {"intercept": model.intercept, **model.weights}
    train_label = when(~col("is_test"), col(panel.value))
    test_label = when(col("is_test"), col(panel.value))
    metrics_df = model.transform(split_df).agg(
        count(train_label).alias("train_rows"),
        rmse(train_label, "prediction").alias("train_rmse"),
        mae(test_label, "prediction").alias("test_mae"),
    )
    exploded_terms = explode(
        map_from_arrays(lit(list(terms)), lit(list(terms.values())))
    )
    return metrics_df.filter(col("train_rows") > 0).select(
        exploded_terms.alias("term", "coefficient"), "*"
    )
