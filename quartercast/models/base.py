"""The model interface that operators depend on."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from quartercast.config import FeatureSpec

OUTPUTS = "_outputs"


class Predictor(Protocol):
    """A model that adds a row-wise ``prediction`` column, such as any fitted MLlib regression pipeline.

    Models may also define:

    - ``prepare(rows)``: adds per-series lookup columns, so operators that score a row repeatedly join only once.
    - ``features``: the input features to supply when forecasting. Defaults to the standard features.
    - ``transform_in_bulk(rows)``: used instead of `transform` when a table is scored only once.
    - ``can_unroll``: if true, forecasting calls ``unroll`` to compute all steps into the `OUTPUTS` array, then passes
      each step its element through ``with_output(rows, output)``.
    - ``rereads_rows``: if true, the forecast origins are materialized first.
    """

    def transform(self, df: DataFrame) -> DataFrame: ...


def prepare_rows(model: Predictor, df: DataFrame) -> DataFrame:
    """Add the model's per-series columns to ``df``, if it has any."""
    return model.prepare(df) if hasattr(model, "prepare") else df


def get_feature_spec(model: Predictor) -> FeatureSpec:
    """Return a spec covering the model's features, or the default spec if it does not declare them."""
    return (
        FeatureSpec.covering(model.features)
        if hasattr(model, "features")
        else FeatureSpec()
    )
