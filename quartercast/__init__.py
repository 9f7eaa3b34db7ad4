"""Clean, model and forecast many quarterly price series at once on Apache Spark."""

from quartercast.config import FeatureSpec, ForecastConfig, TreeSettings
from quartercast.models.linear import LinearRule
from quartercast.models.trees import TreeModel
from quartercast.operators.cleaning import load_extract, price_history
from quartercast.operators.features import add_time_features
from quartercast.operators.forecast import forecast_series
from quartercast.panel import EXTRACT, HISTORY, QUARTERLY, Panel
from quartercast.plans.forecast_job import ForecastRun, run_forecast
from quartercast.plans.inputs import CSV_FILES, read_extract

__all__ = [
    "CSV_FILES",
    "EXTRACT",
    "HISTORY",
    "QUARTERLY",
    "FeatureSpec",
    "ForecastConfig",
    "ForecastRun",
    "LinearRule",
    "Panel",
    "TreeModel",
    "TreeSettings",
    "add_time_features",
    "forecast_series",
    "load_extract",
    "price_history",
    "read_extract",
    "run_forecast",
]
