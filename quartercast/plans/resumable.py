"""A resumable forecast run that uses a supplied model."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quartercast.config import ALL_DWELLINGS, HORIZON_QUARTERS
from quartercast.models.base import Predictor
from quartercast.operators.cleaning import price_history
from quartercast.operators.features import add_time_features, sort_by_series
from quartercast.operators.forecast import forecast_series
from quartercast.panel import QUARTERLY
from quartercast.plans.inputs import get_input_panel, read_extract
from quartercast.plans.reporting import handle_rejected_files
from quartercast.sources.csv import read_written_csv, write_csv
from quartercast.sources.files import Folder
from quartercast.workspace import materialize

log = logging.getLogger(__name__)


class ResumableRun:
    """Writes ``history``, ``features`` and ``forecast`` as CSV under ``output_dir``, reusing completed outputs.

    Requesting an output builds any missing dependencies. An output is complete only once its commit marker
    exists in ``_receipts``. The marker is written after the data, and outputs without one are overwritten.
    The directory is tied to one input, model and horizon. Use a new one when any of them changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_dir: str,
        model: Predictor,
        horizon: int = HORIZON_QUARTERS,
    ) -> None:
        self.spark = spark
        self.input_path = str(input_path)
        self.output_dir = str(output_dir)
        self.model = model
        self.horizon = horizon
        self._panel = get_input_panel(input_path)
        self._receipts = Folder(spark, f"{output_dir}/_receipts")

    def history(self) -> DataFrame:
        return self._output("history", self._build_history)

    def features(self) -> DataFrame:
        return self._output(
            "features",
            lambda: add_time_features(
                materialize(self.history()), self._panel, sort=True
            ),
        )

    def forecast(self) -> DataFrame:
        return self._output("forecast", self._build_forecast)

    def _build_history(self) -> DataFrame:
        accepted_rows = handle_rejected_files(
            read_extract(self.spark, self.input_path), f"{self.output_dir}/reports"
        )
        return sort_by_series(
            materialize(price_history(accepted_rows, panel=self._panel)), self._panel
        )

    def _build_forecast(self) -> DataFrame:
        forecast = materialize(
            forecast_series(self.features(), self.model, self._panel, self.horizon)
        )
        segment = lit(ALL_DWELLINGS).alias("segment")
        return sort_by_series(
            forecast.select("region_name", "step", "period_dt", segment, "yhat"),
            QUARTERLY,
        )

    def _output(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.output_dir}/{name}"
        marker_name = f"{name}.json"
        run_params = {"input_path": self.input_path, "horizon": self.horizon}
        if not self._receipts.has(marker_name):
            written = write_csv(build(), path)
            self._receipts.publish_json(
                marker_name, {"run": run_params, "schema": written.schema.jsonValue()}
            )
            return written

        marker = self._receipts.read_json(marker_name)
        if marker["run"] != run_params:
            raise ValueError(
                f"{self.output_dir} belongs to another run: {marker['run']}"
            )
        log.info("Reusing %s", path)
        return read_written_csv(self.spark, path, StructType.fromJson(marker["schema"]))
