"""Writers for job outputs: published forecasts, report tables and rejected file reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quartercast.config import ALL_DWELLINGS
from quartercast.operators.cleaning import FileValidationResult
from quartercast.operators.features import sort_by_series
from quartercast.panel import QUARTERLY
from quartercast.sources.csv import write_csv

log = logging.getLogger(__name__)

_MAX_MESSAGE_ROWS = 20


def write_forecast(
    forecast: DataFrame,
    path: str,
    segment: str = ALL_DWELLINGS,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write date, region, segment and ``yhat`` as CSV sorted by region and date, and return a scan of the output."""
    output = forecast.select(
        "period_dt", "region_name", lit(segment).alias("segment"), "yhat"
    )
    return write_csv(sort_by_series(output, QUARTERLY), path, headers)


def write_report(df: DataFrame, reports_dir: str, name: str) -> DataFrame:
    """Write a report to ``reports_dir``, log its first rows, and return a scan of the output."""
    path = f"{reports_dir}/{name}"
    written = write_csv(df, path)
    if log.isEnabledFor(logging.INFO):
        log.info("Wrote %s%s", path, _format_row_preview(written))
    return written


def handle_rejected_files(
    validation_result: FileValidationResult, reports_dir: str, strict: bool = False
) -> DataFrame:
    """Report rejected files and return the accepted rows. If ``strict``, raise `ValueError` on any rejection."""
    path = f"{reports_dir}/refused_files"
    rejected_preview = _format_row_preview(write_csv(validation_result.refusals, path))
    if rejected_preview:
        message = f"Input was refused; the full list is in {path}.{rejected_preview}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    return validation_result.rows


def _format_row_preview(df: DataFrame) -> str:
    rows = (row.asDict() for row in df.take(_MAX_MESSAGE_ROWS))
    return "".join(
        "\n  " + ", ".join(f"{name}={value}" for name, value in row.items())
        for row in rows
    )
