"""Prediction error metrics. Each aggregate returns null on empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide

from quartercast.functions.cells import as_column


def absolute_error(actual: Column | str, predicted: Column | str) -> Column:
    return F.abs(as_column(actual) - as_column(predicted))


def relative_error(actual: Column | str, predicted: Column | str) -> Column:
    """Return the absolute error as a fraction of the actual value, or null if the actual is zero."""
    return try_divide(absolute_error(actual, predicted), F.abs(actual))


def mae(actual: Column | str, predicted: Column | str) -> Column:
    return avg(absolute_error(actual, predicted))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    error = absolute_error(actual, predicted)
    return sqrt(avg(error * error))


def mape(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean absolute percentage error over non-zero actuals, as a fraction."""
    return avg(relative_error(actual, predicted))


def error_metrics(
    actual: Column | str, predicted: Column | str, prefix: str = ""
) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``mape`` aggregates, with ``prefix`` prepended to each alias."""
    return [
        metric(actual, predicted).alias(prefix + metric.__name__)
        for metric in (mae, rmse, mape)
    ]
