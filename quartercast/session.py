"""Helpers for creating a SparkSession and sharing it between concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quartercast.config import SHUFFLE_PARTITIONS

MAX_CONCURRENT_JOBS = 4

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession for the CLI. The library also works with any other session."""
    builder = SparkSession.builder.appName("quartercast")
    spark = builder.config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    ).getOrCreate()
    _apply_conf_defaults(spark, get_local_defaults(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config defaults for local mode, where one shuffle partition per core outperforms Spark's default 200."""
    return (
        {SHUFFLE_PARTITIONS.name: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, and unset them again on exit."""
    applied_keys = _apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Tree model fits and writes consist of short stages that leave executors idle when run sequentially.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
