"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, xxhash64

from quartercast.config import MAX_BUCKETS
from quartercast.session import default_settings, is_local
from quartercast.sources.files import RemovableFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Keeping one file open per partition value lets a task skip the sort before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_scoped_folders: ContextVar[list[RemovableFolder] | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quartercast-"))
    return sc.getCheckpointDir()


def unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is not cleaned up automatically."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back. By default it lasts until the application ends.

    Besides truncating the lineage, this enables column pruning downstream and gives the optimizer accurate
    size statistics for choosing join strategies.
    """
    path = _temp_table_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, column: str) -> dict[str, DataFrame]:
    """Like `materialize`, but return one DataFrame per non-null value of the low-cardinality string ``column``."""
    spark = rows.sparkSession
    path = _temp_table_path(rows.sparkSession)
    # Partition by a hash, since not every string round-trips as a folder name.
    hashed = rows.filter(col(column).isNotNull()).withColumn(
        "_folder", xxhash64(column)
    )
    with default_settings(spark, _CONCURRENT_WRITERS_CONF):
        hashed.write.parquet(path, partitionBy="_folder")
    materialized = spark.read.schema(hashed.schema).parquet(path)
    return {
        value: materialized.filter(
            (col("_folder") == value_hash) & (col(column) == value)
        ).drop("_folder")
        for value, value_hash in materialized.select(column, "_folder")
        .distinct()
        .collect()
    }


def materialize_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like `materialize`, but bucket by ``key``. A join or cogroup on that key shuffles only the other side."""
    spark = rows.sparkSession
    table_name = f"quartercast_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(min(n_buckets, MAX_BUCKETS.of(spark)), key)
    # Spark reads bucket specs only from the catalog. The plan retains the spec, so the entry can be dropped right away.
    writer.saveAsTable(table_name, format="parquet", path=_temp_table_path(spark))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count the rows in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike `materialize`, this preserves partitions and the row order within them."""
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def intermediate_tables(keep: bool) -> Iterator[None]:
    """Control whether tables that this thread materializes inside the block are kept or deleted on exit.

    Long-running jobs need this cleanup to avoid accumulating intermediate tables from every batch.
    """
    temp_folders: list[RemovableFolder] = []
    token = _scoped_folders.set(None if keep else temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def _temp_table_path(spark: SparkSession) -> str:
    """Return a new path that is deleted by the enclosing `intermediate_tables` block, or else at application exit."""
    folder = RemovableFolder(spark, _application_folder(spark), "step")
    if (temp_folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        temp_folders.append(folder)
    return folder.path


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/quartercast/{spark.sparkContext.applicationId}"
