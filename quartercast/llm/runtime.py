"""Shared Spark utilities for the corpus operators: Arrow UDFs, code distribution and scratch tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quartercast.llm.arrays import slice_by_bytes
from quartercast.session import default_settings
from quartercast.sources.files import RemovableFolder
from quartercast.workspace import intermediate_tables, materialize, shared_folder

# Texts are processed in slices of this size to bound the size of a task's intermediate arrays.
SLICE_BYTES = 1 << 20

# Several copies of a batch are held in JVM off-heap memory and in the worker. This size fits the largest slice.
BATCH_BYTES = 4_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size.

    Operators return lazy plans, so the batch size stays set on the session. An existing setting is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = RemovableFolder(spark, shared_folder(spark), "code")
    folder.publish(f"{folder.name}.zip", archive.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
    _contexts_with_package.add(spark.sparkContext)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of each batch, sized by the bytes in its first argument."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        # Workers are reused, and their memory pools would otherwise retain the peak allocation of earlier steps.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        chunks = [
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], slice_bytes)
        ]
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return arrow_udf(apply_in_slices, spark_type)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit, and their shuffle files as soon as each table is written."""
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), intermediate_tables(
        keep=False
    ):
        yield


def lasting_table(df: DataFrame) -> DataFrame:
    """Materialize a result that must outlive the `scratch_tables` it is computed from."""
    with intermediate_tables(keep=True):
        return materialize(df)
