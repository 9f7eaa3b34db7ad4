"""Readers for the Parquet tables in a data folder, and explicit schemas for those that are also streamed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

REVISIONS_SCHEMA = (
    "revision_id bigint, region_name string, period_dt date, price double, withdrawn boolean, "
    "published_at timestamp_ntz, received_at timestamp_ntz"
)
COMPLETIONS_SCHEMA = (
    "completion_id bigint, region_code string, completed_on date, reported_at timestamp_ntz, "
    "price bigint, advance bigint, income bigint"
)
DELIVERIES_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from query plan literals. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows] or [
        lit(None).cast(row_type)
    ]
    return (
        spark.range(1, numPartitions=1).select(inline(array(*structs))).limit(len(rows))
    )
