"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartercast.config import MAX_BROADCAST_BYTES, MIN_BLOCK_ROWS

HISTORY_SCHEMA = "obs_id bigint, region_name string, period_dt date, price double"

# Forces the large-data code paths on small tables: groups are split into blocks, and joins are shuffled and salted.
LARGE_DATA_CONF = {
    MIN_BLOCK_ROWS.name: "1",
    MAX_BROADCAST_BYTES.name: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def quarter(index: int) -> datetime.date:
    """Return the first day of the quarter ``index`` quarters after 2021 Q1."""
    return datetime.date(2021 + index // 4, 1 + 3 * (index % 4), 1)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def make_history(spark: SparkSession, prices_by_region: dict) -> DataFrame:
    """Build a price history with each region's prices in consecutive quarters starting at 2021 Q1."""
    records = [
        (name, quarter(t), price)
        for name, prices in prices_by_region.items()
        for t, price in enumerate(prices)
    ]
    return table(
        spark,
        [(obs_id, *record) for obs_id, record in enumerate(records)],
        HISTORY_SCHEMA,
    )


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(rows: DataFrame, sql: str, data_dir) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert rows.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(rows, expected.fetchall())


def _sort_key(row) -> tuple:
    non_float_key = tuple(
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    )
    return non_float_key, tuple(
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
