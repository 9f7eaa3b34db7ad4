"""Input readers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators.cleaning import load_extract
from quartercast.operators.holdout import split_history
from quartercast.operators.quarterly import deduplicate_quarterly_values
from quartercast.sources.tables import read_table


def read_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_extract")


def read_cleaned_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_extract(read_raw_extract(spark, data_dir)).rows


def read_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def read_quarter_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_quarterly_values(read_price_history(spark, data_dir))


def read_history_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_history(read_price_history(spark, data_dir))


def read_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_revisions")
