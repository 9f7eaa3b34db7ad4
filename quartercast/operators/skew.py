"""Skew detection for groups that are too large for one task.

A *block* is the target number of rows per task from a single group: a fraction of the average shuffle
partition size. A small random sample identifies the groups that exceed it. The sample only affects
partitioning. Results cover all rows and do not depend on which rows are sampled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from quartercast.config import MAX_SORTED_ROWS, MIN_BLOCK_ROWS, SHUFFLE_PARTITIONS

BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 64


def sample_blocks(df: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_BLOCK` rows per block, or return None if the input fits in one block.

    The sample has at most about 256 rows per shuffle partition, regardless of input size.
    """
    spark, n_rows = df.sparkSession, df.count()
    target_block_rows = math.ceil(
        n_rows / (BLOCKS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark))
    )
    block_rows = max(target_block_rows, MIN_BLOCK_ROWS.of(spark), SAMPLES_PER_BLOCK)
    return (
        df.sample(SAMPLES_PER_BLOCK / block_rows, seed=0)
        if n_rows > block_rows
        else None
    )


def repartition_by_range(
    df: DataFrame, n_rows: int, *order_by: Column | str
) -> DataFrame:
    """Range-partition about ``n_rows`` rows, adding partitions if the session default would make them too large."""
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / MAX_SORTED_ROWS.of(spark))
    if n_partitions > SHUFFLE_PARTITIONS.of(spark):
        return df.repartitionByRange(n_partitions, *order_by)
    return df.repartitionByRange(*order_by)
