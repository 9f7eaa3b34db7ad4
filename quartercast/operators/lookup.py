"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from quartercast.config import MAX_BROADCAST_BYTES
from quartercast.operators.skew import SAMPLES_PER_BLOCK, sample_blocks
from quartercast.workspace import materialize_with_count, materialize_with_metrics

_HASH_ENTRY_BYTES = 64


class LookupTable:
    """A table that is unique on ``keys``, materialized and sized once for reuse across joins.

    If its estimated size is within the broadcast limit, it is broadcast and the other side is not shuffled.
    Otherwise both sides are shuffled, and each skewed key is salted with one salt value per block of rows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, n_rows=count("*"), bytes=F.sum(_estimate_row_bytes(table))
        )
        self.n_rows: int = metrics["n_rows"]
        self._fits_in_memory = (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES.of(
            table.sparkSession
        )

    @property
    def rereads_rows(self) -> bool:
        """Whether `join` first scans the other side twice to detect skewed keys."""
        return not self._fits_in_memory

    def join(self, df: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Join ``df`` to this table using an inner join or any type of left join.

        The ``spread_by`` columns are hashed to derive the salt, so they should vary within a join key.
        """
        if self._fits_in_memory:
            return df.join(broadcast(self.table), self.keys, how)
        skewed_keys = self._heavy_keys(df)
        if skewed_keys is None:
            return df.join(self.table, self.keys, how)

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            side = side.join(
                broadcast(skewed_keys), xxhash64(*self.keys) == col("_key"), "left"
            )
            return side.withColumn("_salt", salt).drop("_key", "_n_salts")

        n_salts = coalesce("_n_salts", lit(1))
        salted_df = add_salt(df, pmod(xxhash64(*spread_by), n_salts))
        replicated_lookup = add_salt(self.table, explode(sequence(lit(0), n_salts - 1)))
        return salted_df.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _heavy_keys(self, df: DataFrame) -> DataFrame | None:
        """Return hashes of the keys with more than one block of rows (at most about four per shuffle partition)."""
        sample = sample_blocks(df.select(*self.keys))
        if sample is None:
            return None
        n_blocks = ceil(count("*") / SAMPLES_PER_BLOCK).alias("_n_salts")
        salt_counts = sample.groupBy(xxhash64(*self.keys).alias("_key")).agg(n_blocks)
        skewed_keys, n_skewed = materialize_with_count(
            salt_counts.filter(col("_n_salts") > 1)
        )
        return skewed_keys if n_skewed else None


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the size in bytes of a row in a broadcast hash table."""
    return _estimate_value_bytes(struct("*"), table.schema) + _HASH_ENTRY_BYTES


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes * 3,
                lambda acc, item: acc
                + _estimate_value_bytes(item, data_type.elementType),
            ),
            slot_bytes,
        )
    if isinstance(data_type, StringType):
        return coalesce(octet_length(value) + slot_bytes * 2, slot_bytes)
    return slot_bytes
