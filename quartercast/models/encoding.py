"""Target and one-hot encodings of the series key. Both store their fitted mapping in a distributed lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
)

from quartercast.operators.features import FEATURES, group_ordered_series
from quartercast.operators.lookup import LookupTable
from quartercast.operators.ordered import OrderedGroups
from quartercast.panel import Panel
from quartercast.workspace import materialize


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes each series as the mean of its past values. Unseen series get the mean of those encodings.

    Ordering categories by target mean lets a regression tree find the optimal split (Fisher, 1958). It
    needs one feature regardless of cardinality, whereas one-hot encoding needs one per series, all of
    which the trees store for every row.
    """

    name: ClassVar[str] = "mean"
    column: ClassVar[str] = "series_code"
    known: LookupTable
    unknown_code: float

    @classmethod
    def fit(cls, df: DataFrame, panel: Panel) -> TargetEncoding:
        """Fit the encoding for use on rows after the training period."""
        code = _round_to_float32(avg(panel.value)).alias("series_code")
        return cls.from_table(df.groupBy(*panel.keys).agg(code), panel.keys)

    @classmethod
    def from_table(cls, table: DataFrame, keys: Sequence[str]) -> TargetEncoding:
        lookup = LookupTable(table, keys)
        return cls(
            lookup, lookup.table.agg(_round_to_float32(avg("series_code"))).first()[0]
        )

    def transform_training(self, df: DataFrame, panel: Panel) -> DataFrame:
        """Add ``series_code`` to the training rows, using only preceding values to avoid target leakage."""
        encoded_df = (
            group_ordered_series(df, panel)
            .running_mean("series_code", col("lag_1"))
            .result()
        )
        return encoded_df.withColumn(
            "series_code", _round_to_float32(col("series_code"))
        )

    def inputs(self, features: Sequence[str]) -> Column:
        return array(*features, "series_code").cast("array<double>")

    def transform(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add ``series_code`` and ``series_seen``."""
        code = col("series_code")
        joined_df = self.known.join(df, "left", spread_by)
        return joined_df.select(
            *df.columns,
            coalesce(code, lit(self.unknown_code)).alias("series_code"),
            code.isNotNull().alias("series_seen"),
        )


@dataclass(frozen=True)
class IndicatorEncoding:
    """One-hot encoding that assigns known series zero-based indices in code point order."""

    name: ClassVar[str] = "indicators"
    column: ClassVar[str] = "slot"
    known: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, panel: Panel) -> IndicatorEncoding:
        keys_df = materialize(df.select(*panel.keys).distinct())
        indexed_df = (
            OrderedGroups.balanced(keys_df, [], panel.keys).row_number("slot").result()
        )
        return cls.from_table(
            indexed_df.withColumn("slot", col("slot") - 1), panel.keys
        )

    @classmethod
    def from_table(cls, table: DataFrame, keys: Sequence[str]) -> IndicatorEncoding:
        return cls(LookupTable(table, keys))

    @property
    def size(self) -> int:
        return self.known.n_rows

    def transform_training(self, df: DataFrame, panel: Panel) -> DataFrame:
        return self.transform(df, panel.order)

    def inputs(self, features: Sequence[str]) -> Column:
        """Return an array column holding one dense row of the design `matrix`."""
        offset = coalesce("slot", lit(self.size)).cast("int")
        one_hot = concat(
            array_repeat(lit(0.0), offset),
            lit([1.0]),
            array_repeat(lit(0.0), self.size),
        )
        return concat(
            F.slice(one_hot, 1, self.size), array(*features).cast("array<double>")
        )

    def transform(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add ``slot`` (the one-hot index) and ``series_seen``. Unseen series get a null slot, meaning all zeros."""
        joined_df = self.known.join(df, "left", spread_by)
        return joined_df.select(
            *df.columns, "slot", col("slot").isNotNull().alias("series_seen")
        )

    def matrix(
        self, df: DataFrame, id_cols: Sequence[str], features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Return the design matrix in coordinate (COO) format: indicators first, then unscaled ``features``.

        Each row is exploded into ``slot`` and ``slot_value`` entries for its active indicator and every feature.
        """
        entries = [struct(col("slot"), lit(1.0))]
        entries += [
            struct(lit(slot), col(name))
            for slot, name in enumerate(features, self.size)
        ]
        entry_array = array(
            *(
                entry.cast("struct<slot: bigint, slot_value: double>")
                for entry in entries
            )
        )
        width = lit(self.size + len(features)).cast("long").alias("width")
        entries_df = self.transform(df, id_cols).select(
            *df.columns, inline(entry_array), width
        )
        return entries_df.filter(col("slot").isNotNull())


ENCODINGS = {
    encoding.name: encoding for encoding in (TargetEncoding, IndicatorEncoding)
}


def _round_to_float32(mean: Column) -> Column:
    """Round to single precision to drop the low-order bits, which depend on summation order."""
    return mean.cast("float").cast("double")
