"""Skew-tolerant window functions: exact lags, row numbers and running sums over groups of any size.

A standard window sends each group to one task. Here a skewed group is split into blocks of consecutive
rows, and the window runs per block. Each block needs little data from its neighbours: a few boundary rows
for lags and leads, or one subtotal for running sums. Without skewed groups the plan is a standard
window.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    from_json,
    get,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quartercast.operators.skew import (
    SAMPLES_PER_BLOCK,
    repartition_by_range,
    sample_blocks,
)
from quartercast.workspace import checkpoint, materialize

_BLOCK = "_block"
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Methods return a new instance, and chained calls share one shuffle. `result` returns the DataFrame.
    ``cuts`` is a constant array of block boundaries: the last row of each block that has a successor.
    ``is_cut`` indicates whether a row's group is split. Only every ``stride``-th boundary is used.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column | None = None
    is_cut: Column | None = None
    stride: int = 1
    shifted: bool = False

    @classmethod
    def balanced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect skewed groups and split them into blocks. Scans the key and order columns of ``rows`` twice.

        There are at most about four boundaries per shuffle partition, so they can be inlined as a literal.
        """
        sort_keys_df = rows.select(*keys, *order)
        sample_df = sample_blocks(sort_keys_df)
        if sample_df is None:
            return cls(rows, keys, order)

        sort_key = struct(*keys, *order)
        # The hash identifies the split groups. String keys are also included to enable data skipping in scans.
        key_exprs = [
            xxhash64(lit(0), *keys),
            *(col(key) for key in keys if (key, "string") in sort_keys_df.dtypes),
        ]
        n_bounds, bounds_json, *key_values = (
            sample_df.withColumn(
                "_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(col("_nth") % SAMPLES_PER_BLOCK == 0)
            .agg(
                count("*"),
                to_json(sort_array(collect_list(sort_key)), _LOSSLESS_JSON),
                *map(collect_set, key_exprs),
            )
            .first()
        )
        if not n_bounds:
            return cls(rows, keys, order)
        bounds = from_json(
            lit(bounds_json), ArrayType(sort_keys_df.schema), _LOSSLESS_JSON
        )
        filters = (
            expr.isin(values) | expr.isNull()
            for expr, values in zip(key_exprs, key_values)
        )
        return cls(
            _assign_block_ids(rows, bounds, n_bounds, sort_key),
            keys,
            order,
            bounds,
            reduce(operator.and_, filters),
        )

    def result(self) -> DataFrame:
        return self.rows.drop(_BLOCK)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply ``func`` to add columns or filter rows. `shift` must be called before any filtering."""
        return replace(self, rows=func(self.rows))

    def checkpointed(self) -> OrderedGroups:
        """Checkpoint the rows for reuse, preserving their blocks and sort order."""
        return replace(self, rows=checkpoint(self.rows), shifted=False)

    def unstored(self) -> OrderedGroups:
        """Skip materialization when the caller persists the result. Subtotals recompute the shift for split groups."""
        return replace(self, shifted=False)

    def shift(
        self, value: Column | str, offsets: Mapping[str, int], sort_groups: bool = False
    ) -> OrderedGroups:
        """Add a lag column of ``value`` for each entry in ``offsets``, or a lead if the offset is negative.

        With ``sort_groups`` the output is range-partitioned and globally sorted, with null keys last.
        """
        window = Window.partitionBy(*self._parts).orderBy(*self.order)
        lag_cols = {
            name: lag(value, offset).over(window) for name, offset in offsets.items()
        }
        partition_order = [asc_nulls_last(name) for name in self._parts]

        groups = self._with_blocks_of(max(map(abs, offsets.values())))
        rows = groups._with_lent_rows(
            back=max(offsets.values()), ahead=-min(offsets.values())
        )
        if sort_groups:
            rows = repartition_by_range(rows, self.rows.count(), *partition_order)
        rows = rows.withColumns(lag_cols).filter(~col("_lent")).drop("_lent")
        if sort_groups:
            rows = rows.sortWithinPartitions(*partition_order, *self.order)
        return replace(groups, rows=rows, shifted=True)

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
        return self._running_sums({name: value})

    def running_mean(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative mean of ``value``, including the current row. ``value`` must not be null."""
        summed = self._running_sums({name: value, "_n_rows": lit(1)})
        return summed.transform(
            lambda rows: rows.withColumn(name, col(name) / col("_n_rows")).drop(
                "_n_rows"
            )
        )

    def row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group, as a 64-bit integer."""
        return self.running_sum(name, lit(1))

    def recency_rank(self, name: str) -> OrderedGroups:
        """Add a 1-based rank within each group, with the first order column descending and the rest ascending."""
        primary_col, *tiebreakers = self.order
        rows, partition_cols = self.rows, self._parts
        if self.cuts is not None:
            # In this sort order a block splits into up to three contiguous runs: rows that tie with its lower
            # or upper boundary on the first order column, and the rows in between.
            run_label = when(self._level_with_cut(col(_BLOCK) - 1), "first")
            run_label = run_label.when(
                self._level_with_cut(col(_BLOCK)), "last"
            ).otherwise("between")
            rows = rows.withColumn("_run", run_label)
            partition_cols = [*partition_cols, "_run"]

        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(primary_col), *tiebreakers)
        )
        rows = rows.withColumn(name, rank.cast("long"))
        if self.cuts is not None:
            rows = self._for_rereading(rows)
            run_counts = rows.filter(self.is_cut).groupBy(*partition_cols)
            run_counts = run_counts.agg(
                count("*").alias(name), F.max(primary_col).alias(primary_col)
            )
            rows = self._add_earlier_parts(
                rows, [name], run_counts, partition_cols, [desc(primary_col), _BLOCK]
            )
        return replace(self, rows=rows.drop("_run"))

    @property
    def _parts(self) -> list[str]:
        return [*self.keys] if self.cuts is None else [*self.keys, _BLOCK]

    def _running_sums(self, exprs: Mapping[str, Column]) -> OrderedGroups:
        window = Window.partitionBy(*self._parts).orderBy(*self.order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = self.rows.withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )
        if self.cuts is not None:
            rows = self._for_rereading(rows)
            subtotals = rows.filter(self.is_cut).groupBy(*self._parts)
            subtotals = subtotals.agg(
                *(F.sum(expr).alias(name) for name, expr in exprs.items())
            )
            rows = self._add_earlier_parts(
                rows, list(exprs), subtotals, self._parts, [_BLOCK]
            )
        return replace(self, rows=rows)

    def _for_rereading(self, rows: DataFrame) -> DataFrame:
        """Materialize shifted rows so subtotals do not recompute the shift. Otherwise rereading is a narrow scan."""
        return materialize(rows) if self.shifted else rows

    def _level_with_cut(self, index: Column) -> Column:
        """Return whether a row matches the boundary at ``index`` on the keys and the first order column."""
        bound = get(self.cuts, (index + 1) * self.stride - 1)
        cols = [*self.keys, self.order[0]]
        return bound.isNotNull() & (
            struct(*(bound[name].alias(name) for name in cols)) == struct(*cols)
        )

    def _with_blocks_of(self, n_rows: int) -> OrderedGroups:
        """Merge adjacent blocks until each interior block has at least ``n_rows``, so no shift skips a block.

        The number of sampled rows between two boundaries is a lower bound on the block's size.
        """
        merge_factor = math.ceil(n_rows / (self.stride * SAMPLES_PER_BLOCK))
        if self.cuts is None or merge_factor <= 1:
            return self
        rows = self.rows.withColumn(_BLOCK, (col(_BLOCK) / merge_factor).cast("int"))
        return replace(self, rows=rows, stride=self.stride * merge_factor)

    def _with_lent_rows(self, back: int, ahead: int) -> DataFrame:
        """Pad each block with ``back`` preceding and ``ahead`` following overlap rows, flagged as ``_lent``."""
        rows = self.rows.withColumn("_lent", lit(False))
        if self.cuts is None:
            return rows
        if back > 0:
            rows = rows.unionByName(self._edge_rows(back, desc, to_block=+1))
        if ahead > 0:
            rows = rows.unionByName(self._edge_rows(ahead, asc, to_block=-1))
        return rows

    def _edge_rows(
        self, limit: int, sort_direction: Callable[[str], Column], to_block: int
    ) -> DataFrame:
        """Return each block's first or last ``limit`` rows, assigned to the adjacent block and flagged as ``_lent``."""
        window = Window.partitionBy(*self._parts).orderBy(
            *map(sort_direction, self.order)
        )
        return (
            self.rows.filter(self.is_cut)
            .withColumn("_nth", F.row_number().over(window))
            .filter(col("_nth") <= limit)
            .drop("_nth")
            .withColumns({_BLOCK: col(_BLOCK) + to_block, "_lent": lit(True)})
        )

    def _add_earlier_parts(
        self,
        rows: DataFrame,
        cols: Sequence[str],
        subtotals: DataFrame,
        partition_cols: Sequence[str],
        order_by: Sequence,
    ) -> DataFrame:
        """Offset each column in ``cols`` by its subtotals from the group's preceding window partitions.

        ``subtotals`` has at most three rows per block, so it scales with the number of shuffle
        partitions rather than the data volume and is safe to broadcast.
        """
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        join_key = struct(*partition_cols)
        prefix_sums = struct(*(F.sum(name).over(window).alias(name) for name in cols))
        offsets_df = subtotals.select(
            join_key.alias("_of"), prefix_sums.alias("_earlier")
        )
        return (
            rows.join(broadcast(offsets_df), join_key == col("_of"), "left")
            .withColumns(
                {
                    name: col(name) + coalesce(col("_earlier")[name], lit(0))
                    for name in cols
                }
            )
            .drop("_of", "_earlier")
        )


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in column ``name``.

    Spark applies the limit in each task before the shuffle, so a skewed group costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= n)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting first. Uses map-side partial aggregation."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*rows.columns)


def _assign_block_ids(
    rows: DataFrame, bounds: Column, n_bounds: int, sort_key: Column
) -> DataFrame:
    """Set each row's block ID to the number of boundaries before it, by binary search with one projection per bit."""
    block_id = lit(0)
    for bit in reversed(range(n_bounds.bit_length())):
        candidate = block_id + 2**bit
        rows = rows.withColumn(
            _BLOCK,
            when(get(bounds, candidate - 1) < sort_key, candidate).otherwise(block_id),
        )
        block_id = col(_BLOCK)
    return rows
