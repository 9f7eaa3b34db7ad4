"""Bin-pack document pieces into as few training sequences as possible, without splitting any piece.

The packing plan depends only on the histogram of piece lengths, whose size is bounded by the sequence capacity.
The plan is a list of *patterns*: a combination of lengths that share a sequence, and the number of sequences that
use it. Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from quartercast.config import SHUFFLE_PARTITIONS
from quartercast.workspace import materialize

PackingPattern = tuple[tuple[int, ...], int]

_GROUPS_PER_PARTITION = 4


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` such that no sequence exceeds ``capacity``.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
    Sequences are numbered from 0 and filled contiguously. Every row gets its own slot, including duplicates and
    rows with null ids. Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    slots = _build_slot_table(spark, plan_patterns(histogram, capacity))
    assigned = _rank_by_length(pieces, histogram).join(broadcast(slots), "length")
    assigned = assigned.withColumn("turn", col("rank") - col("first_rank")).filter(
        "turn >= 0 AND turn < n_pieces"
    )
    return assigned.select(
        "row.*",
        expr("first_sequence + turn div per_sequence").alias("sequence_id"),
        expr("first_offset + turn % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence, with concatenated ``ids`` and ``pieces`` metadata."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns by finding exact fits, longest piece first, then packing the remainder by best fit.

    When short pieces are scarce, pairs and triples can consume pieces that are needed elsewhere. Plans are therefore
    built with maximum complement sizes of three, two and one, and the plan with the fewest sequences is returned.
    """
    plans = (
        _plan_from_inventory(_PieceInventory(histogram, capacity, max_size), capacity)
        for max_size in (3, 2, 1)
    )
    return min(plans, key=lambda patterns: sum(repeats for _, repeats in patterns))


def _plan_from_inventory(
    inventory: _PieceInventory, capacity: int
) -> list[PackingPattern]:
    patterns, residuals = [], {}
    for length in range(capacity, 0, -1):
        gap = capacity - length
        while inventory.counts[length]:
            # A piece longer than half the capacity always starts a new sequence, so accept an inexact fit immediately.
            complement = inventory.complement(
                length, gap, slack=gap if length > gap else 0
            )
            if complement is None:
                residuals[length] = inventory.take((length,))
            else:
                patterns.append(
                    ((length, *complement), inventory.take((length, *complement)))
                )
    return patterns + _best_fit(residuals, capacity)


class _PieceInventory:
    """Counts of unassigned pieces by length, with an index of the sums reachable using up to ``largest`` pieces."""

    def __init__(
        self, histogram: Mapping[int, int], capacity: int, largest: int
    ) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        # Counts only decrease, so sums that are unreachable now can be pruned from all later searches.
        self._sums = {1: self.counts > 0}
        for size in range(2, largest + 1):
            self._sums[size] = (
                np.convolve(self._sums[size - 1], self._sums[1].astype(float))[
                    : capacity + 1
                ]
                > 0
            )

    def complement(self, length: int, gap: int, slack: int) -> tuple[int, ...] | None:
        """Find the fewest lengths that sum to ``gap``, falling back to the closest fit within ``slack``.

        One piece of ``length`` is reserved and excluded from the search.
        """
        available = self.counts.copy()
        available[length] -= 1
        min_length = next(iter(np.flatnonzero(available)), gap + 1)
        for total in range(gap, max(gap - slack, min_length) - 1, -1):
            for size in self._sums:
                if combination := self._find(available, total, size, length):
                    return combination
        return () if slack == gap else None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of a combination of lengths as are available, and return the number removed."""
        required = Counter(lengths)
        repeats = int(
            min(self.counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.counts[length] -= count * repeats
        return repeats

    def _find(
        self, counts: np.ndarray, gap: int, size: int, max_length: int
    ) -> tuple[int, ...] | None:
        """Find ``size`` lengths that sum to ``gap``, preferring even splits to save short pieces for small gaps."""
        if not self._sums[size][gap]:
            return None
        if size == 1:
            return (gap,) if counts[gap] else None
        candidates = np.arange(math.ceil(gap / size), min(max_length, gap) + 1)
        reachable = counts if size == 2 else self._sums[size - 1]
        for first in candidates[
            (counts[candidates] > 0) & (reachable[gap - candidates] > 0)
        ].tolist():
            counts[first] -= 1
            rest = self._find(counts, gap - first, size - 1, first)
            counts[first] += 1
            if rest:
                return (first, *rest)
        return None


def _best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern as a group."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect.bisect_left(bins, (length,))
            free_space, lengths, n_open = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_open, remaining // per_sequence)
            bisect.insort(
                bins,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if lengths and n_filled < n_open:
                bisect.insort(bins, (free_space, lengths, n_open - n_filled))
            remaining -= per_sequence * n_filled
    return [(lengths, repeats) for _, lengths, repeats in bins]


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table of the rank range for each pattern and length. Its size is bounded by the capacity alone."""
    rows = []
    next_rank = defaultdict(int)
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * repeats,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    return _create_integer_df(
        spark,
        rows,
        "length",
        "first_rank",
        "n_pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )


def _rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank pieces within each length and return ``(row, length, rank)``.

    Frequent lengths are salted to avoid skew, targeting a few groups per shuffle partition overall.
    """
    spark = pieces.sparkSession
    rows_per_group = math.ceil(
        sum(histogram.values()) / (_GROUPS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark))
    )
    salt_counts = [
        (length, math.ceil(count / rows_per_group))
        for length, count in histogram.items()
    ]
    salted = pieces.select(struct("*").alias("row"), "length", "doc_id", "piece")
    salted = salted.join(
        broadcast(_create_integer_df(spark, salt_counts, "length", "n_salts")), "length"
    )
    salted = salted.withColumn("salt", pmod(xxhash64("doc_id", "piece"), "n_salts"))

    rank_offsets = []
    running_counts = defaultdict(int)
    for length, salt, count in sorted(
        salted.groupBy("length", "salt").count().collect()
    ):
        rank_offsets.append((length, salt, running_counts[length]))
        running_counts[length] += count
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    numbered = salted.withColumn("number", row_number)
    numbered = numbered.join(
        broadcast(_create_integer_df(spark, rank_offsets, "length", "salt", "before")),
        ["length", "salt"],
    )
    return numbered.select(
        "row", "length", (col("before") + col("number") - 1).alias("rank")
    )


def _create_integer_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *column_names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
