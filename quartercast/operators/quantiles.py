"""Exact order statistics of very large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from quartercast.operators.lookup import LookupTable
from quartercast.operators.ordered import OrderedGroups
from quartercast.workspace import materialize, materialize_with_metrics

_SKETCH_ACCURACY = 2_000
# Several times the sketch's rank error bound, so the exact quantile always lies inside the bracket.
_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, Fraction],
    count_col: str,
) -> DataFrame:
    """Return each group's value count n and its ``ceil(level * n)``-th smallest value for each named level.

    Two passes avoid a full sort. The first brackets each quantile using an approximate sketch. The second counts
    the values on either side of the bracket and keeps only the distinct values inside, which are then ranked.
    """
    bracket_counts = materialize(
        _count_by_quantile_bracket(df, keys, value_col, levels)
    )
    quantile_rows = (
        OrderedGroups.balanced(bracket_counts, [*keys, "_level"], ["_side", "_value"])
        .running_sum("_rank", col("_times"))
        .result()
        .filter(col("_wanted").between(col("_rank") - col("_times") + 1, col("_rank")))
    )
    quantile_value = coalesce(
        "_value", raise_error("A quantile lies outside its bracket.")
    )
    quantile_aggs = (
        F.max(when(col("_level") == name, quantile_value)).alias(name)
        for name in levels
    )
    return quantile_rows.groupBy(*keys, col("_n").alias(count_col)).agg(*quantile_aggs)


def count_below_and_above(
    df: DataFrame, population: DataFrame, value_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``n_below`` and ``n_above``, the counts of ``population`` rows with a lower and a higher ``value_col``.

    Uses a cumulative count over the distinct values of both inputs to avoid a pairwise join.
    """
    population_values = population.select(
        value_col, lit(1).alias("_times"), lit(False).alias("_asked")
    )
    query_values = df.select(
        value_col, lit(0).alias("_times"), lit(True).alias("_asked")
    )
    value_counts = population_values.unionByName(query_values).groupBy(value_col)
    value_counts = value_counts.agg(
        F.sum("_times").alias("_times"), F.max("_asked").alias("_asked")
    )
    value_counts, metrics = materialize_with_metrics(
        value_counts, total=F.sum("_times")
    )
    counts = (
        OrderedGroups.balanced(value_counts, [], [value_col])
        .running_sum("_up_to", col("_times"))
        .result()
        .filter("_asked")
        .select(
            value_col,
            (col("_up_to") - col("_times")).alias("n_below"),
            ((metrics["total"] or 0) - col("_up_to")).alias("n_above"),
        )
    )
    return LookupTable(counts, [value_col]).join(df, "inner", spread_by)


def _count_by_quantile_bracket(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, Fraction]
) -> DataFrame:
    """Count the rows below the bracket, at each value inside it and above it, per group and level.

    ``_wanted`` holds the target rank.
    """
    percentile_bounds = [
        min(max(level + margin, 0.0), 1.0)
        for level in levels.values()
        for margin in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
    ]
    sketch = percentile_approx(value_col, percentile_bounds, _SKETCH_ACCURACY)
    brackets = LookupTable(
        df.groupBy(*keys).agg(count(value_col).alias("_n"), sketch.alias("_ends")), keys
    )

    def compare_to_bracket(index: int, name: str) -> Column:
        value = col(value_col)
        low = col("_ends")[2 * index]
        high = col("_ends")[2 * index + 1]
        numerator, denominator = levels[name].as_integer_ratio()
        return struct(
            lit(name).alias("_level"),
            expr(f"(_n * {numerator} + {denominator - 1}) DIV {denominator}").alias(
                "_wanted"
            ),
            when(value < low, -1).when(value > high, 1).otherwise(0).alias("_side"),
            when(value.between(low, high), value).alias("_value"),
        )

    return (
        brackets.join(
            df.filter(col(value_col).isNotNull()), "inner", spread_by=[value_col]
        )
        .select(
            *keys,
            "_n",
            inline(
                array(
                    *(
                        compare_to_bracket(index, name)
                        for index, name in enumerate(levels)
                    )
                )
            ),
        )
        .groupBy(*keys, "_n", "_level", "_wanted", "_side", "_value")
        .agg(count("*").alias("_times"))
    )
