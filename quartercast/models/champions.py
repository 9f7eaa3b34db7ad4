"""Per-series champion model selection from a list of predefined linear rules."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from quartercast.functions.errors import mae
from quartercast.models.linear import LinearRule
from quartercast.operators.features import FEATURES
from quartercast.operators.ordered import get_top_n_per_group
from quartercast.panel import HISTORY, Panel
from quartercast.workspace import materialize

# Capped so that the aggregation evaluating the rules stays within whole-stage code generation limits.
RULES_PER_PASS = 16
_TIE_TOLERANCE = 1e-6
_RULE_ERRORS_SCHEMA = (
    "array<struct<model_name: string, train_mae: double, test_mae: double>>"
)


def pick_champions(
    split_df: DataFrame, candidates: DataFrame, panel: Panel = HISTORY
) -> DataFrame:
    """Select the rule with the lowest training MAE for each series, and report its holdout MAE.

    ``candidates`` has ``model_name``, ``intercept`` and a ``w_`` column per feature. To avoid a cross join of rows
    and rules, each aggregation evaluates a batch of rules, so long candidate lists take multiple passes.
    Ties within the tolerance are broken by ascending model name.
    """
    batches = _rule_batches(candidates)
    if candidates.count() <= RULES_PER_PASS:
        errors = _rule_errors(split_df, next(batches, {}), panel)
    else:
        materialized_df = materialize(
            split_df.select(*panel.keys, panel.value, "is_test", *FEATURES)
        )
        errors = reduce(
            DataFrame.union,
            (
                materialize(_rule_errors(materialized_df, rules, panel))
                for rules in batches
            ),
        )

    min_mae = F.min("train_mae").over(Window.partitionBy(*panel.keys))
    tied_df = errors.withColumn("_lowest", min_mae).filter(
        col("train_mae") <= col("_lowest") + _TIE_TOLERANCE
    )
    champions = get_top_n_per_group(tied_df, panel.keys, ["model_name"], 1, "_place")
    return champions.select(
        *panel.keys, "model_name", "train_rows", "train_mae", "test_mae", "baseline_mae"
    )


def _rule_batches(candidates: DataFrame) -> Iterator[dict[str, LinearRule]]:
    rules = (
        (
            row["model_name"],
            LinearRule({name: row[f"w_{name}"] for name in FEATURES}, row["intercept"]),
        )
        for row in candidates.toLocalIterator()
    )
    while batch := dict(islice(rules, RULES_PER_PASS)):
        yield batch


def _rule_errors(
    split_df: DataFrame, rules: Mapping[str, LinearRule], panel: Panel
) -> DataFrame:
    """Return the training, test and baseline MAE, with one row per series and rule."""
    train_actual = when(~col("is_test"), col(panel.value))
    test_actual = when(col("is_test"), col(panel.value))

    def build_error_struct(name: str) -> Column:
        return struct(
            lit(name),
            mae(train_actual, rules[name].prediction),
            mae(test_actual, rules[name].prediction),
        )

    metrics = split_df.groupBy(*panel.keys).agg(
        count(train_actual).alias("train_rows"),
        mae(test_actual, "lag_1").alias("baseline_mae"),
        array(*map(build_error_struct, rules))
        .cast(_RULE_ERRORS_SCHEMA)
        .alias("_rules"),
    )
    return metrics.select("*", inline("_rules")).drop("_rules")
