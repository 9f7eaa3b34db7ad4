"""Model-agnostic feature attribution using permutation importance and Shapley values.

Both methods score many variants of each row. They set the partition count explicitly, because adaptive query
execution would size partitions from the data before it is exploded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    getbit,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quartercast.config import SHUFFLE_PARTITIONS
from quartercast.functions.errors import absolute_error
from quartercast.models.base import Predictor, prepare_rows
from quartercast.models.trees import TreeModel
from quartercast.operators.features import FEATURES
from quartercast.panel import HISTORY, Panel
from quartercast.workspace import materialize_with_metrics

_ROWS_PER_SHUFFLE_GROUP = 2_000


def permute_columns(
    rows: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    n_rows: int,
    repeats: int,
    seed: int,
) -> DataFrame:
    """Replicate each row ``repeats`` times, adding a ``donor`` struct with ``columns`` from another random row.

    Rows are hashed into small buckets and ordered by hash, and each takes the next row's values, wrapping
    around at the end. Each repeat is thus a true permutation in which any row can be the donor of any other.
    It needs no global sort and is deterministic across task retries.
    """
    n_buckets = max(1, n_rows // _ROWS_PER_SHUFFLE_GROUP)
    bucket = pmod(xxhash64(lit("group"), "_seat"), lit(n_buckets))
    window = Window.partitionBy("repeat", "_group").orderBy("_seat", *id_columns)
    values = struct(*columns)
    return (
        rows.withColumn("repeat", explode(lit(list(range(repeats)))))
        .withColumn("_seat", xxhash64(lit(seed), "repeat", *id_columns))
        .withColumn("_group", bucket)
        .repartition(SHUFFLE_PARTITIONS.of(rows.sparkSession), "repeat", "_group")
        .withColumn(
            "donor", coalesce(lead(values).over(window), first(values).over(window))
        )
        .drop("_seat", "_group")
    )


def compute_permutation_importance(
    holdout_df: DataFrame,
    model: Predictor,
    features: Sequence[str] = FEATURES,
    panel: Panel = HISTORY,
    repeats: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean increase in absolute error when each input is permuted across the holdout set.

    The series key counts as one input. Increases are computed per row, so an unused input gets exactly zero.
    A shallow `TreeModel` scores all permuted inputs of a row at once, without first exploding it per input.
    """
    prepared_df, inputs = _prepare_model_inputs(holdout_df, model, features, panel)
    columns = [column for group in inputs.values() for column in group]
    error = absolute_error(panel.value, "prediction")
    scored_df = model.transform(prepared_df).select(
        *prepared_df.columns, "prediction", error.alias("_error")
    )
    scored_df, base_metrics = materialize_with_metrics(
        scored_df, n_rows=count("*"), mae=avg("_error")
    )

    shuffled = permute_columns(
        scored_df,
        columns,
        [*panel.keys, *panel.order],
        base_metrics["n_rows"],
        repeats,
        seed,
    )
    can_use_leaves = isinstance(model, TreeModel) and set(model.features) <= set(
        features
    )
    score_fn = (
        _score_permutations_by_leaves
        if can_use_leaves and model.is_shallow
        else _score_permutations_by_rows
    )
    return (
        score_fn(shuffled, model, inputs)
        .groupBy("feature")
        .agg(avg(error - col("_error")).alias("importance"))
        .withColumn("base_mae", lit(base_metrics["mae"]).cast("double"))
        .withColumn("test_rows", lit(base_metrics["n_rows"]).cast("long"))
    )


def rank_importance(importance_df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add ``importance_rank`` (1 is most important), rounding to ``decimals`` if given and breaking ties by name."""
    sort_key = (
        col("importance") if decimals is None else F.round("importance", decimals)
    )
    sorted_inputs = sort_array(
        collect_list(
            struct(-sort_key, "feature", "importance", "base_mae", "test_rows")
        )
    )
    ranked_df = importance_df.agg(sorted_inputs.alias("_inputs")).select(
        posexplode("_inputs")
    )
    rank = (col("pos") + 1).alias("importance_rank")
    return ranked_df.select(
        "col.feature", "col.importance", rank, "col.base_mae", "col.test_rows"
    )


def compute_shapley_values(
    rows: DataFrame,
    model: Predictor,
    baseline_values: dict[str, float],
    panel: Panel = HISTORY,
) -> DataFrame:
    """Decompose each prediction into exact baseline Shapley values (Sundararajan and Najmi, 2020).

    An excluded feature takes its value from ``baseline_values``, and an excluded key is treated as an unknown
    series. A row's contributions sum to ``prediction - base_value``. All coalitions of a row are scored and
    aggregated in the task that generated them, so only one row per prediction is shuffled. For a `TreeModel`,
    the same values are computed directly from its leaves, without scoring the coalitions.
    """
    rows, inputs = _prepare_model_inputs(rows, model, list(baseline_values), panel)
    baseline_df = rows.sparkSession.range(1).select(
        *(lit(None).cast(rows.schema[key].dataType).alias(key) for key in panel.keys),
        *(lit(value).alias(name) for name, value in baseline_values.items()),
    )
    rows = rows.withColumn("_row", struct(*panel.load_order, *panel.keys, panel.date))
    rows = rows.repartition(SHUFFLE_PARTITIONS.of(rows.sparkSession), "_row")
    can_use_leaves = isinstance(model, TreeModel) and set(model.features) <= set(
        baseline_values
    )
    shapley_df = (
        _compute_shapley_from_leaves
        if can_use_leaves
        else _compute_shapley_from_coalitions
    )(rows, model, inputs, baseline_df)
    return shapley_df.select(
        "_row.*", inline("_contributions"), "base_value", "prediction"
    )


def _score_permutations_by_leaves(
    shuffled: DataFrame, model: TreeModel, inputs: dict[str, list[str]]
) -> DataFrame:
    swaps = {
        column: col("donor")[column] for group in inputs.values() for column in group
    }
    effects_df = model.add_swap_effects(shuffled, list(inputs)[:-1], swaps)
    return effects_df.select(
        "*", posexplode_outer("effects").alias("_place", "_effect")
    ).withColumns(
        {
            "feature": get(lit(list(inputs)), "_place"),
            "prediction": col("prediction") + col("_effect"),
        }
    )


def _score_permutations_by_rows(
    shuffled: DataFrame, model: Predictor, inputs: dict[str, list[str]]
) -> DataFrame:
    swaps = {
        column: when(col("feature") == name, col("donor")[column]).otherwise(
            col(column)
        )
        for name, group in inputs.items()
        for column in group
    }
    variants_df = shuffled.drop("prediction").withColumn(
        "feature", explode(lit(list(inputs)))
    )
    return model.transform(variants_df.withColumns(swaps))


def _compute_shapley_from_leaves(
    rows: DataFrame, model: TreeModel, inputs: dict[str, list[str]], blank: DataFrame
) -> DataFrame:
    contributions = (
        struct(
            lit(name).alias("feature"),
            F.sum(get("_shares", index)).alias("contribution"),
        )
        for index, name in enumerate(inputs)
    )
    return (
        model.transform(
            rows.withColumn("_shares", model.contributions(list(inputs)[:-1], blank))
        )
        .groupBy("_row")
        .agg(
            array(*contributions).alias("_contributions"),
            F.max("prediction").alias("prediction"),
        )
        .withColumn("base_value", lit(model.transform(blank).first().prediction))
    )


def _compute_shapley_from_coalitions(
    rows: DataFrame, model: Predictor, inputs: dict[str, list[str]], blank: DataFrame
) -> DataFrame:
    baseline_values = prepare_rows(model, blank).first().asDict()

    n = len(inputs)
    full_coalition = 2**n - 1
    in_coalition = {
        name: getbit("_mix", lit(bit)) == 1 for bit, name in enumerate(inputs)
    }
    masked_columns = {
        column: when(in_coalition[name], col(column)).otherwise(
            lit(baseline_values[column])
        )
        for name, group in inputs.items()
        for column in group
    }
    weights = lit([1 / (n * math.comb(n - 1, subset_size)) for subset_size in range(n)])

    def contribution_expr(name: str) -> Column:
        size = bit_count("_mix")
        weight = when(in_coalition[name], get(weights, size - 1)).otherwise(
            -get(weights, size)
        )
        return struct(
            lit(name).alias("feature"),
            F.sum(weight * col("prediction")).alias("contribution"),
        )

    def prediction_expr(coalition: int) -> Column:
        return F.max(when(col("_mix") == coalition, col("prediction")))

    coalitions_df = rows.withColumn(
        "_mix", explode(sequence(lit(0), lit(full_coalition)))
    ).withColumns(masked_columns)
    return (
        model.transform(coalitions_df)
        .groupBy("_row")
        .agg(
            array(*map(contribution_expr, inputs)).alias("_contributions"),
            prediction_expr(0).alias("base_value"),
            prediction_expr(full_coalition).alias("prediction"),
        )
    )


def _prepare_model_inputs(
    rows: DataFrame, model: Predictor, features: Sequence[str], panel: Panel
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the rows prepared for scoring and each input's columns. Lookup columns are grouped with the key."""
    selected_df = rows.select(*panel.columns, *features)
    prepared_df = prepare_rows(model, selected_df)
    lookup_columns = [
        name for name in prepared_df.columns if name not in selected_df.columns
    ]
    return prepared_df, {
        **{name: [name] for name in features},
        "/".join(panel.keys): [*panel.keys, *lookup_columns],
    }
