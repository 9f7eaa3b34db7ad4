"""Hierarchical forecast reconciliation.

On a tree, the least-squares solution takes two passes. The bottom-up pass blends each area's base forecast with its
children's mean using inverse-variance weights: adjusting a value by d costs d squared over its relative variance
(the ``give`` field). The top-down pass distributes each area's adjustment to its children by variance and weight.

The tree is decomposed into heavy paths (Sleator and Tarjan, 1983), and each iteration processes whole paths. An area
has at most log2(n) paths above it, so the number of iterations is logarithmic regardless of hierarchy depth.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    lit,
    min_by,
    nvl,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from quartercast.operators.hierarchy import (
    normalize_to_forest,
    join_forecasts_to_areas,
    build_ancestor_chains,
)
from quartercast.operators.lookup import LookupTable
from quartercast.sources.tables import literal_table
from quartercast.workspace import materialize, materialize_with_metrics

_AREA_QUARTER_KEYS = ["region_code", "period_dt"]
_BLEND_SCHEMA = "struct<n_children: bigint, weight: double, mean: double, mean_give: double, estimate: double, give: double>"
_RECONCILED_SCHEMA = "struct<value: double, pull: double>"


def reconcile(areas: DataFrame, forecast: DataFrame) -> DataFrame:
    """Make each parent's forecast the dwelling-weighted mean of its children's, minimizing squared adjustments.

    Children without dwellings are excluded from the mean. A parent without a base forecast
    gets its children's mean.
    """
    spark = areas.sparkSession
    forest, metrics = materialize_with_metrics(
        _add_heavy_paths(materialize(normalize_to_forest(areas))), top=F.max("tier")
    )
    base_forecasts = materialize(
        join_forecasts_to_areas(forest, forecast).select(
            *_AREA_QUARTER_KEYS, "tier", "yhat"
        )
    )

    tiers: list[DataFrame] = []
    path_heads = literal_table(
        spark,
        [],
        f"parent_code string, period_dt date, dwellings bigint, blend {_BLEND_SCHEMA}",
    )
    for tier_index in range(metrics["top"] or 0, -1, -1):
        in_tier = col("tier") == tier_index
        tiers.insert(
            0,
            materialize(
                _blend_bottom_up(
                    forest.filter(in_tier),
                    base_forecasts.filter(in_tier).drop("tier"),
                    path_heads,
                )
            ),
        )
        path_heads = tiers[0].filter("place = 0")

    reconciled_tiers = [
        literal_table(
            spark,
            [],
            f"region_code string, period_dt date, settled {_RECONCILED_SCHEMA}",
        )
    ]
    for tier in tiers:
        reconciled_tiers.append(
            materialize(_distribute_top_down(tier, reconciled_tiers[-1]))
        )
    value = col("settled.value")
    return (
        reduce(DataFrame.unionByName, reconciled_tiers[1:])
        .filter(value.isNotNull())
        .select(
            *_AREA_QUARTER_KEYS,
            "region_name",
            "area_level",
            "parent_code",
            "dwellings",
            "blend.n_children",
            col("yhat").alias("base_yhat"),
            value.alias("reconciled_yhat"),
            (value - col("yhat")).alias("adjustment"),
        )
    )


def _add_heavy_paths(forest: DataFrame) -> DataFrame:
    """Add each area's heavy path ``head``, position on the path (``place``) and number of paths above (``tier``).

    Each path follows the child whose subtree has the most internal nodes. Each leaf forms its own path.
    """
    ancestors = materialize(
        build_ancestor_chains(forest).select(
            "region_code", posexplode("chain").alias("place", "head")
        )
    )
    subtree_sizes = (
        ancestors.groupBy(col("head").alias("region_code"))
        .count()
        .join(forest, "region_code")
    )
    heavy_children = subtree_sizes.dropna(subset="parent_code").groupBy("parent_code")
    heavy_children = heavy_children.agg(
        F.max(struct("count", "region_code"))["region_code"].alias("head")
    )
    internal_nodes = materialize(
        LookupTable(heavy_children.select("head"), ["head"])
        .join(ancestors, "left_anti", spread_by=["region_code"])
        .groupBy("region_code")
        .agg(
            min_by("head", "place").alias("head"),
            F.min("place").alias("place"),
            (count("*") - 1).alias("tier"),
        )
    )
    leaf_tiers = LookupTable(
        internal_nodes.select("region_code", col("tier") + 1).toDF(
            "parent_code", "tier"
        ),
        ["parent_code"],
    )
    leaves = leaf_tiers.join(
        forest.join(internal_nodes, "region_code", "left_anti"),
        "left",
        spread_by=["region_code"],
    )
    leaves = leaves.fillna({"tier": 0}).withColumns(
        {"head": col("region_code"), "place": lit(0)}
    )
    return forest.join(internal_nodes, "region_code").unionByName(leaves)


def _blend_bottom_up(
    areas: DataFrame, base_forecasts: DataFrame, child_heads: DataFrame
) -> DataFrame:
    """Add ``blend``: each area's least-squares estimate given its subtree, plus the aggregates of its children."""
    sum_exprs = (
        F.sum(share).alias(name)
        for name, share in _shares(col("dwellings"), col("blend")).items()
    )
    child_sums = child_heads.groupBy(
        col("parent_code").alias("region_code"), "period_dt"
    ).agg(*sum_exprs)
    blend_inputs = materialize(
        base_forecasts.join(child_sums, _AREA_QUARTER_KEYS, "full")
    )
    path_quarters = (
        blend_inputs.join(areas, "region_code")
        .groupBy("head")
        .agg(collect_set("period_dt").alias("period_dt"))
    )
    area_quarters = areas.join(path_quarters, "head").withColumn(
        "period_dt", explode("period_dt")
    )

    def blend_area(area: Column, child: Column, child_blend: Column) -> Column:
        shares = _shares(child["dwellings"], child_blend)
        n_children, weight, weighted_sum, variance_sum = (
            nvl(area[name], lit(0)) + share for name, share in shares.items()
        )
        yhat = area["yhat"]
        mean = try_divide(weighted_sum, weight)
        mean_variance = try_divide(variance_sum, weight**2)
        estimate = coalesce(
            (yhat * mean_variance + mean) / (mean_variance + 1), yhat, mean
        )
        variance = when(yhat.isNull(), mean_variance).otherwise(
            coalesce(mean_variance / (mean_variance + 1), lit(1.0))
        )
        return struct(n_children, weight, mean, mean_variance, estimate, variance)

    return _accumulate_along_paths(
        area_quarters.join(blend_inputs, _AREA_QUARTER_KEYS, "left"),
        "blend",
        _BLEND_SCHEMA,
        blend_area,
        upwards=True,
    )


def _shares(dwellings: Column, blend: Column) -> dict[str, Column]:
    """Return a child's contributions to its parent's sums, or zeros if it has no dwellings or no estimate."""
    weight = dwellings.cast("double")
    estimate = blend["estimate"]
    shares = {
        "_count": 1,
        "_weight": weight,
        "_total": weight * estimate,
        "_spread": weight**2 * blend["give"],
    }
    contributes = (weight > 0) & estimate.isNotNull()
    return {
        name: when(contributes, share).otherwise(0) for name, share in shares.items()
    }


def _distribute_top_down(tier: DataFrame, parent_tier: DataFrame) -> DataFrame:
    """Add ``settled``: each area's reconciled value and its children's per-dwelling adjustment factor (``pull``)."""
    parent_factors = parent_tier.select(
        "region_code", "period_dt", "settled.pull"
    ).toDF("parent_code", "period_dt", "_pull")
    with_factors = LookupTable(
        parent_factors.dropna(), ["parent_code", "period_dt"]
    ).join(tier, "left", spread_by=["region_code"])

    def reconcile_area(area: Column, _: Column, parent_result: Column) -> Column:
        blend = area["blend"]
        adjustment_factor = coalesce(parent_result["pull"], area["_pull"], lit(0.0))
        value = (
            blend["estimate"]
            + adjustment_factor * greatest(area["dwellings"], lit(0)) * blend["give"]
        )
        return struct(
            value,
            try_divide(value - blend["mean"], blend["mean_give"] * blend["weight"]),
        )

    return _accumulate_along_paths(
        with_factors, "settled", _RECONCILED_SCHEMA, reconcile_area, upwards=False
    )


def _accumulate_along_paths(
    df: DataFrame,
    output_col: str,
    output_type: str,
    step: Callable[..., Column],
    upwards: bool,
) -> DataFrame:
    """Add ``output_col`` by applying ``step(row, previous row, previous result)`` along each path, per quarter."""
    sorted_rows = sort_array(
        collect_list(struct("place", *df.drop("place").columns)), asc=not upwards
    )
    paths = df.groupBy("head", "period_dt").agg(sorted_rows.alias("_row"))

    def append_result(acc: Column, row: Column) -> Column:
        prev_index = size(acc) - 1
        return array_append(
            acc,
            step(row, get("_row", prev_index), get(acc, prev_index)).cast(output_type),
        )

    accumulated = paths.withColumn(
        output_col,
        aggregate("_row", array().cast(f"array<{output_type}>"), append_result),
    )
    return accumulated.select(inline_outer(arrays_zip("_row", output_col))).select(
        "_row.*", output_col
    )
