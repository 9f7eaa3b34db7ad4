"""Propagate and roll up forecasts across the area hierarchy.

The area register is not assumed to be a tree: it may contain missing parents, self-references and cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    inline,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quartercast.config import HORIZON_QUARTERS
from quartercast.functions.quarters import quarters_after
from quartercast.operators.forecast import add_future_quarters
from quartercast.operators.lookup import LookupTable
from quartercast.workspace import materialize, materialize_with_metrics

_AREA_QUARTER_KEYS = ["region_code", "period_dt"]


def build_ancestor_chains(areas: DataFrame) -> DataFrame:
    """Build a ``chain`` for each registered parent area, holding the area and its distinct registered ancestors.

    Uses pointer jumping: each iteration appends the last member's chain, nearly doubling the length, so few are needed.
    """
    parents = areas.select(col("parent_code").alias("region_code")).distinct()
    non_leaf_df = materialize(
        areas.join(parents, "region_code", "left_semi").select(
            "region_code", "parent_code"
        )
    )
    seed_df = non_leaf_df.select(
        col("region_code").alias("_top"), array("region_code").alias("_above")
    )
    chains = non_leaf_df.select(
        "region_code",
        array("region_code").alias("chain"),
        col("parent_code").alias("_top"),
    )
    chain_lookup = LookupTable(seed_df, ["_top"])

    extended_chain = coalesce(array_union("chain", "_above"), "chain")
    while True:
        chains = chain_lookup.join(chains, "left", spread_by=["region_code"]).select(
            "region_code",
            extended_chain.alias("chain"),
            element_at(extended_chain, -1).alias("_top"),
            (size(extended_chain) > size("chain")).alias("_grew"),
        )
        chains, metrics = materialize_with_metrics(chains, grew=count_if("_grew"))
        if not metrics["grew"]:
            return chains.select("region_code", "chain")
        chain_lookup = LookupTable(
            chains.select("region_code", "chain").toDF("_top", "_above"), ["_top"]
        )


def join_forecasts_to_areas(areas: DataFrame, forecast: DataFrame) -> DataFrame:
    """Join forecast rows to areas on ``region_name``. Areas with the same name get the same forecast."""
    steps_df = forecast.groupBy("region_name").agg(
        collect_list(struct("period_dt", "yhat")).alias("_steps")
    )
    matched_df = LookupTable(steps_df, ["region_name"]).join(
        areas, "inner", spread_by=["region_code"]
    )
    return matched_df.select(*areas.columns, inline("_steps"))


def collect_series_by_area(
    areas: DataFrame, quarterly_df: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Collect positive ``prices`` and forecast ``steps`` into time-ordered arrays and join them to areas by name."""
    combined_df = quarterly_df.filter(col("price") > 0).unionByName(
        forecast, allowMissingColumns=True
    )
    price = when(col("step").isNull(), struct("period_dt", "price"))
    step = when(col("step").isNotNull(), struct("period_dt", "step", "yhat"))
    series = combined_df.groupBy("region_name").agg(
        sort_array(collect_list(price)).alias("prices"),
        sort_array(collect_list(step)).alias("steps"),
    )
    return LookupTable(series, ["region_name"]).join(
        areas, "inner", spread_by=["region_code"]
    )


def forecast_from_ancestors(
    areas: DataFrame,
    quarterly_df: DataFrame,
    forecast: DataFrame,
    horizon: int = HORIZON_QUARTERS,
) -> DataFrame:
    """Forecast areas that have a positive price but no forecast by applying a donor's growth to their last price.

    The donor is the nearest ancestor whose prices and forecast are positive from that price's quarter to the end
    of the horizon. If there is no donor, the last price is carried forward.
    """
    series = materialize(collect_series_by_area(areas, quarterly_df, forecast))
    latest = element_at("prices", -1)
    no_forecast_df = series.filter("size(steps) = 0").select(
        "region_code",
        "parent_code",
        latest["period_dt"].alias("origin_dt"),
        latest["price"].alias("last_price"),
    )
    forecast_prices = transform(
        "steps", lambda step: struct(step["period_dt"], step["yhat"].alias("price"))
    )
    paths = series.select(
        col("region_code").alias("donor_code"),
        concat("prices", forecast_prices).alias("path"),
    )

    ancestor_lookup = LookupTable(
        build_ancestor_chains(areas).toDF("parent_code", "chain"), ["parent_code"]
    )
    candidates = ancestor_lookup.join(no_forecast_df, "inner", ["region_code"]).select(
        "region_code", "origin_dt", posexplode("chain").alias("distance", "donor_code")
    )
    date_range = (col("origin_dt"), quarters_after("origin_dt", horizon))
    valid_points = F.filter(
        "path",
        lambda point: point["period_dt"].between(*date_range) & (point["price"] > 0),
    )
    donors = (
        LookupTable(paths, ["donor_code"])
        .join(candidates, "inner", spread_by=["region_code"])
        .withColumn("path", valid_points["price"])
        .filter(size("path") == horizon + 1)
        .groupBy("region_code")
        .agg(
            min_by("donor_code", "distance").alias("donor_code"),
            min_by("path", "distance").alias("path"),
        )
    )
    scaled_price = col("last_price") * get("path", col("step")) / get("path", 0)
    return add_future_quarters(
        no_forecast_df.join(donors, "region_code", "left"), horizon
    ).select(
        "region_code",
        "step",
        "period_dt",
        "last_price",
        "donor_code",
        coalesce(scaled_price, "last_price").alias("yhat"),
    )


def roll_up_forecasts(areas: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return the dwelling-weighted mean forecast of each ancestor's leaf areas, alongside its own forecast.

    Leaves are pre-aggregated by direct parent, and only those partial sums are propagated up the hierarchy.
    """
    chains = build_ancestor_chains(areas)
    area_forecasts = join_forecasts_to_areas(areas, forecast)
    leaves = area_forecasts.filter(col("dwellings") > 0).join(
        chains, "region_code", "left_anti"
    )
    weight = col("dwellings").cast("double")
    parent_totals = leaves.groupBy(
        col("parent_code").alias("region_code"), "period_dt"
    ).agg(
        count("*").alias("n_leaves"),
        F.sum(weight).alias("_weight"),
        F.sum(weight * col("yhat")).alias("_sum"),
    )
    rollup_df = (
        parent_totals.join(chains, "region_code")
        .withColumn("region_code", explode("chain"))
        .groupBy(*_AREA_QUARTER_KEYS)
        .agg(
            F.sum("n_leaves").alias("n_leaves"),
            (F.sum("_sum") / F.sum("_weight")).alias("rolled_yhat"),
        )
    )
    return (
        rollup_df.join(
            area_forecasts.select(*_AREA_QUARTER_KEYS, col("yhat").alias("own_yhat")),
            _AREA_QUARTER_KEYS,
            "left",
        )
        .join(areas.select("region_code", "area_level"), "region_code")
        .select(
            *_AREA_QUARTER_KEYS, "area_level", "n_leaves", "rolled_yhat", "own_yhat"
        )
    )


def normalize_to_forest(areas: DataFrame) -> DataFrame:
    """Normalize the area register to a set of trees.

    An area whose parent is not registered becomes a root, as does the area with the smallest code in each cycle.
    """
    ancestors = build_ancestor_chains(areas).toDF("parent_code", "_ancestors")
    joined_df = LookupTable(ancestors, ["parent_code"]).join(
        areas, "left", spread_by=["region_code"]
    )
    code = col("region_code")
    # An area that is its own ancestor is part of a cycle, and its ancestors are exactly that cycle's members.
    is_root = col("_ancestors").isNull() | (array_min("_ancestors") == code)
    return joined_df.withColumn(
        "parent_code", when(~is_root, col("parent_code"))
    ).select(*areas.columns)
