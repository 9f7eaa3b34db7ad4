"""Aggregate individual mortgage completions into quarterly metrics per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    lit,
    percentile_approx,
    try_divide,
    try_element_at,
    try_sum,
    when,
)

from quartercast.functions.cells import all_not_null
from quartercast.functions.quarters import quarter_label, quarter_start, quarters_after
from quartercast.operators.lookup import LookupTable

AREA_QUARTER_KEYS = ("region_code", "period_dt")
MEASURES = ("price", "advance", "income")
# Days into the next quarter from which a report counts as late.
REPORTING_DAYS = 90

_SKETCH_ACCURACY = 1_000


def filter_valid_completions(completions: DataFrame) -> DataFrame:
    """Keep completions with an area, a date and a positive price, and add their quarter as ``period_dt``."""
    valid_df = completions.filter(
        all_not_null("region_code", "completed_on") & (col("price") > 0)
    )
    return valid_df.withColumn("period_dt", quarter_start("completed_on"))


def build_extract(completions: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the wide extract of mean amounts per registered area and quarter, overall and by market segment."""
    price, is_new = col("price"), col("is_new")
    means_df = (
        _deduplicate_completions(completions, *MEASURES, "is_new", "is_first_buyer")
        .groupBy(*AREA_QUARTER_KEYS)
        .agg(
            count("*").alias("n_completions"),
            *(avg(name).alias(f"all_{name}") for name in MEASURES),
            avg(when(is_new, price)).alias("new_price"),
            avg(when(~is_new, price)).alias("resale_price"),
            avg(when(col("is_first_buyer"), price)).alias("first_buyer_price"),
        )
    )
    return means_df.join(
        areas.select("region_code", "region_name"), "region_code"
    ).select(
        *AREA_QUARTER_KEYS,
        quarter_label("period_dt").alias("period_label"),
        "region_name",
        *means_df.drop(*AREA_QUARTER_KEYS).columns,
    )


def compute_price_quartiles(completions: DataFrame) -> DataFrame:
    """Compute approximate price quartiles per area and quarter, using a sketch to bound memory per group."""
    percentiles = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}
    sketch = percentile_approx("price", list(percentiles.values()), _SKETCH_ACCURACY)
    quartiles = (sketch[index].alias(name) for index, name in enumerate(percentiles))
    count_expr = count("*").alias("n_completions")
    return (
        _deduplicate_completions(completions, "price")
        .groupBy(*AREA_QUARTER_KEYS)
        .agg(count_expr, *quartiles)
    )


def project_loans(completions: DataFrame, series: DataFrame) -> DataFrame:
    """Project loan totals, property values and negative equity per area and forecast step.

    ``series`` holds each area's ``prices`` and forecast ``steps``. Property values are indexed to the area's latest
    price as of the purchase date, and loans without such a price are excluded. Repayments are not modelled, and
    ``total_advance`` is null on 64-bit overflow.
    """
    loans = (
        _deduplicate_completions(completions, "completed_on", "price", "advance")
        .filter(col("advance") > 0)
        .drop("period_dt")
    )
    area_lookup = LookupTable(
        series.select("region_code", "prices", "steps"), ["region_code"]
    )
    prior_prices = F.filter(
        "prices", lambda point: point["period_dt"] <= col("completed_on")
    )
    advance = col("advance")
    property_value = col("price") * col("yhat") / col("base")
    return (
        area_lookup.join(loans, "inner", spread_by=["completion_id"])
        .withColumn("base", try_element_at(prior_prices, lit(-1))["price"])
        .select("*", inline("steps"))
        .filter(col("base").isNotNull() & (col("period_dt") > col("completed_on")))
        .groupBy("region_code", "step", "period_dt")
        .agg(
            count("*").alias("n_loans"),
            try_sum(advance).alias("total_advance"),
            F.sum(property_value).alias("total_value"),
            count_if(advance > property_value).alias("n_underwater"),
            F.sum(greatest(advance - property_value, lit(0.0))).alias("shortfall"),
        )
    )


def aggregate_quarterly_totals(valid_df: DataFrame) -> DataFrame:
    """Compute counts and exact sums per area and quarter, additive across batches. Late reports are only counted."""
    deadline = date_add(quarters_after("period_dt", 1), REPORTING_DAYS)
    is_on_time = col("reported_at").cast("date") < deadline
    agg_exprs = [
        count_if(is_on_time).alias("n_on_time"),
        count_if(~is_on_time).alias("n_late"),
    ]
    for name in MEASURES:
        amount = when(is_on_time, col(name).cast("decimal(28)"))
        agg_exprs += [
            F.sum(amount).alias(f"{name}_sum"),
            count(amount).alias(f"{name}_count"),
        ]
    return valid_df.groupBy(*AREA_QUARTER_KEYS).agg(*agg_exprs)


def compute_averages_from_totals(totals: DataFrame) -> DataFrame:
    mean_exprs = (
        try_divide(col(f"{name}_sum").cast("double"), f"{name}_count").alias(
            f"mean_{name}"
        )
        for name in MEASURES
    )
    return totals.select(*AREA_QUARTER_KEYS, "n_on_time", "n_late", *mean_exprs)


def _deduplicate_completions(completions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid completions. Duplicates are exact, so a distinct on the required columns is enough."""
    return (
        filter_valid_completions(completions)
        .select("completion_id", *AREA_QUARTER_KEYS, *columns)
        .distinct()
    )
