"""Record linkage of region names that refer to the same area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from quartercast.operators.lookup import LookupTable
from quartercast.workspace import materialize


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Uses the large-star/small-star algorithm (Kiveris et al., 2014). The number
    of iterations grows with the logarithm of the longest path, and the edge count never increases.
    """
    # Direct each edge from the larger node to the smaller one.
    edges = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while True:
        min_neighbours = _find_min_neighbours(edges)
        if _is_star_forest(edges, min_neighbours):
            return edges
        edges = materialize(_large_star(edges, min_neighbours))
        edges = materialize(_small_star(edges, _find_min_neighbours(edges)))


def link_names(history: DataFrame) -> DataFrame:
    """Group region names connected by shared codes and return each name with its group's statistics.

    ``current_name`` is the name on the group's latest row.
    """
    named = history.filter(col("region_name").isNotNull())
    name_code_stats = materialize(
        named.groupBy("region_name", "region_code").agg(
            count("*").alias("n_rows"),
            F.max(struct("period_dt", "obs_id")).alias("_newest"),
        )
    )
    # Link each name only to its code's smallest name, which connects them without generating all pairs.
    with_code = name_code_stats.filter(col("region_code").isNotNull())
    min_name_by_code = LookupTable(
        with_code.groupBy("region_code").agg(F.min("region_name").alias("_first")),
        ["region_code"],
    )
    name_code_stats = min_name_by_code.join(
        name_code_stats, "left", spread_by=["region_name"]
    )
    roots = find_connected_components(
        name_code_stats.select(col("region_name").alias("a"), col("_first").alias("b"))
    )

    name_stats = name_code_stats.groupBy("region_name").agg(
        count_if(col("region_name") == col("_first")).alias("n_codes"),
        F.sum("n_rows").alias("n_rows"),
        F.max("_newest").alias("_newest"),
    )
    members = name_stats.join(
        roots.withColumnRenamed("node", "region_name"), "region_name", "left"
    )
    members = members.withColumn("root", coalesce("root", "region_name"))
    group_stats = members.groupBy("root").agg(
        max_by("region_name", "_newest").alias("current_name"),
        count("*").alias("n_names"),
        F.sum("n_codes").alias("n_codes"),
        F.sum("n_rows").alias("n_rows"),
    )
    with_group_stats = LookupTable(group_stats, ["root"]).join(
        members.select("root", "region_name"), "inner", ["region_name"]
    )
    return with_group_stats.drop("root")


def map_to_current_names(history: DataFrame) -> DataFrame:
    """Replace each region name with its group's current name, dropping rows with a null name."""
    name_lookup = LookupTable(
        link_names(history).select("region_name", "current_name"), ["region_name"]
    )
    renamed = name_lookup.join(history, "inner", spread_by=["obs_id"]).withColumn(
        "region_name", col("current_name")
    )
    return renamed.select(*history.columns)


def _find_min_neighbours(edges: DataFrame) -> LookupTable:
    return LookupTable(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )


def _is_star_forest(edges: DataFrame, min_neighbours: LookupTable) -> bool:
    """Return whether every source node has exactly one outgoing edge and every target node has none."""
    if min_neighbours.n_rows != edges.count():
        return False
    return min_neighbours.join(
        edges.toDF("larger", "node"), "left_semi", ["larger"]
    ).isEmpty()


def _large_star(edges: DataFrame, min_neighbours: LookupTable) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = min_neighbours.join(
        edges.toDF("larger", "node"), "left", spread_by=["larger"]
    )
    return joined.select(
        col("larger").alias("node"), coalesce("lowest", "node").alias("root")
    )


def _small_star(edges: DataFrame, min_neighbours: LookupTable) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = min_neighbours.join(edges, "inner", spread_by=["root"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
