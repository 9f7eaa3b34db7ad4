"""Clustering of series by seasonal profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, log, median, struct, when

from quartercast.functions.quarters import QUARTERS_OF_YEAR
from quartercast.operators.features import add_calendar_features, total
from quartercast.panel import QUARTERLY, Panel
from quartercast.workspace import materialize_with_count

CHANGE_COLUMNS = tuple(f"change_q{quarter}" for quarter in QUARTERS_OF_YEAR)


def seasonal_profiles(quarterly: DataFrame, panel: Panel = QUARTERLY) -> DataFrame:
    """Return each series' median quarter-over-quarter log change for Q1 to Q4, dropping series that lack any."""
    value = col(panel.value)
    previous = col("lag_1")
    medians = (
        median(when(col("quarter") == quarter, log(value / previous))).alias(name)
        for quarter, name in zip(QUARTERS_OF_YEAR, CHANGE_COLUMNS)
    )
    positive_df = add_calendar_features(quarterly, panel).filter(
        (value > 0) & (previous > 0)
    )
    return positive_df.groupBy(*panel.keys).agg(*medians).dropna(subset=CHANGE_COLUMNS)


def assign_clusters(
    profiles: DataFrame,
    columns: Sequence[str] = CHANGE_COLUMNS,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add ``cluster_id`` using k-means. No cluster is empty if there are at least ``k`` distinct profiles."""
    profiles, n_rows = materialize_with_count(profiles)
    if not n_rows:
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn("_point", array(*columns)).withColumn(
        "_vector", array_to_vector("_point")
    )
    k_means = KMeans(
        featuresCol="_vector",
        predictionCol="cluster_id",
        k=k,
        seed=seed,
        maxIter=40,
        tol=0.0,
    )
    model = k_means.fit(points)
    assigned = model.transform(points)

    nonempty_ids = {
        cluster_id for cluster_id, size in enumerate(model.summary.clusterSizes) if size
    }
    if len(nonempty_ids) < k:
        assigned_centroid = get(
            lit([centroid.tolist() for centroid in model.clusterCenters()]),
            col("cluster_id"),
        )
        distance = total(
            (col(name) - assigned_centroid[axis]) ** 2
            for axis, name in enumerate(columns)
        )
        assigned = _fill_empty_clusters(
            assigned.withColumn("_distance", distance),
            sorted(set(range(k)) - nonempty_ids),
        )
    return assigned.select(*profiles.columns, "cluster_id")


def _fill_empty_clusters(assigned: DataFrame, empty_ids: Sequence[int]) -> DataFrame:
    """Reassign the distinct points farthest from their centroids, one to each empty cluster.

    Every non-empty cluster keeps the point closest to its centroid.
    """
    sort_key = struct("_distance", "_point")
    closest_points = assigned.groupBy("cluster_id").agg(
        F.min(sort_key)["_point"].alias("_point")
    )
    candidates = (
        assigned.select("_distance", "_point")
        .distinct()
        .join(closest_points, "_point", "left_anti")
    )
    cluster_id = col("cluster_id")
    for target_id, row in zip(
        empty_ids, candidates.orderBy(sort_key.desc()).take(len(empty_ids))
    ):
        cluster_id = when(col("_point") == lit(row["_point"]), target_id).otherwise(
            cluster_id
        )
    return assigned.withColumn("cluster_id", cluster_id)
