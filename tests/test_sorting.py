"""Check that the number of sort partitions scales with output size, keeping the rows per task bounded."""

from pyspark.sql.functions import spark_partition_id

from quartercast.config import MAX_SORTED_ROWS
from quartercast.operators.features import add_time_features, sort_by_series
from tests.support import make_history, settings, collect_tuples


def assert_sorted_in_small_partitions(spark, sort_fn):
    history = make_history(
        spark,
        {f"region {n * 7 % 200:03}": [1.0 + t for t in range(10)] for n in range(200)},
    )
    with settings(spark, {MAX_SORTED_ROWS.name: "100"}):
        rows = collect_tuples(
            sort_fn(history).select(spark_partition_id(), "region_name", "period_dt")
        )
    partition_ids = [row[0] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 150
    assert [row[1:] for row in rows] == sorted(
        collect_tuples(history.select("region_name", "period_dt"))
    )


def test_sorted_features_have_bounded_partition_sizes(spark):
    assert_sorted_in_small_partitions(
        spark, lambda history: add_time_features(history, sort=True)
    )


def test_sorted_history_has_bounded_partition_sizes(spark):
    assert_sorted_in_small_partitions(spark, sort_by_series)
