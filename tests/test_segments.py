from quartercast.workspace import materialize_partitioned
from tests.support import assert_same_rows, plan_of, table


def test_segment_scans_use_partition_pruning(spark):
    names = ["New dwellings", "new dwellings", "a/b=c", "01", ""]
    rows = [(name, n) for name in [*names, None] for n in range(3)]
    dfs_by_segment = materialize_partitioned(
        table(spark, rows, "segment string, n int"), "segment"
    )
    assert sorted(dfs_by_segment) == sorted(names)
    for name, segment_df in dfs_by_segment.items():
        assert (
            "_folder"
            in plan_of(segment_df).split("PartitionFilters: [")[1].split("]")[0]
        )
        assert_same_rows(segment_df, [(name, n) for n in range(3)])


def test_empty_history_has_no_segments(spark):
    assert (
        materialize_partitioned(table(spark, [], "segment string, n int"), "segment")
        == {}
    )
