import datetime
import random

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quartercast.config import BUCKET_ROWS
from quartercast.operators.features import add_time_features
from quartercast.panel import QUARTERLY
from quartercast.plans.upkeep import (
    CurrentForecasts,
    DerivedTable,
    ExtractPrices,
    RevisedPrices,
    create_feature_table,
)
from quartercast.queries.common import read_quarter_prices, read_revision_feed
from quartercast.sources.files import Folder
from quartercast.sources.stored import BatchLog, StoredTable, _bucket_sizes
from quartercast.sources.tables import REVISIONS_SCHEMA
from tests.support import (
    assert_same_rows,
    make_history,
    plan_of,
    quarter,
    settings,
    table,
    collect_tuples,
)

ENTRIES_SCHEMA = "key int, version int"
ISSUED_FORECASTS_SCHEMA = "forecast_id bigint, issued_on date, period_dt date, region_name string, issued_price double"


def revisions(spark, *messages):
    """Build 2021 Q1 revisions from (id, region, price, publication day) tuples. A None price marks a withdrawal."""
    rows = [
        (
            message_id,
            region,
            quarter(0),
            price,
            price is None,
            *[datetime.datetime(2021, 5, day)] * 2,
        )
        for message_id, region, price, day in messages
    ]
    return table(spark, rows, REVISIONS_SCHEMA)


def count_rows_written(table_dir, version: int) -> int:
    return sum(
        ds.dataset(run_dir).count_rows()
        for run_dir in table_dir.glob(f"version-{version}-*")
    )


@pytest.fixture
def entries(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, ENTRIES_SCHEMA, ["key"])
    with settings(spark, {BUCKET_ROWS.name: "30"}):
        stored_table.replace(
            table(spark, [(key, 1) for key in range(40)], ENTRIES_SCHEMA)
        )
        yield stored_table


def test_upsert_writes_only_changed_rows(spark, tmp_path, entries):
    entries.upsert(table(spark, [(7, 2), (7, 0)], ENTRIES_SCHEMA), ["version"])
    assert count_rows_written(tmp_path, 2) == 1
    reopened = StoredTable(spark, tmp_path, ENTRIES_SCHEMA, ["key"])
    assert_same_rows(
        reopened.read(), [(key, 2 if key == 7 else 1) for key in range(40)]
    )
    assert collect_tuples(reopened.read_groups(table(spark, [(7,)], "key int"))) == [
        (7, 2)
    ]


def test_revisions_to_large_table_write_at_most_one_row_each(
    spark, data_root, tmp_path
):
    prices = RevisedPrices(spark, tmp_path)
    prices.load(read_quarter_prices(spark, data_root / "sf0.1"))
    prices.apply(read_revision_feed(spark, data_root / "sf0.1").limit(20))
    assert (
        0
        < count_rows_written(tmp_path, 2)
        <= 20
        < count_rows_written(tmp_path, 1) / 100
    )


def test_updates_stay_correct_across_bucket_splits_and_version_cleanup(
    spark, tmp_path, entries
):
    rng, expected = random.Random(1), dict.fromkeys(range(40), 1)
    for version, n_keys in enumerate([2, 2, 9, 150, 3, 20, 150, 1], 2):
        changed, removed = rng.sample(range(200), n_keys), rng.sample(
            sorted(expected), 3
        )
        expected = {
            key: expected[key] for key in expected if key not in removed
        } | dict.fromkeys(changed, version)
        updates_df = table(spark, [(key, version) for key in changed], ENTRIES_SCHEMA)
        entries.replace(updates_df, table(spark, zip(removed), "key int"))
        assert_same_rows(entries.read(), expected.items())
    assert len({path.name for path in tmp_path.glob("version-*/bucket=*")}) > 3
    assert not list(tmp_path.glob("version-[1234]-*"))


def test_run_row_counts_are_collected_during_write(
    spark, tmp_path, entries, monkeypatch
):
    monkeypatch.setattr(GroupedData, "count", None)
    entries.replace(
        table(spark, [(1, 2), (1, 2), (50, None)], ENTRIES_SCHEMA),
        table(spark, [(2,)], "key int"),
    )
    stacks = Folder(spark, tmp_path / "commits").read_json("2.json")["stacks"]
    row_counts = {
        tmp_path / run / f"bucket={bucket}": size
        for bucket, runs in stacks.items()
        for run, size in runs
    }
    assert row_counts == {
        path: ds.dataset(path).count_rows()
        for path in tmp_path.glob("version-*/bucket=*")
    }


@pytest.mark.parametrize("n_buckets", [1, 6, 7, 3072])
def test_bucket_sizes_are_exact_with_skewed_data(spark, n_buckets):
    bucket = when(col("id") < n_buckets, col("id")).otherwise(0).cast("int")
    sizes = (
        spark.range(n_buckets + 50_000, numPartitions=40)
        .agg(_bucket_sizes(bucket, n_buckets))
        .first()[0]
    )
    assert dict(sizes) == dict.fromkeys(range(n_buckets), 1) | {0: 50_001}


def test_superseded_directories_from_earlier_jobs_are_listed_but_not_deleted(
    spark, tmp_path, entries
):
    reopened = StoredTable(spark, tmp_path, ENTRIES_SCHEMA, ["key"])
    for version in range(2, 6):
        reopened.replace(
            table(spark, [(key, version) for key in range(40)], ENTRIES_SCHEMA)
        )
    assert [path.split("/version-")[1][0] for path in reopened.superseded()] == [
        "1",
        "3",
        "4",
    ]


def test_interrupted_commit_preserves_previous_version(spark, entries, monkeypatch):
    updates_df = table(spark, [(key, 2) for key in range(40)], ENTRIES_SCHEMA)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_json", raise_interrupt)
        entries.replace(updates_df)
    assert_same_rows(entries.read(), [(key, 1) for key in range(40)])
    entries.replace(updates_df)
    assert_same_rows(entries.read(), updates_df)


def test_replace_with_empty_dataframe_deletes_groups(spark, entries):
    entries.replace(table(spark, [], ENTRIES_SCHEMA), entries.read().select("key"))
    assert entries.read().isEmpty()


def test_update_is_idempotent_per_batch_id(spark, entries):
    for batch_id in (0, 0, 1, 0):
        entries.update(
            table(spark, [(99, batch_id)], ENTRIES_SCHEMA),
            lambda stored, new: stored.union(new),
            batch_id,
        )
    assert_same_rows(entries.read().filter("key = 99"), [(99, 0), (99, 1)])


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_json("1.json", {"writer": "first"})
    with pytest.raises(FileExistsError):
        folder.publish_json("1.json", {"writer": "second"})
    assert folder.read_json("1.json") == {"writer": "first"}


def test_batch_log_ignores_incomplete_and_duplicate_batches(spark, tmp_path):
    log = BatchLog(spark, tmp_path, ENTRIES_SCHEMA)
    log.append(table(spark, [(1, 1)], ENTRIES_SCHEMA), 0)
    (tmp_path / "batch-1").mkdir()
    (tmp_path / "batch-1" / "part-0.parquet").write_text(
        "made up for the test: a broken-off file"
    )
    assert collect_tuples(log.read()) == [(1, 1)]
    for batch_id in (0, 1, 1):
        log.append(table(spark, [(2, 2)], ENTRIES_SCHEMA), batch_id)
    assert_same_rows(log.read(), [(1, 1), (2, 2)])


def test_extract_merge_is_idempotent(spark, tmp_path):
    prices = ExtractPrices(spark, tmp_path)
    prices.merge(make_history(spark, {"A": [1.0, 2.0], "B": [9.0]}).drop("obs_id"))
    extract_df = make_history(spark, {"A": [1.0, 5.0, 6.0]}).drop("obs_id")
    expected = [(1.0, "kept"), (5.0, "updated"), (6.0, "inserted"), (9.0, "kept")]
    assert_same_rows(prices.merge(extract_df).select("price", "outcome"), expected)
    assert_same_rows(
        prices.merge(extract_df).select("price", "outcome"),
        [(price, "kept") for price, _ in expected],
    )


def test_late_revision_does_not_undo_withdrawal(spark, tmp_path):
    prices = RevisedPrices(spark, tmp_path)
    prices.load(make_history(spark, {"A": [1.0], "B": [2.0]}))
    prices.apply(revisions(spark, (1, "A", None, 20), (2, "B", 3.0, 20)))
    prices.apply(revisions(spark, (3, "A", 7.0, 10), (4, "B", 8.0, 20)))
    assert collect_tuples(prices.read()) == [("B", quarter(0), 8.0, 4)]


def test_derived_table_recomputes_only_affected_regions_and_is_idempotent(
    spark, tmp_path
):
    regions_per_call = []

    def double_prices(prices_df):
        regions_per_call.append({name for name, *_ in collect_tuples(prices_df)})
        return prices_df.withColumn("price", col("price") * 2)

    derived_table = DerivedTable(
        spark, tmp_path, "region_name string, price double", double_prices
    )
    derived_table.load(make_history(spark, {"A": [1.0], "B": [2.0], "C": [3.0]}))
    for _ in range(2):
        derived_table.apply(revisions(spark, (1, "A", 5.0, 1), (2, "B", None, 1)))
        assert_same_rows(derived_table.read(), [("A", 10.0), ("C", 6.0)])
    assert regions_per_call == [{"A", "B", "C"}, {"A"}, {"A"}]


def test_initial_features_are_written_once_and_feed_is_read_once(
    spark, tmp_path, monkeypatch
):
    revisions(spark, (1, "A", 5.0, 1)).write.parquet(str(tmp_path / "feed"))
    input_files_per_write = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        input_files_per_write.append(" ".join(writer._df.inputFiles()))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    feature_table = create_feature_table(spark, tmp_path / "features")
    feature_table.load(make_history(spark, {"A": [1.0, 2.0]}))
    assert "/features/prices/" in input_files_per_write[-1]
    feature_table.apply(spark.read.parquet(str(tmp_path / "feed")))
    assert sum("/feed/" in files for files in input_files_per_write) == 1
    assert_same_rows(
        feature_table.read().select("price", "lag_1"), [(5.0, None), (2.0, 5.0)]
    )


def test_empty_feature_table_handles_empty_batches_null_regions_and_duplicates(
    spark, tmp_path
):
    feature_table = create_feature_table(spark, tmp_path)
    feature_table.load(make_history(spark, {}))
    assert feature_table.apply(revisions(spark)).isEmpty()
    messages = [
        (1, "A", 5.0, 1),
        (2, None, 6.0, 1),
        (3, "B", None, 1),
        (4, "C", float("nan"), 1),
    ] * 2
    assert_same_rows(feature_table.apply(revisions(spark, *messages)), [("A",), ("B",)])
    assert collect_tuples(feature_table.read().select("region_name", "price")) == [
        ("A", 5.0)
    ]


def test_new_table_handles_overestimated_expected_rows(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, ENTRIES_SCHEMA, ["key"])
    for rows in ([], [(1, 1)], [(1, 2)]):
        stored_table.replace(
            table(spark, rows, ENTRIES_SCHEMA), expected_rows=5_000_000
        )
        assert collect_tuples(stored_table.read()) == rows


def test_upsert_handles_duplicate_and_out_of_order_forecasts(spark, tmp_path):
    forecasts = CurrentForecasts(spark, tmp_path)
    for n in (3, 1, 3, 2):
        forecasts.upsert(
            table(
                spark,
                [(n, quarter(n), quarter(9), "A", 10.0 * n)],
                ISSUED_FORECASTS_SCHEMA,
            )
        )
    assert collect_tuples(forecasts.read()) == [
        ("A", quarter(9), quarter(3), 30.0, quarter(2), 20.0, 3)
    ]


def test_update_pushes_min_date_filter_down_to_scan(spark, tmp_path):
    schema, plans = "day date, n bigint", []
    stored_table = StoredTable(spark, tmp_path, schema, ["day"])
    stored_table.replace(table(spark, [(quarter(t), 1) for t in range(4)], schema))

    def merge_counts(existing_df, updates_df):
        plans.append(plan_of(existing_df))
        return existing_df.union(updates_df).groupBy("day").agg(F.sum("n").alias("n"))

    for changes in ([(quarter(2), 5), (quarter(4), 7)], []):
        stored_table.update(table(spark, changes, schema), merge_counts)
    assert f"GreaterThanOrEqual(day,{quarter(2)})" in plans[0]
    assert_same_rows(
        stored_table.read(), [(quarter(t), n) for t, n in enumerate([1, 1, 6, 1, 7])]
    )


def test_initial_load_skips_merge_and_preview_features_add_no_shuffle(
    spark, tmp_path, monkeypatch
):
    prices = RevisedPrices(spark, tmp_path)
    monkeypatch.setattr(StoredTable, "update", None)
    prices.load(make_history(spark, {"A": [1.0, 2.0], "B": [3.0]}))
    preview_df = prices.preview(revisions(spark, (1, "A", 5.0, 1)))
    features_df = add_time_features(preview_df, QUARTERLY)
    assert plan_of(features_df).count("Exchange ") == plan_of(preview_df).count(
        "Exchange "
    )
    assert_same_rows(
        features_df.select("price", "lag_1", "is_new"),
        [(5.0, None, True), (2.0, 5.0, False)],
    )
