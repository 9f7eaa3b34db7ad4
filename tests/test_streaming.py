"""Test streaming jobs with out-of-order input and a failure after a batch is applied but before it is committed."""

import datetime
import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quartercast.config import TreeSettings
from quartercast.models.linear import BLEND
from quartercast.plans.upkeep import RevisedPrices
from quartercast.queries import streams_sql
from quartercast.queries.streams import stream_extract_ingest
from quartercast.sources.tables import REVISIONS_SCHEMA, read_table
from quartercast.streaming.completions import QuarterAveragesJob
from quartercast.streaming.deliveries import ExtractIngestJob
from quartercast.streaming.prices import (
    CurrentPricesJob,
    ForecastErrorsJob,
    ForecastUpdateJob,
)
from quartercast.streaming.retraining import RetrainingJob
from tests.by_hand import parse_priced_records
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_history,
    quarter,
    table,
    collect_tuples,
)


def run_with_restart(job_factory, first_batch, second_batch, base_dir):
    landing_dir = base_dir / "landing"
    landing_dir.mkdir()
    pq.write_table(first_batch, landing_dir / "first.parquet")
    job = job_factory(base_dir / "job")
    job.catch_up(landing_dir)

    def handle_then_fail(batch_df, batch_id, handle=job.handle):
        handle(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    pq.write_table(second_batch, landing_dir / "second.parquet")
    job.handle = handle_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(landing_dir)
    restarted_job = job_factory(base_dir / "job")
    restarted_job.catch_up(landing_dir)
    return restarted_job


def split_feed_in_half(data_dir, table_name):
    feed = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return feed[: len(feed) // 2], feed[len(feed) // 2 :]


def test_current_prices_match_sql_after_restart(spark, odd_dir, tmp_path):
    job = run_with_restart(
        partial(CurrentPricesJob, spark),
        *split_feed_in_half(odd_dir, "price_revisions"),
        tmp_path,
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_CURRENT_PRICES, odd_dir)


def test_forecast_updates_match_sql_after_restart(spark, odd_dir, tmp_path):
    job_factory = partial(ForecastUpdateJob, spark, model=BLEND)
    job = run_with_restart(
        job_factory, *split_feed_in_half(odd_dir, "price_revisions"), tmp_path
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_FORECAST_UPDATE, odd_dir)


def test_forecast_errors_match_sql_after_restart(spark, odd_dir, tmp_path):
    job_factory = partial(
        ForecastErrorsJob, spark, issued=read_table(spark, odd_dir, "issued_forecasts")
    )
    job = run_with_restart(
        job_factory, *split_feed_in_half(odd_dir, "price_revisions"), tmp_path
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_FORECAST_ERRORS, odd_dir)


def test_quarter_averages_match_sql_after_restart(spark, odd_dir, tmp_path):
    job = run_with_restart(
        partial(QuarterAveragesJob, spark),
        *split_feed_in_half(odd_dir, "mortgage_completions"),
        tmp_path,
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_QUARTER_AVERAGES, odd_dir)


def reference_ingest(files) -> tuple[list[tuple], set[int]]:
    latest_rows_by_file, rejected_ids = {}, set()
    for file in sorted(
        files.to_pylist(), key=lambda file: (file["delivered_at"], file["file_id"])
    ):
        records = parse_priced_records(file["csv_text"])
        if records is None:
            rejected_ids.add(file["file_id"])
        else:
            name = file["file_name"]
            latest_rows_by_file[name] = [
                (file["file_id"], n, name, *cells, "All dwellings")
                for n, *cells in records
            ]
    return [row for rows in latest_rows_by_file.values() for row in rows], rejected_ids


def test_ingest_handles_out_of_order_deliveries(spark, odd_dir, tmp_path):
    files = pq.read_table(f"{odd_dir}/extract_files.parquet").sort_by("delivered_at")
    job = run_with_restart(
        partial(ExtractIngestJob, spark), files[12:], files[:12], tmp_path
    )
    expected, rejected_ids = reference_ingest(files)
    assert_same_rows(job.result(), expected)
    assert_same_rows(
        job.refused().dropna().select("file_id"),
        [(file_id,) for file_id in rejected_ids],
    )


def test_ingest_handles_in_order_deliveries(spark, odd_dir):
    expected, _ = reference_ingest(pq.read_table(f"{odd_dir}/extract_files.parquet"))
    assert_same_rows(stream_extract_ingest(spark, odd_dir), expected)


def test_replaying_empty_archive_returns_empty_table(spark, tmp_path):
    assert (
        CurrentPricesJob(spark, tmp_path)
        .replay(table(spark, [], REVISIONS_SCHEMA))
        .isEmpty()
    )


def test_model_is_retrained_when_accuracy_degrades(spark, tmp_path):
    rng = random.Random(9)
    regions = [f"region {n}" for n in range(40)]

    def seasonal_price(t):
        return (100, 140)[t % 2] + rng.random()

    def make_batch(t, price_fn):
        times = [datetime.datetime(2030, 1, t)] * 2
        rows = [
            (100 * t + n, name, quarter(t), price_fn(t), False, *times)
            for n, name in enumerate([*regions, None])
        ]
        return arrow_table([*rows, rows[0]], REVISIONS_SCHEMA)

    history_df = make_history(
        spark, {name: list(map(seasonal_price, range(9))) for name in regions}
    )
    job_factory = partial(
        RetrainingJob, spark, stored=history_df, settings=TreeSettings(n_trees=1)
    )
    job_factory(tmp_path / "job").initialise()
    # The first batch follows the seasonal pattern. In the second, prices stay high instead of falling.
    job = run_with_restart(
        job_factory,
        make_batch(9, seasonal_price),
        make_batch(10, lambda t: 141.0),
        tmp_path,
    )
    late_duplicates = make_batch(10, lambda t: 141.0)
    third_batch = pa.concat_tables(
        [make_batch(11, lambda t: 142.0)[:5], late_duplicates]
    )
    pq.write_table(third_batch, tmp_path / "landing" / "third.parquet")
    job.catch_up(tmp_path / "landing")

    decisions_df = job.result().select(
        "batch_id", "model_version", "n_scored", "retrained", "next_model_version"
    )
    assert sorted(collect_tuples(decisions_df)) == [
        (0, 0, 40, False, 0),
        (1, 0, 40, True, 1),
        (2, 1, 5, False, 1),
    ]
    assert job.scores().count() == 85
    assert (
        job.model(1).trees.toDebugString.splitlines()[1:]
        != job.model(0).trees.toDebugString.splitlines()[1:]
    )


def test_first_model_is_trained_on_feed_without_initial_prices(
    spark, odd_dir, tmp_path
):
    job = RetrainingJob(spark, tmp_path, settings=TreeSettings(n_trees=1))
    (decision,) = job.replay(
        read_table(spark, odd_dir, "price_revisions"), n_runs=1
    ).collect()
    assert decision.mae == decision.baseline_mae
    assert decision.retrained


def test_stored_quarters_are_loaded_as_event_time_advances(spark, tmp_path):
    job = RetrainingJob(spark, tmp_path, make_history(spark, {"A": [1.0] * 12}))
    job.initialise(quarter(3))
    row_counts = [RevisedPrices(spark, tmp_path / "prices").read().count()]
    for batch_id, t in enumerate([7, 13]):
        times = [datetime.datetime.combine(quarter(t), datetime.time())] * 2
        job.handle(
            table(spark, [(t, None, quarter(0), 1.0, False, *times)], REVISIONS_SCHEMA),
            batch_id,
        )
        row_counts.append(RevisedPrices(spark, tmp_path / "prices").read().count())
    assert row_counts == [2, 6, 12]
