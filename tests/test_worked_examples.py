"""Test queries on small tables against hand-calculated expected values."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from quartercast.operators.backtest import compute_interval_coverage
from quartercast.queries import accuracy, areas, forecasts, series, steps, updates
from quartercast.sources.tables import COMPLETIONS_SCHEMA, REVISIONS_SCHEMA
from tests.support import HISTORY_SCHEMA, arrow_table, assert_same_rows, quarter, table

AREAS_SCHEMA = "region_code string, region_name string, parent_code string, area_level string, dwellings bigint"


class Tables:
    """Write input tables to a data directory.

    Given four equal prices, the blend model predicts that price plus ten times the quarter number.
    """

    def __init__(self, spark, folder) -> None:
        self.spark, self.folder = spark, folder

    def write(self, name: str, rows, schema: str) -> "Tables":
        pq.write_table(arrow_table(rows, schema), self.folder / f"{name}.parquet")
        return self

    def history(self, region_codes: dict | None = None, **prices) -> "Tables":
        observations = [
            (name, quarter(t), price)
            for name in prices
            for t, price in enumerate(prices[name])
        ]
        rows = [
            (obs_id, *obs, (region_codes or {}).get(obs[0]))
            for obs_id, obs in enumerate(observations)
        ]
        return self.write(
            "price_history", rows, f"{HISTORY_SCHEMA}, region_code string"
        )

    def register(self, **area_specs) -> "Tables":
        rows = [
            (name, name, parent, "level", dwellings)
            for name, (parent, dwellings) in area_specs.items()
        ]
        return self.write("area_register", rows, AREAS_SCHEMA)

    def revisions(self, *messages) -> "Tables":
        """Write revisions from (region, quarter, price, publication day) tuples. A None price marks a withdrawal."""
        rows = [
            (
                message_id,
                region,
                quarter(t),
                price,
                price is None,
                *[datetime.datetime(2022, 1, day)] * 2,
            )
            for message_id, (region, t, price, day) in enumerate(messages)
        ]
        return self.write("price_revisions", rows, REVISIONS_SCHEMA)

    def run(self, query):
        return query(self.spark, str(self.folder))


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    return Tables(spark, tmp_path)


def test_one_hot_slots_come_first_and_exclude_unseen_regions(tables):
    tables.history(
        a=[1] * 9, B=[10, 20, 30, 40, 50, 1, 1, 1, 1], unseen=[2, 2, 2, 2, 3]
    )
    matrix_df = tables.run(series.design_matrix).filter("obs_id IN (13, 22)")
    seen = [
        (13, slot, value, 8, False)
        for slot, value in {0: 1, 2: 40, 3: 30, 4: 10, 5: 25, 6: 4, 7: 1}.items()
    ]
    unseen = [
        (22, slot, value, 8, True) for slot, value in enumerate([2, 2, 2, 2, 0.5, 1], 2)
    ]
    assert sorted(map(tuple, matrix_df.collect())) == seen + unseen
    slots_df = tables.run(steps.one_hot_encode).select("region_name", "slot").distinct()
    assert_same_rows(slots_df, [("B", 0), ("a", 1), ("unseen", None)])


def test_preview_continues_with_next_region_when_forecast_ends_early(tables):
    # A's zero price causes a division by zero at step 2. Its step 1 forecast is 50 + 25 + 75 / 4 + 0 + 10.
    rows = (
        tables.history(b=[7] * 4, B=[100] * 4, A=[100, 0, 100, 100])
        .run(forecasts.forecast_preview)
        .collect()
    )
    assert [(row.row_no, row.region_name) for row in rows] == list(
        enumerate("A" + "B" * 9, 1)
    )
    assert [row.yhat for row in rows[:3]] == pytest.approx(
        [103.75, 110, 55 + 25 + 102.5 / 4 + 100 + 20]
    )


def test_smoothing_updates_level_trend_and_seasonality_from_forecast_error(tables):
    # The last price is 20 above forecast, adding 10 to the level, 1 to the trend and 3 to its quarter's seasonal term.
    result_df = (
        tables.history(A=[90, 110] * 4 + [110], B=[1] * 7)
        .run(forecasts.smoothing_forecast)
        .filter("step < 6")
    )
    assert_same_rows(
        result_df.select("step", "yhat"),
        enumerate([121.0, 102.0, 123.0, 107.0, 125.0], 1),
    )


def test_trend_forecast_counts_missing_quarters_as_elapsed_time(tables):
    prices = [1, 6, 4, 8, None, 96, 64, 128, 256]
    result_df = (
        tables.history(A=prices).run(forecasts.region_trend_forecast).filter("step < 3")
    )
    assert_same_rows(
        result_df,
        [
            ("A", 1, quarter(9), 8, 16.0, 3 * 512.0),
            ("A", 2, quarter(10), 8, 16.0, 1024.0),
        ],
    )


def test_purely_seasonal_series_is_constant_after_adjustment(tables):
    adjusted_df = tables.history(A=[80, 120, 90, 110] * 2).run(
        series.seasonal_adjustment
    )
    trends = [None, None, 100.0, 100.0, 100.0, 100.0, None, None]
    indices = [0.8, 1.2, 0.9, 1.1] * 2
    assert_same_rows(
        adjusted_df,
        [
            ("A", quarter(t), 100 * indices[t], trends[t], indices[t], 100.0)
            for t in range(8)
        ],
    )


def test_only_interior_gaps_are_interpolated(tables):
    filled_df = tables.history(A=[None, 10, None, None, -20, None]).run(
        series.gap_filled_panel
    )
    expected = [(1, 10.0, False), (2, 0.0, True), (3, -10.0, True), (4, -20.0, False)]
    assert_same_rows(
        filled_df,
        [("A", quarter(t), price, is_filled) for t, price, is_filled in expected],
    )


def test_spikes_are_flagged_and_replaced_by_interpolation(tables):
    tables.history(A=[100, 1100, 120, 130, 0], B=[1, 900, 1], C=[100, 100, 49, 100])
    assert_same_rows(
        tables.run(series.price_spikes),
        [
            ("A", quarter(1), 1100.0, 4, 110.0, "high"),
            ("A", quarter(4), 0.0, 4, 125.0, "not_positive"),
            ("C", quarter(2), 49.0, 3, 100.0, "low"),
        ],
    )
    repaired_df = tables.run(series.repaired_panel).filter("region_name = 'A'")
    assert_same_rows(
        repaired_df, [("A", quarter(t), 100.0 + 10 * t, t == 1) for t in range(4)]
    )


def test_backtest_aggregates_errors_by_forecast_origin(tables):
    # Both regions are forecast at 110; the actual prices are 100 and 0.
    errors_df = tables.history(A=[100] * 5, B=[100] * 4 + [0]).run(
        accuracy.rolling_backtest
    )
    assert_same_rows(errors_df, [(quarter(3), 1, 2, 60.0, 6100**0.5, 0.1, 50.0)])


def test_interval_coverage_is_evaluated_only_after_cutoff(spark):
    # The ten actual-to-forecast ratios known at the cutoff give a prediction interval of 0.91 to 0.99.
    origin_actuals = [(0, 91.0 + n) for n in range(10)] + [
        (1, actual) for actual in (90.0, 92.0, 98.0, 99.5)
    ]
    rows = [
        ("A", quarter(origin), 1, quarter(origin + 1), 100.0, actual)
        for origin, actual in origin_actuals
    ]
    schema = "region_name string, origin_dt date, step int, period_dt date, yhat double, actual double"
    assert_same_rows(
        compute_interval_coverage(table(spark, rows, schema), quarter(1)),
        [(1, 10, 4, 0.25, 0.5, 0.25)],
    )


def test_lags_are_point_in_time_correct(tables):
    tables.revisions(
        ("A", 0, 10, 1),
        ("A", 0, 11, 2),
        ("A", 1, 20, 2),
        ("A", 1, None, 3),
        ("A", 2, 30, 4),
    )
    expected = [(0, 10.0, None, None), (2, 20.0, 10.0, None), (4, 30.0, None, 11.0)]
    assert_same_rows(
        tables.run(updates.as_known_lags).select(
            "revision_id", "price", "lag_1", "lag_2"
        ),
        expected,
    )


def test_revision_sizes_compare_initial_and_final_prices(tables):
    revised = {"up": 130, "down": 90, "same": 100, "also same": 100, "withdrawn": None}
    tables.revisions(
        *((name, 0, 100, 1) for name in revised),
        *((name, 0, revised[name], 2) for name in revised),
    )
    assert_same_rows(
        tables.run(updates.revision_sizes), [(quarter(0), 5, 2, 1, 0.05, 0.1)]
    )


def test_rollup_weights_leaf_forecasts_by_dwelling_count(tables):
    tables.history(top=[500] * 4, small=[90] * 4, large=[190] * 4, empty=[9] * 4)
    tables.register(
        top=(None, 1),
        mid=("top", 1),
        small=("mid", 1),
        large=("top", 3),
        empty=("mid", 0),
    )
    rollup_df = (
        tables.run(areas.forecast_rollup)
        .filter(col("period_dt") == quarter(4))
        .drop("period_dt", "area_level")
    )
    assert_same_rows(rollup_df, [("mid", 1, 100.0, None), ("top", 2, 175.0, 510.0)])


def test_renamed_area_is_forecast_from_full_history(tables):
    tables.history({"old": "X", "new": "X"}, old=[100, 100], new=[None, None, 100, 100])
    assert_same_rows(
        tables.run(areas.linked_series_forecast).filter("step = 1"),
        [("new", 1, quarter(4), 110.0)],
    )


def test_short_series_falls_back_to_nearest_ancestor_with_coverage(tables):
    tables.history(
        top=[1000 * (t + 1) for t in range(16)], mid=[7, 7], leaf=[5, 10, 0], alone=[3]
    )
    tables.register(top=(None, 1), mid=("top", 1), leaf=("mid", 1), alone=("alone", 1))
    expected = [
        ("leaf", quarter(3), "top", 20.0),
        ("mid", quarter(3), "top", 14.0),
        ("alone", quarter(2), None, 3.0),
    ]
    assert_same_rows(
        tables.run(areas.short_series_forecast)
        .filter("step = 2")
        .drop("step", "last_price"),
        expected,
    )


def test_property_values_are_indexed_to_area_prices_from_purchase_date(tables):
    # The area is forecast at 110. The first property was bought at an area price of 200, the second at 100.
    loans = [
        (1, quarter(0), 1000, 600),
        (1, quarter(0), 1000, 600),
        (2, quarter(2), 500, 500),
        (3, quarter(-1), 9, 9),
    ]
    rows = [
        (loan_id, "A", day, None, price, advance, None)
        for loan_id, day, price, advance in loans
    ]
    tables.history(A=[200] + [100] * 7).register(A=(None, 1)).write(
        "mortgage_completions", rows, COMPLETIONS_SCHEMA
    )
    projection_df = tables.run(areas.loan_book_projection).filter("step = 1")
    assert_same_rows(projection_df, [("A", 1, quarter(8), 2, 1100, 1100.0, 1, 50.0)])
