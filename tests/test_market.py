import datetime

from quartercast.operators.market import compute_affordability_ratios
from tests.support import assert_same_rows, plan_of, quarter, table

LOADED_SCHEMA = "row_id bigint, region_name string, period_dt date, all_price double, all_advance double, all_income double"


def test_affordability_uses_partial_aggregation_before_single_shuffle(spark):
    rows = [(n, "A", quarter(n % 4), 10.0 * n, 5.0 * n, 2.0 * n) for n in range(8)]
    ratios = compute_affordability_ratios(table(spark, rows, LOADED_SCHEMA))
    _, *pre_shuffle_plans = plan_of(ratios).split("Exchange ")
    assert ["partial_max_by" in plan for plan in pre_shuffle_plans] == [True]
    assert_same_rows(ratios, [("A", 2021, 4, 55.0, 5.0, 0.5, 2.5)])


def test_affordability_handles_incomplete_records_duplicates_and_null_keys(spark):
    rows = [
        (1, "A", quarter(0), 900.0, 900.0, 900.0),
        *[(2, "A", datetime.date(2021, 2, 15), 100.0, 50.0, 20.0)] * 2,
        (3, "A", quarter(0), 700.0, None, 20.0),
        (4, "A", quarter(1), 700.0, 50.0, 0.0),
        (5, "A", quarter(3), 300.0, 250.0, 30.0),
        (None, "A", quarter(2), 700.0, 700.0, 700.0),
        (None, "A", quarter(4), 700.0, 700.0, 700.0),
        (6, "A", None, 700.0, 700.0, 700.0),
        (7, "A", None, 8.0, 4.0, 2.0),
        (8, "a", quarter(0), 6.0, 3.0, 1.0),
        (9, None, quarter(0), 6.0, 3.0, 1.0),
    ]
    expected = [
        ("A", 2021, 3, 200.0, 8.0, 0.75, 6.0),
        ("A", 2022, 1, None, None, None, None),
        ("A", None, 1, 8.0, 4.0, 0.5, 2.0),
        ("a", 2021, 1, 6.0, 6.0, 0.5, 3.0),
    ]
    assert_same_rows(
        compute_affordability_ratios(table(spark, rows, LOADED_SCHEMA)), expected
    )
    assert compute_affordability_ratios(table(spark, [], LOADED_SCHEMA)).isEmpty()
