import datetime
import random

import pytest

from quartercast.functions.cells import clean_text, parse_date, parse_number
from quartercast.operators.cleaning import (
    filter_latest_quarters,
    load_extract,
    price_history,
)
from tests import by_hand
from tests.support import assert_same_rows, quarter, table, collect_tuples

RAW_SCHEMA = (
    "row_id bigint, source_file string, period_label string, region_name string, region_code string, "
    "all_price string, period_dt string"
)


def apply_to_cells(spark, column_fn, cells) -> dict:
    df = table(spark, [(cell,) for cell in cells], "cell string")
    return dict(collect_tuples(df.select("cell", column_fn("cell"))))


def test_null_markers_must_match_entire_trimmed_cell(spark):
    expected = {
        "\t[x] ": None,
        "x": None,
        "X": None,
        "\xa0\u2003": None,
        "#N/A": None,
        "[X]": "[X]",
        "Essex": "Essex",
        "na": "na",
        "\n two  words\u3000": "two  words",
        "~\u200b": "~\u200b",
    }
    assert apply_to_cells(spark, clean_text, expected) == expected


def test_parse_number_accepts_only_finite_decimal_values(spark):
    valid = {
        "327235": 327235.0,
        " 1e3\t": 1000.0,
        "-.5": -0.5,
        "+5.": 5.0,
        "9" * 20: 1e20,
    }
    invalid = dict.fromkeys(
        [
            "1,000",
            "12d",
            "12f",
            "nan",
            "inf",
            "Infinity",
            "1e999",
            "0x1p3",
            "\u0663",
            ".",
            None,
        ]
    )
    assert apply_to_cells(spark, parse_number, [*valid, *invalid]) == valid | invalid


def test_parse_date_accepts_only_day_first_and_iso_formats(spark):
    valid = dict.fromkeys(
        ["01/04/2024", "1/4/2024", " 1-04-2024\n", "01.4.2024", "2024-04-01"],
        quarter(13),
    )
    invalid = dict.fromkeys(
        [
            "31/02/2024",
            "04/13/2024",
            "01/10/25",
            "1/4-2024",
            "2024-4-1",
            "1/1/0000",
            "",
            None,
        ]
    )
    assert apply_to_cells(spark, parse_date, [*valid, *invalid]) == valid | invalid


@pytest.mark.parametrize(
    ("function", "plain", "pieces"),
    [
        (clean_text, by_hand.clean, [" \xa0\n!~", "xX[a\u00e9", "x ", "]\u2003~ "]),
        (
            parse_number,
            by_hand.number,
            [" +-", "019", ".,5", "07", "eEd", "+-9", "99", "9 "],
        ),
        (
            parse_date,
            by_hand.date,
            ["0123", "019", "/.-", "01", "0123", "//.-", ["2024", "2023", "24"], " 1"],
        ),
    ],
)
def test_random_cells_match_python_reference(spark, function, plain, pieces):
    rng = random.Random(0)
    cells = {
        "".join(rng.choice([*choices, ""]) for choices in pieces) for _ in range(5000)
    }
    assert apply_to_cells(spark, function, cells) == {
        cell: plain(cell) for cell in cells
    }


def test_missing_price_loads_as_null_and_is_excluded_from_history(spark):
    raw_rows = [
        (1, "a", "2024 Q1", " North ", "N1", "[x]", "01/01/2024"),
        (2, "a", "2024 Q2", "North", "N1", "327235", "01/04/2024"),
    ]
    loaded_df, rejections_df = load_extract(table(spark, raw_rows, RAW_SCHEMA))
    assert rejections_df.isEmpty()
    assert_same_rows(
        loaded_df.select("region_name", "all_price", "period_dt"),
        [("North", None, quarter(12)), ("North", 327235.0, quarter(13))],
    )
    assert collect_tuples(price_history(loaded_df)) == [
        (2, quarter(13), "2024 Q2", "North", "N1", 327235.0, "All dwellings")
    ]


def test_invalid_date_rejects_file_and_reports_up_to_five_period_labels(spark):
    raw_rows = [
        (n, "bad", f"label {n}", "A", "A1", "1", "31/02/2024" if n else "1/1/2024")
        for n in range(8)
    ]
    loaded_df, rejections_df = load_extract(
        table(
            spark,
            [*raw_rows, (9, "good", None, None, None, "junk", "1/1/2024")],
            RAW_SCHEMA,
        )
    )
    assert collect_tuples(loaded_df.select("row_id")) == [(9,)]
    assert collect_tuples(rejections_df) == [
        ("bad", "bad date in periods: label 1, label 2, label 3, label 4, label 5")
    ]


def test_supports_numeric_null_markers(spark):
    raw_df = table(spark, [(1, "a", "?", "X", "N1", " -999", "1/1/2024")], RAW_SCHEMA)
    loaded_df = load_extract(raw_df, markers=["-999", "?"]).rows
    assert collect_tuples(
        loaded_df.select("period_label", "region_name", "all_price")
    ) == [(None, "X", None)]


def test_missing_columns_are_reported_in_sorted_order(spark):
    raw_df = table(spark, [], RAW_SCHEMA)
    with pytest.raises(ValueError, match="period_dt"):
        load_extract(raw_df.drop("period_dt"))
    with pytest.raises(ValueError, match="all_price, period_label, region_code$"):
        price_history(
            load_extract(raw_df.drop("region_code", "period_label", "all_price")).rows
        )


def test_filter_latest_quarters_keeps_full_quarters_and_is_idempotent(spark):
    days = [
        quarter(0) - datetime.timedelta(1),
        quarter(0),
        quarter(19) + datetime.timedelta(80),
    ]
    filtered_df = filter_latest_quarters(
        table(spark, [(day,) for day in days], "period_dt date"), 20
    )
    assert_same_rows(filtered_df, [(days[1],), (days[2],)])
    assert_same_rows(filter_latest_quarters(filtered_df, 20), filtered_df)
