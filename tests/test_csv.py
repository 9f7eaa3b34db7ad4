import datetime

import pytest

from quartercast.operators.features import sort_by_series
from quartercast.plans.inputs import read_extract
from quartercast.sources.csv import EXTRACT_HEADERS, read_csv, write_csv, write_extract
from tests.support import (
    assert_same_rows,
    make_history,
    quarter,
    settings,
    table,
    collect_tuples,
)


def read_csv_lines(output_dir) -> list[str]:
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that cover CSV writer edge cases.
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        'a "b", c',
        "\\",
        'end\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    texts += ["#1", "\0", "\ufeff", "\u0177", "null"]
    numbers = [None, 0.1 + 0.2, -1e-300, 1e22]
    rows = [
        (text, numbers[n % 4], datetime.date(1 + 120 * n, 2, 3), text)
        for n, text in enumerate(texts)
    ]
    written_df = write_csv(
        table(spark, rows, "first string, number double, day date, last string"),
        tmp_path / "a/b",
    )
    assert_same_rows(written_df, rows, tolerance=0)


def test_write_overwrites_previous_output_and_preserves_sort_order(spark, tmp_path):
    write_csv(make_history(spark, {"old": [1.0]}), tmp_path / "out")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_csv(
            sort_by_series(
                make_history(spark, {None: [4.0], "b": [1.0, 2.0], "a": [3.0]})
            ),
            tmp_path / "out",
        )
    assert read_csv_lines(tmp_path / "out") == [
        "obs_id,region_name,period_dt,price",
        "3,a,2021-01-01,3.0",
        "1,b,2021-01-01,1.0",
        "2,b,2021-04-01,2.0",
        "0,,2021-01-01,4.0",
    ]


@pytest.mark.parametrize("name", ["out", "out/prices.csv", "out/notes/a.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path / "out")
    assert (tmp_path / name).read_text() == "mine"


def test_extract_round_trip_preserves_rows(spark, tmp_path):
    schema = "period_label string, region_name string, region_code string, all_price double, period_dt date"
    extract_df = table(spark, [("2021 Q2", "A, B", "A1", None, quarter(1))], schema)
    write_extract(extract_df, tmp_path / "extract")
    assert read_csv_lines(tmp_path / "extract") == [
        "Period,Region,Region code,All dwellings Price,Period_dt",
        '2021 Q2,"A, B",A1,[x],01/04/2021',
    ]
    loaded_df, rejections_df = read_extract(spark, tmp_path / "extract")
    assert rejections_df.isEmpty()
    assert_same_rows(loaded_df.select(*extract_df.columns), extract_df)


def test_header_mapping_supports_renamed_and_extra_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Period,Area,Region code,All dwellings Price,Period_dt,Notes\n,A,,1,1/1/2021, b "
    )
    loaded_df, _ = read_extract(
        spark,
        tmp_path / "in.csv",
        EXTRACT_HEADERS | {"region_name": "Area", "note": "Notes"},
    )
    assert collect_tuples(loaded_df.select("region_name", "note")) == [("A", "b")]


def test_read_csv_returns_all_columns_as_raw_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_text('Region,Extra\r\n NA ,"1\n2"\r\n')
    raw_df = read_csv(spark, tmp_path / "in.csv")
    assert raw_df.columns == ["Region", "Extra"]
    assert collect_tuples(raw_df) == [(" NA ", "1\n2")]


def test_large_output_is_split_into_bounded_part_files_ordered_by_name(spark, tmp_path):
    written_df = write_csv(spark.range(600_000, numPartitions=1), str(tmp_path / "out"))
    parts = [
        part.read_text().split() for part in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert [(lines[0], len(lines) - 1) for lines in parts] == [
        ("id", 250_000),
        ("id", 250_000),
        ("id", 100_000),
    ]
    assert [int(line) for lines in parts for line in lines[1:]] == list(range(600_000))
    assert written_df.rdd.getNumPartitions() == 3
