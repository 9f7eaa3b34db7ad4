import csv

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, lit

from quartercast import ForecastConfig, TreeSettings, run_forecast
from quartercast.cli import main
from quartercast.models.linear import BLEND
from quartercast.operators.forecast import forecast_series
from quartercast.panel import HISTORY
from quartercast.plans.resumable import ResumableRun
from quartercast.plans.segments import forecast_segments
from tests.support import assert_same_rows, make_history, quarter

HEADER = "Period,Region,Region code,All dwellings Price,Period_dt\n"
PRICES = [300_000.0 + 2_500 * t for t in range(12)]
SINGLE_TREE_CONFIG = ForecastConfig(trees=TreeSettings(n_trees=1))


def make_extract_csv(region: str, prices) -> str:
    records = (
        f"Q{t},{region},R1,{price},{quarter(t):%d/%m/%Y}\n"
        for t, price in enumerate(prices)
    )
    return HEADER + "".join(records)


def read_csv_rows(directory) -> list[dict]:
    return [
        row
        for part in sorted(directory.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def get_part_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_cli_processes_directory_and_reports_rejected_files(spark, tmp_path, capsys):
    (tmp_path / "inbox" / "office 2").mkdir(parents=True)
    (tmp_path / "inbox" / "north.csv").write_text(make_extract_csv("North", PRICES))
    (tmp_path / "inbox" / "office 2" / "south.csv").write_text(
        make_extract_csv("South", PRICES[:3])
    )
    (tmp_path / "inbox" / "misdated.csv").write_text(
        HEADER + "2024 Q1,East,R2,5,31/02/2024\n"
    )
    (tmp_path / "inbox" / "narrow.csv").write_text("Period,Region,Period_dt\n")
    dir_args = [f"--output-dir={tmp_path}/outputs", f"--reports-dir={tmp_path}/reports"]
    model_args = ["--trees=1", "--one-hot", "--lags", "1", "3"]
    main(
        [
            str(tmp_path / "inbox"),
            *dir_args,
            *model_args,
            "--region=South",
            "--horizon=2",
            "--source-headers",
        ]
    )

    history, features, forecast = (
        read_csv_rows(tmp_path / "outputs" / name)
        for name in ("history", "features", "forecast")
    )
    assert ",".join(history[0]) == "Period_dt,Period,Region,Region code,Price,Segment"
    assert list(features[0]) == [
        *history[0],
        "lag_1",
        "lag_3",
        "roll_mean_4",
        "yoy_growth",
        "quarter",
    ]
    assert ",".join(forecast[0]) == "Period_dt,Region,Segment,yhat"
    assert [float(row["Price"]) for row in history] == PRICES + PRICES[:3]

    summary = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        summary.items()
        >= {
            "forecast_rows": "2",
            "stalest_period_dt": "2021-07-01",
            "refused_files": "2",
            "forecast": f"{tmp_path}/outputs/forecast",
            "requested_region": "South",
        }.items()
    )
    assert {
        row["region_name"] for row in read_csv_rows(tmp_path / "reports" / "timeline")
    } == {"South"}
    assert {
        row["reason"] for row in read_csv_rows(tmp_path / "reports" / "refused_files")
    } == {
        "bad date in periods: 2024 Q1",
        "missing columns: All dwellings Price, Region code",
    }


def test_cli_requires_input_path():
    with pytest.raises(SystemExit):
        main([])


@pytest.mark.parametrize(
    ("texts", "strict", "message"),
    [
        (
            ["Period,Region,Region code\n"],
            False,
            "missing columns: All dwellings Price, Period_dt",
        ),
        (
            [make_extract_csv("North", PRICES), HEADER + "2024 Q1,East,R2,5,\n"],
            True,
            "bad date in periods: 2024 Q1",
        ),
        ([make_extract_csv("North", PRICES), ""], True, "1.csv, reason=empty file"),
        ([HEADER], False, "0 training and 0 test rows"),
    ],
    ids=["nothing_accepted", "strict", "strict_on_an_empty_file", "no_records"],
)
def test_invalid_input_fails_without_writing_outputs(
    spark, tmp_path, texts, strict, message
):
    (tmp_path / "inbox").mkdir()
    for n, text in enumerate(texts):
        (tmp_path / "inbox" / f"{n}.csv").write_text(text)
    with pytest.raises(ValueError, match=message):
        run_forecast(
            spark,
            tmp_path / "inbox",
            tmp_path / "outputs",
            tmp_path / "reports",
            strict=strict,
        )
    assert not (tmp_path / "outputs").exists()


def test_trains_one_model_per_segment_and_skips_untrainable_segments(spark, tmp_path):
    prices = {
        "All dwellings": [100.0] * 9,
        "New dwellings": [500.0] * 10,
        "Resold dwellings": [7.0] * 8,
    }
    segments = make_history(spark, prices).withColumns(
        {"segment": col("region_name"), "region_name": lit("A")}
    )
    config = ForecastConfig(horizon=1, trees=SINGLE_TREE_CONFIG.trees)
    forecast = forecast_segments(
        segments, tmp_path / "outputs", tmp_path / "reports", config, HISTORY
    )
    assert_same_rows(
        forecast,
        [
            ("All dwellings", "A", 1, quarter(9), 9, 100.0, 1, 0.0, 100.0),
            ("New dwellings", "A", 1, quarter(10), 10, 500.0, 2, 0.0, 500.0),
        ],
    )
    assert (
        read_csv_rows(tmp_path / "outputs" / "new_dwellings" / "forecast")[0]["yhat"]
        == "500.0"
    )
    assert (
        read_csv_rows(tmp_path / "reports" / "new_dwellings" / "metrics")[0][
            "train_rows"
        ]
        == "2"
    )


def test_restart_reuses_completed_outputs_and_recomputes_partial_output(
    spark, tmp_path
):
    source = tmp_path / "prices.csv"
    output_dir = tmp_path / "outputs"
    source.write_text(make_extract_csv("North", PRICES))
    failing_model = SQLTransformer(
        statement="SELECT *, double(raise_error('stopped')) AS prediction FROM __THIS__"
    )
    with pytest.raises(Exception, match="stopped"):
        ResumableRun(spark, source, output_dir, failing_model, horizon=2).forecast()
    mtimes_after_failure = get_part_file_mtimes(output_dir)
    (output_dir / "forecast").mkdir()
    (output_dir / "forecast" / "part-0.csv").write_text(
        "region_name,step\nmade up for the test,1\n"
    )

    forecast = ResumableRun(spark, source, output_dir, BLEND, horizon=2).forecast()
    assert_same_rows(
        forecast.drop("segment"),
        forecast_series(make_history(spark, {"North": PRICES}), BLEND, horizon=2),
    )
    mtimes_after_restart = get_part_file_mtimes(output_dir)
    assert mtimes_after_restart.items() > mtimes_after_failure.items()

    assert_same_rows(
        ResumableRun(spark, source, output_dir, BLEND, horizon=2).forecast(), forecast
    )
    assert get_part_file_mtimes(output_dir) == mtimes_after_restart
    with pytest.raises(ValueError, match="another run"):
        ResumableRun(spark, source, output_dir, BLEND, horizon=3).forecast()
