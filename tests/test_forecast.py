import datetime
import random
import statistics

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor

from quartercast.models.linear import BLEND, LinearRule
from quartercast.operators.features import FEATURES
from quartercast.operators.forecast import forecast_series
from quartercast.operators.holdout import split_history
from tests.support import (
    HISTORY_SCHEMA,
    assert_same_rows,
    make_history,
    quarter,
    table,
    collect_tuples,
)


def reference_recursive_forecast(series: dict, predict, horizon: int) -> list[tuple]:
    rows = []
    for name, observed in series.items():
        values = list(observed)
        while (
            len(values) < len(observed) + horizon
            and len(values) >= 4
            and values[-4] != 0
        ):
            lag_4, _, lag_2, lag_1 = window = values[-4:]
            period = quarter(len(values))
            quarter_of_year = len(values) % 4 + 1
            values.append(
                predict(
                    lag_1,
                    lag_2,
                    lag_4,
                    statistics.fmean(window),
                    lag_1 / lag_4 - 1,
                    quarter_of_year,
                )
            )
            rows.append((name, len(values) - len(observed), period, values[-1]))
    return rows


@pytest.fixture(scope="module")
def series():
    rng = random.Random(2)
    random_series = {
        f"region {n}": [rng.uniform(50, 150) for _ in range(n)] for n in range(1, 16)
    }
    return random_series | {
        "ends early": [10.0, 0.0, 30.0, 40.0],
        "never starts": [0.0, 1.0, 2.0, 3.0],
    }


@pytest.mark.parametrize("horizon", [1, 30])
def test_forecast_matches_reference_across_horizons(spark, series, horizon):
    rule = LinearRule(dict(zip(FEATURES, [0.4, 0.3, 0.2, 0.1, 5, -1])), intercept=2)

    def predict(*inputs):
        return 2 + sum(
            weight * value for weight, value in zip(rule.weights.values(), inputs)
        )

    forecast = forecast_series(make_history(spark, series), rule, horizon=horizon)
    assert_same_rows(forecast, reference_recursive_forecast(series, predict, horizon))


def test_forecast_supports_mllib_pipeline_models(spark, series):
    history = make_history(spark, series)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        DecisionTreeRegressor(labelCol="price"),
    ]
    model = Pipeline(stages=stages).fit(split_history(history))
    expected = reference_recursive_forecast(
        series, lambda *inputs: model.stages[-1].predict(Vectors.dense(inputs)), 4
    )
    assert_same_rows(forecast_series(history, model, horizon=4), expected)


def test_forecast_stops_before_dividing_by_predicted_zero(spark):
    model = SQLTransformer(
        statement="SELECT *, lag_1 - lag_4 / lag_4 AS prediction FROM __THIS__"
    )
    forecast = forecast_series(
        make_history(spark, {"A": [4.0, 3.0, 2.0, 1.0]}), model, horizon=7
    )
    assert sorted(collect_tuples(forecast.select("step", "yhat"))) == [
        (1, 0.0),
        (2, -1.0),
        (3, -2.0),
        (4, -3.0),
    ]


def test_forecast_starts_next_quarter_regardless_of_day_in_quarter(spark):
    last_dates = [
        datetime.date(2025, 10, 1),
        datetime.date(2025, 11, 15),
        datetime.date(2025, 12, 31),
    ]
    history = table(
        spark,
        [(n, str(date), date, 1.0) for date in last_dates for n in range(4)],
        HISTORY_SCHEMA,
    )
    assert (
        collect_tuples(forecast_series(history, BLEND, horizon=1).select("period_dt"))
        == [(quarter(20),)] * 3
    )


def test_empty_forecast_preserves_columns(spark):
    forecast = forecast_series(
        make_history(spark, {"A": [1.0, 2.0, 3.0], None: [1.0] * 5}), BLEND, horizon=2
    )
    assert forecast.columns == ["region_name", "step", "period_dt", "yhat"]
    assert forecast.isEmpty()


def test_horizon_must_be_positive(spark):
    with pytest.raises(ValueError, match="horizon"):
        forecast_series(make_history(spark, {}), BLEND, horizon=0)
