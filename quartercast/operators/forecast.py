"""Recursive forecasting: predict a quarter, treat the prediction as observed, and repeat.

Steps depend on each other but series do not. Each series is therefore reduced to one row, its forecast *origin*,
and each step is a projection of that row. The whole horizon runs in one stage without shuffles. Only tree models
need Python, in a single call covering all steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    quarter,
    struct,
    when,
)

from quartercast.config import HORIZON_QUARTERS, QUARTERS_PER_YEAR, FeatureSpec
from quartercast.functions.cells import all_not_null, as_column, is_finite
from quartercast.functions.quarters import quarters_after
from quartercast.models.base import OUTPUTS, Predictor, prepare_rows, get_feature_spec
from quartercast.operators.features import growth, row_mean
from quartercast.operators.ordered import get_top_n_per_group
from quartercast.panel import HISTORY, QUARTERLY, Panel
from quartercast.workspace import materialize

_PLACEHOLDER_VALUE = 1.0


def get_latest_origins(
    history: DataFrame, panel: Panel = HISTORY, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return one row per series with its latest date as ``origin_dt`` and recent values as lags (null if missing)."""
    desc_order = [desc(name) for name in panel.order]
    latest_df = get_top_n_per_group(
        panel.observed(history), panel.keys, desc_order, len(spec.recent), "_age"
    )
    value = col(panel.value).cast("double")
    lags = (
        F.max(when(col("_age") == lag, value)).alias(name)
        for lag, name in enumerate(spec.recent, 1)
    )
    return latest_df.groupBy(*panel.keys).agg(
        F.max(panel.date).alias("origin_dt"), *lags
    )


def get_all_origins(
    quarterly_df: DataFrame, panel: Panel = QUARTERLY, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Convert each row of a quarterly panel to a forecast origin, using values up to and including that row."""
    lags = {
        name: F.lag(panel.value, offset).over(panel.window)
        for offset, name in enumerate(spec.recent)
    }
    return (
        quarterly_df.withColumns(lags)
        .withColumnRenamed(panel.date, "origin_dt")
        .drop(panel.value)
    )


def add_last_price(origins: DataFrame) -> DataFrame:
    """Keep the last observed value as ``last_price``, since ``lag_1`` is overwritten at each step."""
    return origins.withColumn("last_price", col("lag_1"))


def has_next_step_inputs(spec: FeatureSpec = FeatureSpec()) -> Column:
    """Check that the next step's inputs can be computed: all lags are non-null and ``lag_4`` is non-zero."""
    return all_not_null(*spec.recent) & (col("lag_4") != 0)


def build_step_inputs(
    lags: Sequence[Column | str], target_quarter: Column, spec: FeatureSpec
) -> dict[str, Column]:
    """Build model inputs from ``lags``, latest first. The target is unknown, so growth ends at the latest lag."""
    lagged_growth = growth(lags[0], lags[QUARTERS_PER_YEAR - 1])
    return {
        **dict(zip(spec.recent, map(as_column, lags))),
        spec.mean_name: row_mean(lags[: spec.mean_over][::-1]),
        "yoy_growth": lagged_growth,
        "lagged_growth": lagged_growth,
        "quarter": target_quarter,
    }


def add_first_step_inputs(
    origins: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add ``next_period_dt`` and the model inputs for that quarter."""
    next_period_df = origins.withColumn(
        "next_period_dt", quarters_after("origin_dt", 1)
    )
    return next_period_df.withColumns(
        build_step_inputs(spec.recent, quarter("next_period_dt"), spec)
    )


def build_start_states(history: DataFrame, panel: Panel = HISTORY) -> DataFrame:
    """Return each series' observation count, forecast origin, first-step inputs and ``ready`` flag."""
    counts_df = (
        panel.observed(history).groupBy(*panel.keys).agg(count("*").alias("n_prices"))
    )
    states_df = add_first_step_inputs(get_latest_origins(history, panel)).withColumn(
        "ready", has_next_step_inputs()
    )
    return counts_df.join(states_df, list(panel.keys))


def add_future_quarters(
    origins: DataFrame, horizon: int = HORIZON_QUARTERS
) -> DataFrame:
    """Explode each origin into ``step`` 1 to ``horizon``, with that quarter's first day as ``period_dt``."""
    steps_df = origins.withColumn("step", explode(lit(list(_steps(horizon)))))
    return steps_df.withColumn("period_dt", quarters_after("origin_dt", col("step")))


def forecast_from_origins(
    origins: DataFrame,
    model: Predictor,
    horizon: int = HORIZON_QUARTERS,
    extra_columns: Sequence[str] = (),
    first_step_factor: Column | None = None,
) -> DataFrame:
    """Forecast from each origin, keeping its non-lag columns and adding ``step``, ``period_dt`` and ``yhat``.

    A series stops permanently at the first step whose inputs cannot be computed. ``extra_columns`` lists inputs
    or additional model outputs to return for each step. ``first_step_factor`` scales the first prediction before
    it is returned and fed back.
    """
    spec = get_feature_spec(model)
    steps = _steps(horizon)
    passthrough_columns = origins.drop(*spec.recent).columns
    valid_df = origins.filter(has_next_step_inputs(spec))
    prepared_df = prepare_rows(
        model,
        materialize(valid_df) if getattr(model, "rereads_rows", False) else valid_df,
    )
    static_columns = prepared_df.drop(*spec.recent).columns
    state_df = _build_initial_state(prepared_df, static_columns, spec)
    if is_unrolled := first_step_factor is None and getattr(model, "can_unroll", False):
        state_df = model.unroll(state_df, spec, horizon)
        static_columns = [*static_columns, OUTPUTS]

    yhat = col("prediction").cast("double")
    step_result = struct("_alive", *extra_columns, yhat.alias("yhat"))
    next_state = _build_next_state(yhat, spec)
    step_columns: list[str] = []
    for step in steps:
        scored_df = (
            model.with_output(state_df, get(OUTPUTS, step - 1))
            if is_unrolled
            else model.transform(state_df)
        )
        if step == 1 and first_step_factor is not None:
            scored_df = scored_df.withColumn("prediction", yhat * first_step_factor)
        state_df = scored_df.select(
            *static_columns,
            *step_columns,
            step_result.alias(f"_step_{step}"),
            *next_state,
        )
        step_columns.append(f"_step_{step}")

    step_number = col("pos") + 1
    return (
        state_df.select(*passthrough_columns, posexplode(array(*step_columns)))
        .filter("col._alive")
        .select(
            *passthrough_columns,
            step_number.alias("step"),
            quarters_after("origin_dt", step_number).alias("period_dt"),
            *(f"col.{name}" for name in (*extra_columns, "yhat")),
        )
    )


def forecast_series(
    history: DataFrame,
    model: Predictor,
    panel: Panel = HISTORY,
    horizon: int = HORIZON_QUARTERS,
) -> DataFrame:
    """Forecast each series from its own latest date, returning its keys, ``step``, ``period_dt`` and ``yhat``."""
    return forecast_from_origins(
        get_latest_origins(history, panel, get_feature_spec(model)), model, horizon
    ).drop("origin_dt")


def forecast_scenarios(
    history: DataFrame,
    model: Predictor,
    shock_percents: Sequence[int],
    panel: Panel = HISTORY,
    horizon: int = HORIZON_QUARTERS,
) -> DataFrame:
    """Forecast one scenario per percentage shock, applied to the first prediction and propagated to later steps."""
    origins = get_latest_origins(history, panel, get_feature_spec(model))
    origins = origins.select(
        explode(lit(list(shock_percents))).alias("shock_percent"), "*"
    )
    factor = 1 + col("shock_percent") / 100
    return forecast_from_origins(
        origins, model, horizon, first_step_factor=factor
    ).drop("origin_dt")


def _build_initial_state(
    df: DataFrame, static_columns: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    """Build the first state. Marking inputs non-nullable avoids null checks and keeps the stage JIT-compilable."""
    lags = [coalesce(name, lit(_PLACEHOLDER_VALUE)) for name in spec.recent]
    inputs = build_step_inputs(
        lags, coalesce(quarter("origin_dt") % 4 + 1, lit(1)), spec
    )
    return df.select(
        *static_columns,
        *(expr.alias(name) for name, expr in inputs.items()),
        lit(True).alias("_alive"),
    )


def _build_next_state(yhat: Column, spec: FeatureSpec) -> list[Column]:
    """Build the next step's inputs and the ``_alive`` flag, which is false once the series has stopped.

    A stopped series keeps its row, which holds its earlier steps. Its invalid inputs are replaced with
    placeholder values, because a model may fail on them or drop the row.
    """
    is_valid_yhat = is_finite(yhat).eqNullSafe(True)
    is_valid_divisor = col("lag_3") != 0
    next_lag_1 = coalesce(when(is_valid_yhat, yhat), lit(_PLACEHOLDER_VALUE))
    next_lag_4 = when(is_valid_divisor, col("lag_3")).otherwise(_PLACEHOLDER_VALUE)
    lags = [
        next_lag_1,
        "lag_1",
        "lag_2",
        next_lag_4,
        *spec.recent[QUARTERS_PER_YEAR - 1 : -1],
    ]
    state = build_step_inputs(lags, col("quarter") % 4 + 1, spec)
    state["_alive"] = col("_alive") & is_valid_yhat & is_valid_divisor
    return [expr.alias(name) for name, expr in state.items()]


def _steps(horizon: int) -> range:
    if horizon < 1:
        raise ValueError("The horizon must be at least one quarter.")
    return range(1, horizon + 1)
