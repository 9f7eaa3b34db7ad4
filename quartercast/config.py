"""Training and forecasting configuration, and the Spark session settings that control partitioning."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import SparkSession

# Defaults: a three-year horizon and a one-year holdout, across all dwelling types.
HORIZON_QUARTERS = 12
HOLDOUT_ROWS = 4
ALL_DWELLINGS = "All dwellings"

# Lags in quarters: one quarter, half a year and one year.
LAGS = (1, 2, 4)
QUARTERS_PER_YEAR = 4


@dataclass(frozen=True)
class SessionSetting:
    """An integer setting that can be overridden in the Spark session config."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = SessionSetting("spark.sql.shuffle.partitions", 200)
MAX_BUCKETS = SessionSetting("spark.sql.sources.bucketing.maxBuckets", 100_000)
MIN_BLOCK_ROWS = SessionSetting("spark.quartercast.minBlockRows", 25_000)
MAX_SORTED_ROWS = SessionSetting("spark.quartercast.maxSortedRows", 1_000_000)
MAX_BROADCAST_BYTES = SessionSetting("spark.quartercast.maxBroadcastBytes", 64 << 20)
MAX_WHOLE_FILE_BYTES = SessionSetting("spark.quartercast.maxWholeFileBytes", 16 << 20)
MAX_RESIDENT_BYTES = SessionSetting("spark.quartercast.maxResidentBytes", 512 << 20)
BUCKET_ROWS = SessionSetting("spark.quartercast.bucketRows", 2_000_000)


@dataclass(frozen=True)
class FeatureSpec:
    """A model's lag offsets (``lags``) and rolling mean window size (``mean_over``), both in rows."""

    lags: tuple[int, ...] = LAGS
    mean_over: int = QUARTERS_PER_YEAR

    def __post_init__(self) -> None:
        if min([*self.lags, self.mean_over]) < 1:
            raise ValueError(
                "Lags and the trailing mean must reach back at least one row."
            )

    @classmethod
    def covering(cls, feature_names: Iterable[str]) -> FeatureSpec:
        """Build a spec that provides the named features."""
        joined_names = " ".join(feature_names)
        lags, window_sizes = (
            sorted(map(int, re.findall(rf"\b{prefix}_(\d+)\b", joined_names)))
            for prefix in ("lag", "roll_mean")
        )
        return cls(tuple(lags), max(window_sizes, default=QUARTERS_PER_YEAR))

    @property
    def mean_name(self) -> str:
        return f"roll_mean_{self.mean_over}"

    @property
    def recent(self) -> tuple[str, ...]:
        """The lag columns, newest first, that a forecast keeps as state to compute all features."""
        return tuple(
            f"lag_{lag}"
            for lag in range(1, max(*self.lags, self.mean_over, QUARTERS_PER_YEAR) + 1)
        )

    def names(self, leak_free: bool = False) -> tuple[str, ...]:
        """Return the numeric feature names. With ``leak_free``, the growth feature does not use the target."""
        growth_feature = "lagged_growth" if leak_free else "yoy_growth"
        return (
            *(f"lag_{lag}" for lag in self.lags),
            self.mean_name,
            growth_feature,
            "quarter",
        )


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree hyperparameters. Each level of each tree costs one pass over the training rows.

    ``series_input`` sets how a row's series is encoded: as the ``mean`` of its earlier values, which scales to any
    number of series; as one-hot ``indicators``, one feature per series; or not at all (``None``).
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    depth: int = 5
    min_leaf_rows: int = 20
    bins: int = 255
    seed: int = 42
    series_input: Literal["mean", "indicators"] | None = "mean"


@dataclass(frozen=True)
class ForecastConfig:
    """Configuration for a forecast run.

    ``yoy_growth`` is computed from the target price, and this leakage makes the holdout errors optimistic.
    With ``leak_free`` the model trains on ``lagged_growth`` instead, the feature it receives at forecast time.
    """

    horizon: int = HORIZON_QUARTERS
    holdout_rows: int = HOLDOUT_ROWS
    leak_free: bool = False
    trees: TreeSettings = TreeSettings()
    features: FeatureSpec = FeatureSpec()

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.holdout_rows < 1:
            raise ValueError(
                "The horizon and the holdout must each be at least one quarter."
            )
        if not {1, QUARTERS_PER_YEAR if self.leak_free else 1} <= set(
            self.features.lags
        ):
            raise ValueError(
                "The baseline needs lag 1, and the leak-free growth also lag 4."
            )
