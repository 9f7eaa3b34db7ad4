"""Column roles and validation for panel data (multiple time series in one table)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec

from quartercast.functions.cells import all_not_null, is_finite


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise `ValueError` listing the missing columns. The check is case-sensitive."""
    missing = sorted(name for name in set(columns) if name not in df.columns)
    if missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}")
    return df


@dataclass(frozen=True)
class Panel:
    """Column roles in a long-format time series table.

    ``load_order`` must break ties between rows with the same series key and date. Leave it empty only for
    tables with one row per series and quarter: the number of quarters then bounds each series' length, so
    operators skip skew detection.
    """

    keys: tuple[str, ...] = ("region_name",)
    date: str = "period_dt"
    value: str = "price"
    load_order: tuple[str, ...] = ("obs_id",)

    @property
    def order(self) -> tuple[str, ...]:
        return (self.date, *self.load_order)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.order, self.value)

    @property
    def has_key(self) -> Column:
        return all_not_null(*self.keys)

    @property
    def quarterly(self) -> Panel:
        """The same column roles for data aggregated to one row per series and quarter."""
        return replace(self, load_order=())

    @property
    def window(self) -> WindowSpec:
        """An ordered window per series. Each series runs in one task, so use it only for quarterly panels."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def observed(self, df: DataFrame) -> DataFrame:
        """Return the rows with non-null series keys, a non-null date and a finite value."""
        return require_columns(df, self.columns).filter(
            all_not_null(*self.keys, self.date) & is_finite(self.value)
        )


HISTORY = Panel()
EXTRACT = Panel(load_order=("row_id",))
QUARTERLY = HISTORY.quarterly
