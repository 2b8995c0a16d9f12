"""Ordered per-series operations: forward fill, period returns, running extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Window over one series (``keys``) in a total ``order``."""
    return Window.partitionBy(*keys).orderBy(*order)


def forward_fill(value: Column | str, window: WindowSpec) -> Column:
    """The value, or the last non-NULL value before it in the series; leading gaps stay NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def period_return(value: Column | str, window: WindowSpec) -> Column:
    """value / previous row's value - 1; NULL on a series' first row or a zero base."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_divide(value, F.lag(value).over(window)) - F.lit(1.0)


def running_max(value: Column | str, window: WindowSpec) -> Column:
    """Highest value so far in the series, current row included."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def sort_series(df, keys: Sequence[str], order: Sequence[str]):
    """Rows sorted by series keys, then by ``order`` columns, ascending with missing values last.

    This is the order the series windows use; it matters only for exports and
    reports whose row order is part of the result.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in [*keys, *order]])
