"""Row filters used by the cleaning rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is above 0; missing values are dropped too."""
    return df.where(F.col(col) > 0)


def keep_allowed(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` is exactly one of ``values`` (case-sensitive); NULL is dropped."""
    return df.where(F.col(col).isin(*list(values)))
