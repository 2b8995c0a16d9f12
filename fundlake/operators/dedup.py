"""Removal of repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_duplicate_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one row of every group of rows equal in all (or ``subset``) columns.

    NULL equals NULL.  Spark plans this as a partial aggregate before the
    shuffle, so a value repeated millions of times is collapsed map-side and
    never lands whole on one task.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def bring_equal_rows_together(df: DataFrame) -> DataFrame:
    """The same rows, with rows equal in all columns in one partition.

    For a large table whose rows hardly repeat.  Grouping it by all columns would otherwise build a
    table of nearly all rows in every reading task before the shuffle, for next to no gain.  After
    this step it needs no further shuffle, and adaptive execution bounds what a task holds.
    """
    return df.repartition(*[F.col(f"`{name}`") for name in df.columns])
