"""Date columns: converting date-like text columns, calendar spines and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundlake.functions.columns import coerce_month


def date_like_columns(df: DataFrame) -> list[str]:
    """Text columns whose lower-cased name contains ``date`` or ``month``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType)
            and ("date" in f.name.lower() or "month" in f.name.lower())]


def convertible_date_columns(df: DataFrame, candidates: list[str] | None = None) -> list[str]:
    """Candidates whose every non-NULL value is a yyyy-MM-dd or yyyy-MM date.

    One global aggregate counts the failures of all candidates together and
    returns a single row to the driver.
    """
    candidates = date_like_columns(df) if candidates is None else candidates
    if not candidates:
        return []
    row = df.agg(*[F.count_if(F.col(c).isNotNull() & coerce_month(c).isNull()).alias(f"bad{i}")
                   for i, c in enumerate(candidates)]).first()
    return [c for i, c in enumerate(candidates) if row[f"bad{i}"] == 0]


def parse_date_columns(df: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Rewrite each date-like column as yyyy-MM-dd text when all its values parse.

    A column with even one unparseable value stays exactly as given.  Returns
    the new frame and the names of the columns that were converted.
    """
    converted = convertible_date_columns(df, columns)
    return convert_date_columns(df, converted), converted


def convert_date_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rewrite ``columns`` as yyyy-MM-dd text (yyyy-MM becomes the first of the month)."""
    if not columns:
        return df
    return df.withColumns({c: F.date_format(coerce_month(c), "yyyy-MM-dd") for c in columns})


def date_spine(df: DataFrame, col: str, name: str = "date") -> DataFrame:
    """One row per day from the smallest to the largest non-NULL ``col``, inclusive.

    Empty when ``col`` has no values.
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(name))


def calendar_attributes(df: DataFrame, col: str = "date") -> DataFrame:
    """Add date_id (yyyymmdd), year, month, month_name, quarter and is_weekday."""
    d = F.col(col)
    return df.select(
        d.alias(col),
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        (F.weekday(d) < 5).alias("is_weekday"),
    )


def weekdays_before(d) -> F.Column:
    """Number of Monday-to-Friday days before date ``d``, counted from 1970-01-05 (a Monday)."""
    days = F.datediff(d, F.lit("1970-01-05").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))
