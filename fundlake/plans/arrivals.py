"""Loading a delivered folder of CSV feeds into typed raw tables, and reporting what arrived."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fundlake.plans.quality import union_all
from fundlake.schemas import RAW_FEEDS
from fundlake.sources.tables import read_table


def load_csv_folder(spark: SparkSession, source_dir: str, target_dir: str, feeds: Iterable[str] = RAW_FEEDS) -> dict[str, DataFrame]:
    """Store every CSV feed of a folder as a Parquet table with its declared column types, in place of an earlier one.

    Feeds are found by name, with or without a delivery number, and columns by their header.  Returns the
    stored tables by name.
    """
    tables = {}
    for feed in feeds:
        path = f"{target_dir}/{feed}.parquet"
        read_table(spark, source_dir, feed, fmt="csv").write.mode("overwrite").parquet(path)
        tables[feed] = spark.read.parquet(path)
    return tables


def column_arrivals(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: the table's ``row_count``, the column's ``missing_count`` and its exact ``distinct_count``.

    The table is read once.  Every row gives one pair of column and value per column; equal pairs are counted
    before they are exchanged.  Negative zero counts as zero.
    """
    def text(field):
        value = F.col(f"`{field.name}`")
        return (value + 0.0 if isinstance(field.dataType, DoubleType) else value).cast("string")

    cells = F.array(*[F.struct(F.lit(k).alias("number"), text(field).alias("value")) for k, field in enumerate(df.schema)])
    names = F.array(*map(F.lit, df.columns))
    counted = df.select(F.inline(cells)).groupBy("number", "value").agg(F.count("*").alias("n")).groupBy("number").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing_count"),
        F.count("value").alias("distinct_count"))
    # A table without rows has columns too.
    every = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("number"))
    return every.join(counted, "number", "left").select(
        F.lit(table_name).alias("table_name"), F.get(names, "number").alias("column_name"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("row_count", "missing_count", "distinct_count")])


def report_arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_arrivals`` of several tables, as one result."""
    return union_all([column_arrivals(df, name) for name, df in tables.items()])
