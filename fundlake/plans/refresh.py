"""Keeping the stored NAV, transaction and calendar tables up to date with new deliveries.

Tables lie in month partitions of one folder.  ``nav_rows`` holds every NAV row as it was delivered, coerced
and without repeats, because fills and returns can't be derived from the cleaned fact alone.  A delivery is
first reduced to the rows that are really new.  For each scheme, fills and returns are then computed anew from
the earliest new date on, starting from the last values known before it, and only months in which a row changed
are written.

``nav_rows`` is written last.  So a refresh that was stopped finds the same new rows when it is run again, and a
delivery that is applied twice brings none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import coerce_date, coerce_number
from fundlake.operators.filters import keep_positive
from fundlake.operators.timeseries import forward_fill
from fundlake.plans import cleaning
from fundlake.session import new_run_dir

TABLES = {"fact_nav": "date", "fact_transactions": "transaction_date", "dim_date": "date"}
# A column of each table that is never null.
_ALWAYS = {"nav_rows": "amfi_code", "fact_nav": "amfi_code", "fact_transactions": "transaction_type", "dim_date": "date"}
NAV_ROW = ["amfi_code", "date", "nav"]
# Rows without a usable date are ordered after all others.
_LAST = "9999-12-31"


def _month(date: str) -> Column:
    return F.year(date) * 100 + F.month(date)


def _write(df: DataFrame, folder: str, table: str, date: str, mode: str = "overwrite", months_only: bool = False) -> None:
    """Store ``df`` by month; with ``months_only``, leave the months that it lacks as they are."""
    by_month = df if "period" in df.columns else df.withColumn("period", _month(date))
    if mode == "overwrite" and not months_only:
        # A row without values, so that an empty table has a schema too.
        by_month = by_month.unionByName(_blank(by_month, df.sparkSession.range(1), F.lit(None)))
    (by_month.hint("rebalance", "period").write.mode(mode).partitionBy("period")
     .option("partitionOverwriteMode", "dynamic" if months_only else "static").parquet(f"{folder}/{table}"))


def _blank(like: DataFrame, rows: DataFrame, period: Column) -> DataFrame:
    """For each of ``rows``, one with the columns of ``like`` that has nothing but a period."""
    return rows.select(*[(period if field.name == "period" else F.lit(None)).cast(field.dataType).alias(field.name) for field in like.schema])


def _stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored table with its ``period``."""
    return spark.read.parquet(f"{folder}/{table}").where(F.col(_ALWAYS[table]).isNotNull())


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table kept by ``load`` and ``refresh``: ``fact_nav``, ``fact_transactions`` or ``dim_date``."""
    return _stored(spark, folder, table).drop("period")


def _nav_rows(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("amfi_code").isNotNull())
            .select("amfi_code", coerce_date("date").alias("date"), coerce_number("nav").alias("nav")).distinct())


def load(spark: SparkSession, folder: str, nav: DataFrame, transactions: DataFrame) -> None:
    """Build all tables from raw rows, in place of those that the folder holds."""
    _write(_nav_rows(nav), folder, "nav_rows", "date")
    _write(cleaning.clean_nav_history(nav.select(*NAV_ROW)), folder, "fact_nav", "date")
    _write(cleaning.clean_investor_transactions(transactions), folder, "fact_transactions", "transaction_date")
    _write(cleaning.build_dim_date(read_stored(spark, folder, "fact_nav")), folder, "dim_date", "date")


def _new_rows(spark: SparkSession, folder: str, table: str, delivered: DataFrame, date: str) -> DataFrame:
    """The delivered rows that the table lacks.  Only the delivery's own months are compared."""
    delivered = delivered.withColumn("period", _month(date))
    months = [row.period for row in delivered.select("period").distinct().collect()]
    known = _stored(spark, folder, table).where(F.col("period").isin([m for m in months if m is not None])
                                                | (F.col("period").isNull() if None in months else F.lit(False)))
    path = new_run_dir(spark, "delivery")
    delivered.subtract(known.select(*delivered.columns)).write.parquet(path)
    return spark.read.parquet(path)


def _refresh_nav(spark: SparkSession, folder: str, raw: DataFrame) -> tuple[int, int]:
    new = _new_rows(spark, folder, "nav_rows", _nav_rows(raw), "date")
    place = F.coalesce("date", F.lit(_LAST).cast("date"))
    starts = new.groupBy("amfi_code").agg(F.min(place).alias("start"))
    first = starts.agg(F.min("start")).first()[0]
    if first is None:
        return 0, 0
    tail = F.col("period").isNull() | (F.col("period") >= first.year * 100 + first.month)
    known, fact = _stored(spark, folder, "nav_rows"), _stored(spark, folder, "fact_nav")

    # What each scheme's rows from its start on carry over: the last NAV, and the last one that was kept.
    before = known.join(starts, "amfi_code").where((place < F.col("start")) & F.col("nav").isNotNull())
    carried = before.groupBy("amfi_code").agg(F.max(F.struct("date", "nav"))["nav"].alias("carried"),
                                              F.max(F.when(F.col("nav") > 0, F.struct("date", "nav")))["nav"].alias("kept"))
    rows = known.where(tail).unionByName(new).join(starts, "amfi_code").where(place >= F.col("start"))
    order = Window.partitionBy("amfi_code").orderBy(F.col("date").asc_nulls_last(), F.col("reported").asc_nulls_last())
    filled = (rows.drop("start").withColumnRenamed("nav", "reported").join(carried, "amfi_code", "left")
              .withColumn("nav", F.coalesce(forward_fill("reported", order), "carried")))
    previous = F.coalesce(F.lag("nav").over(order), "kept")
    path = new_run_dir(spark, "fact_nav")
    (keep_positive(filled, "nav").select(*NAV_ROW, (F.try_divide("nav", previous) - 1).alias("daily_return"), "period")
     .write.parquet(path))
    computed = spark.read.parquet(path)

    columns = computed.columns
    of_scheme = fact.where(tail).join(starts, "amfi_code", "left").withColumn("replaced", F.coalesce(place >= F.col("start"), F.lit(False)))
    change = (computed.withColumn("n", F.lit(1)).unionByName(of_scheme.where("replaced").select(*columns, F.lit(-1).alias("n")))
              .groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0"))
    by_month = change.groupBy("period").agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"),
                                            F.sum(F.greatest("n", F.lit(0))).alias("added")).collect()
    if by_month:
        months = spark.createDataFrame([(row.period,) for row in by_month], "month int")
        same = F.col("period").eqNullSafe(F.col("month"))
        kept = of_scheme.where("not replaced").select(*columns).unionByName(computed).join(F.broadcast(months), same, "left_semi")
        # A month that lost all its rows is written as well.
        _write(kept.unionByName(_blank(kept, months, F.col("month"))), folder, "fact_nav", "date", months_only=True)
    _write(new, folder, "nav_rows", "date", mode="append")
    return sum(row.removed for row in by_month), sum(row.added for row in by_month)


def _refresh_transactions(spark: SparkSession, folder: str, raw: DataFrame) -> tuple[int, int]:
    new = _new_rows(spark, folder, "fact_transactions", cleaning.clean_investor_transactions(raw), "transaction_date")
    added = new.count()
    if added:
        _write(new, folder, "fact_transactions", "transaction_date", mode="append")
    return 0, added


def _refresh_calendar(spark: SparkSession, folder: str) -> tuple[int, int]:
    stored = read_stored(spark, folder, "dim_date")
    calendar = cleaning.build_dim_date(read_stored(spark, folder, "fact_nav")).select(*stored.columns)
    removed, added = stored.exceptAll(calendar).count(), calendar.exceptAll(stored).count()
    if removed or added:
        _write(calendar, folder, "dim_date", "date")
    return removed, added


def refresh(spark: SparkSession, folder: str, nav: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bring the tables in ``folder`` up to date with a delivery of raw rows.

    They end as if built from all deliveries together.  Returns one row per table: ``table_name``, its
    ``rows_before`` and ``rows_after``, and the ``rows_removed`` and ``rows_added``; a changed row is one of each.
    """
    before = {table: read_stored(spark, folder, table).count() for table in TABLES}
    changes = {"fact_nav": _refresh_nav(spark, folder, nav), "fact_transactions": _refresh_transactions(spark, folder, transactions)}
    changes["dim_date"] = _refresh_calendar(spark, folder)
    rows = [(table, before[table], read_stored(spark, folder, table).count(), *changes[table]) for table in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint")
