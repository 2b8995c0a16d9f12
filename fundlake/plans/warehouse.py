"""Building the cleaned warehouse: ten raw feeds in, eleven typed tables and exports out."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from fundlake.operators.dates import convert_date_columns, convertible_date_columns
from fundlake.operators.dedup import drop_duplicate_rows
from fundlake.plans import cleaning
from fundlake.plans.quality import union_all
from fundlake.schemas import (
    RAW_FEEDS,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_TABLE_DESCRIPTIONS,
    WAREHOUSE_TABLE_OF_FEED,
    WAREHOUSE_TABLES,
)
from fundlake.sources.catalog import audit_row_counts, ensure_database, replace_table
from fundlake.sources.csv_io import write_csv
from fundlake.sources.tables import read_table

# Feeds whose cleaning is "remove repeats, then convert date columns that fully parse".
DATE_PARSED_FEEDS = ("aum_by_fund_house", "monthly_sip_inflows", "category_inflows", "industry_folio_count",
                     "portfolio_holdings", "benchmark_indices")

CLEANERS = {
    "fund_master": cleaning.clean_fund_master,
    "nav_history": cleaning.clean_nav_history,
    "investor_transactions": cleaning.clean_investor_transactions,
    "scheme_performance": cleaning.clean_scheme_performance,
    "aum_by_fund_house": cleaning.clean_aum_by_fund_house,
    "monthly_sip_inflows": cleaning.clean_monthly_sip_inflows,
    "category_inflows": cleaning.clean_category_inflows,
    "industry_folio_count": cleaning.clean_industry_folio_count,
    "portfolio_holdings": cleaning.clean_portfolio_holdings,
    "benchmark_indices": cleaning.clean_benchmark_indices,
}


def conform_table(df: DataFrame, table: str, date_columns: list[str] | None = None) -> DataFrame:
    """Cast a cleaned table to its declared column types and attach column descriptions.

    Columns are bound by name and keep their order; columns the declaration
    does not know pass through unchanged.  ``date_columns`` names the text
    columns known to hold only dates; without it they are checked here.  A declared DATE column that is
    still text is cast only when every value is a date (otherwise the
    cleaning deliberately left it as given, and so does this step).  Other
    casts are strict and fail loudly on a value that does not fit.
    """
    declared = {name: (dtype, comment) for name, dtype, comment in WAREHOUSE_COLUMNS.get(table, [])}
    fields = {f.name: f.dataType for f in df.schema.fields}
    text_dates = [c for c, (dtype, _) in declared.items()
                  if dtype == "date" and isinstance(fields.get(c), StringType)]
    if date_columns is not None:
        # The caller already knows which text columns hold only dates.
        castable = set(date_columns) & set(text_dates)
    else:
        castable = set(convertible_date_columns(df, text_dates)) if text_dates else set()
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in declared:
            dtype, comment = declared[name]
            if dtype == "date" and isinstance(fields[name], StringType):
                c = F.to_date(c, "yyyy-MM-dd") if name in castable else c
            elif not (dtype == "date" and isinstance(fields[name], DateType)):
                c = c.cast(dtype)
            cols.append(c.alias(name, metadata={"comment": comment}))
        else:
            cols.append(c)
    return df.select(*cols)


def _clean(spark: SparkSession, source_dir: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """A raw feed cleaned and cast to what its warehouse table declares."""
    raw = read_table(spark, source_dir, feed, declared=True, fmt=fmt)
    if feed in DATE_PARSED_FEEDS:
        dates = convertible_date_columns(raw)
        return conform_table(convert_date_columns(drop_duplicate_rows(raw), dates), WAREHOUSE_TABLE_OF_FEED[feed], dates)
    return conform_table(CLEANERS[feed](raw), WAREHOUSE_TABLE_OF_FEED[feed])


def conformed_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """``table_name, column_name, data_type, description, row_count, null_count`` of every warehouse column.

    Each cleaned table is cast to its declared types, which fails on a value that doesn't fit.
    """
    tables = {WAREHOUSE_TABLE_OF_FEED[feed]: _clean(spark, source_dir, feed) for feed in RAW_FEEDS}
    tables["dim_date"] = conform_table(cleaning.build_dim_date(tables["fact_nav"]), "dim_date", [])
    found = []
    for table, df in tables.items():
        nulls = df.agg(F.count("*").alias("rows"), *[F.count(f"`{field.name}`").alias(f"n{k}") for k, field in enumerate(df.schema)])
        found.append(nulls.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                     F.lit(field.metadata.get("comment")).cast("string").alias("description"), F.col("rows").alias("row_count"),
                     (F.col("rows") - F.col(f"n{k}")).alias("null_count")) for k, field in enumerate(df.schema)]))))
    return union_all(found)


def build_warehouse(spark: SparkSession, source_dir: str, out_dir: str,
                    database: str = "fund_warehouse", fmt: str = "parquet") -> DataFrame:
    """Turn the ten raw feeds into the eleven warehouse tables, export them and count them.

    Steps: read each feed (``fmt`` is ``parquet`` or ``csv``) with its declared
    raw schema; clean it; cast it to
    the declared warehouse types with column descriptions; replace the stored
    table (Parquet under ``out_dir/tables``, registered in ``database``).  The
    calendar is built from the stored NAV fact.  Each stored table is then
    exported as headed CSV under ``out_dir/exports`` (replacing the previous
    export).  Every write replaces, so a rerun after a stop leaves the same
    tables.  Returns ``table_name, row_count`` for the eleven tables.
    """
    tables_dir = os.path.join(out_dir, "tables")
    ensure_database(spark, database, os.path.join(out_dir, "database"))

    def load(feed: str) -> None:
        table = WAREHOUSE_TABLE_OF_FEED[feed]
        replace_table(_clean(spark, source_dir, feed, fmt), database, table, os.path.join(tables_dir, table),
                      WAREHOUSE_TABLE_DESCRIPTIONS[table])

    # Independent loads run as concurrent Spark jobs; each is small next to the
    # cluster, so running them side by side keeps the executors busy.
    _run_concurrently(load, RAW_FEEDS)
    stored_nav = spark.table(f"`{database}`.`fact_nav`")
    replace_table(conform_table(cleaning.build_dim_date(stored_nav), "dim_date", []), database, "dim_date",
                  os.path.join(tables_dir, "dim_date"), WAREHOUSE_TABLE_DESCRIPTIONS["dim_date"])
    export_dir = os.path.join(out_dir, "exports")
    feed_of_table = {t: f for f, t in WAREHOUSE_TABLE_OF_FEED.items()}

    def export(table: str) -> None:
        name = f"clean_{feed_of_table[table]}" if table in feed_of_table else table
        write_csv(spark.table(f"`{database}`.`{table}`"), os.path.join(export_dir, name))

    _run_concurrently(export, WAREHOUSE_TABLES)
    counts = [spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in WAREHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _run_concurrently(task, items, workers: int = 4) -> None:
    """Run ``task`` for every item from a few driver threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(task, item) for item in items]:
            future.result()


def warehouse_row_count_audit(spark: SparkSession, database: str) -> DataFrame:
    """Every table found in the warehouse database with its row count."""
    return audit_row_counts(spark, database)
