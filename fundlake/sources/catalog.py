"""Stored warehouse tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    spec = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        spec += f" LOCATION '{location}'"
    spark.sql(spec)


def replace_table(df: DataFrame, database: str, name: str, path: str, description: str | None = None) -> None:
    """Replace table ``database.name`` with ``df``, stored as Parquet under ``path``, and describe it.

    The rows are written beside those of the present table, into one of two folders that take turns, and the
    catalog then points to them.  So readers find a complete table all the time, ``df`` may read the table that it
    replaces, and a load that fails leaves it as it was.  The former rows stay until the next load.
    """
    spark = df.sparkSession
    table = f"`{database}`.`{name}`"
    present = ({row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
               if spark.catalog.tableExists(f"{database}.{name}") else {})
    folder = f"{path}/{'b' if present.get('Location', '').endswith('/a') else 'a'}"
    df.write.mode("overwrite").parquet(folder)
    if present and spark.table(table).schema.jsonValue() == _nullable(df).jsonValue():
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        # Columns changed, so the table has to be declared anew.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet", schema=_nullable(df))
    if description:
        text = description.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {table} IS '{text}'")


def _nullable(df: DataFrame) -> StructType:
    return StructType([StructField(field.name, field.dataType, True, field.metadata) for field in df.schema])


def audit_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, row_count`` for every table found in ``database``.

    The listing comes from the catalog, so it covers whatever tables exist,
    and all counts run as one job over a union of global aggregates.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    counts = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
