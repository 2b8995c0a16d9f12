"""Reading raw feeds.

Feeds are stored one table per name in a source folder, as Parquet
(``<name>.parquet``) or as headed CSV.  Parquet is bound by column name, so a
declared schema selects and types columns without reading anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.functions.columns import MISSING_TEXTS
from fundlake.schemas import RAW_SCHEMAS, raw_schema


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, source_dir: str, name: str, declared: bool = False,
               fmt: str = "parquet") -> DataFrame:
    """Read the raw feed ``name`` from ``source_dir``.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (headed CSV at
    ``<name>.csv`` or, in a numbered delivery, ``<two digits>_<name>.csv``; a file
    or a folder of parts, always read with the declared schema, bound by column
    name).  With ``declared=True`` a Parquet feed is
    read with its declared raw schema (see ``fundlake.schemas``); otherwise
    with the schema stored in the files.
    """
    if fmt == "csv":
        df = read_csv(spark, table_path(source_dir, "{,[0-9][0-9]_}" + name, "csv"), RAW_SCHEMAS.get(name))
    elif fmt == "parquet":
        reader = spark.read
        if declared and name in RAW_SCHEMAS:
            reader = reader.schema(raw_schema(name))
        df = reader.parquet(table_path(source_dir, name))
    else:
        raise ValueError(f"unknown feed format {fmt!r}")
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_missing_texts: bool = True) -> DataFrame:
    """Read a headed CSV file or folder.

    Every column is read as text first so no value is lost to a parser's
    guess, and a quoted text may span several lines.  The common missing-value texts then become NULL, and finally
    columns are cast by *name* to ``schema`` when one is given (the CSV reader
    itself would bind a schema by position).  Columns not in the schema pass
    through as text.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", True).option("inferSchema", False).csv(path))
    cols = []
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    missing = ", ".join(f"'{text}'" for text in MISSING_TEXTS)
    for name in raw.columns:
        quoted = f"`{name.replace('`', '``')}`"
        c = F.expr(f"if({quoted} in ({missing}), null, {quoted})" if null_missing_texts else quoted)
        if name in types and types[name].simpleString() != "string":
            c = c.cast(types[name])
        cols.append(c.alias(name))
    out = raw.select(*cols)
    if schema is not None:
        missing = [f for f in schema.fields if f.name not in raw.columns]
        for f in missing:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out
