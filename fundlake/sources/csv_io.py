"""Headed CSV exports that read back to the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# On reading, a quoted empty field becomes this marker, so it can be told
# apart from an unquoted empty field (a NULL) and turned back into "".
_EMPTY_MARKER = "\u0000empty\u0000"

# Rows of one exported file.
MAX_RECORDS_PER_FILE = 250_000

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Values are written exactly; the default would trim leading and trailing blanks.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An empty string is written quoted, a NULL as nothing, so the two stay apart.
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # A file whose texts may hold line breaks is read by one task, so large tables go to more files, not larger ones.
    "maxRecordsPerFile": str(MAX_RECORDS_PER_FILE),
}

_READ_OPTIONS = {
    "header": "true",
    # A text may hold line breaks.  An export has many part files, so they are still read side by side.
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
    "emptyValue": _EMPTY_MARKER,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files under ``path``, replacing an earlier export."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``write_csv`` back with the table's schema.

    NULLs and empty strings come back as they were written.
    """
    df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    restored = {f.name: F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
                for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(restored) if restored else df


def write_csv_by_key(df: DataFrame, path: str, key: str, writers_per_key: int = 8) -> None:
    """One CSV output folder per value of ``key`` (``path/key=value``).

    Only the key values present in ``df`` are replaced; outputs of other keys
    already under ``path`` stay as they are.  Rows of one key are spread over
    up to ``writers_per_key`` tasks (by a hash of the other columns), so a key
    holding a large share of the rows is written by several tasks, each
    adding a part file to that key's folder.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != key]
    spread = F.pmod(F.xxhash64(*others), F.lit(writers_per_key)) if others else F.lit(0)
    (df.repartition(F.col(key), spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).options(**_WRITE_OPTIONS).csv(path))


def write_csv_by_scheme(df: DataFrame, path: str, key: str = "scheme") -> None:
    """One CSV output per scheme, replacing only the schemes present (see ``write_csv_by_key``)."""
    write_csv_by_key(df, path, key)
