"""Picking documents by id without moving their texts, and ids for rows that lack a unique one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import new_run_dir, work_root

# Ids of at most this many documents (8 bytes each) are broadcast.
BROADCAST_IDS = 2_000_000


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``.

    Few ids go to every task, so the rows are picked during the scan.  With more than
    ``BROADCAST_IDS`` of them, Spark shuffles both sides instead.
    """
    work_root(docs.sparkSession)
    ids = ids.select(id_col).distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_col, "left_semi")


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and the name of that column.

    The rows are stored first, so that each keeps its number however often they are read.
    """
    name = next(name for name in ("row", *(f"row_{k}" for k in range(len(docs.columns) + 1)))
                if name not in {column.lower() for column in docs.columns})
    path = new_run_dir(docs.sparkSession, "rows")
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), name
