"""As-of lookup: for each left row, the right row of the same key with the latest
date on or before the left row's date.

Spark has no as-of join, and a window over the union of both sides would put
every row of a busy key into one task.  Instead each right point is expanded to
the calendar days it is valid for (until the day before the next point), and
the lookup becomes an equi-join on (key, day).  A left row dated after its
key's last point looks up that last point's day instead; the per-key last
dates are one row per key, which adaptive execution broadcasts once measured.
The expanded side grows with keys x days, not with the left side, and the join
key includes the day, so a key that holds a large share of the left rows is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_days(points: DataFrame, key: str, date_col: str) -> DataFrame:
    """Expand dated points to one row per (key, day) on which each point is the latest,
    from its date to the day before the key's next point (its own date for the last)."""
    w = Window.partitionBy(key).orderBy(date_col)
    until = F.coalesce(F.date_sub(F.lead(date_col).over(w), 1), F.col(date_col))
    return (points.withColumn("_until", until)
            .withColumn("_day", F.explode(F.sequence(F.col(date_col), F.col("_until"), F.expr("INTERVAL 1 DAY"))))
            .drop("_until"))


def asof_join(left: DataFrame, right: DataFrame, key: str, left_date: str, right_date: str) -> DataFrame:
    """Left-join each ``left`` row to the latest ``right`` row with the same ``key``
    and ``right_date <= left_date``.

    ``right`` must hold one row per (key, right_date) with non-NULL dates.
    Rows whose key or date is NULL, or that precede every right date of their
    key, get NULL right columns.
    """
    last = right.groupBy(key).agg(F.max(right_date).alias("_last")).withColumnRenamed(key, "_lkey")
    probed = (left.join(last, left[key] == last["_lkey"], "left")
              # least() skips NULLs, so an undated row must stay without a probe day.
              .withColumn("_probe", F.when(F.col(left_date).isNotNull(), F.least(F.col(left_date), F.col("_last"))))
              .drop("_lkey", "_last"))
    expanded = validity_days(right, key, right_date).withColumnRenamed(key, "_rkey")
    cond = (probed[key] == expanded["_rkey"]) & (probed["_probe"] == expanded["_day"])
    return probed.join(expanded, cond, "left").drop("_rkey", "_day", "_probe")
