"""URL filters with dated lists: was a capture's address listed when it was fetched?

List entries say from when a pattern is listed and from when it no longer is.  They become validity
intervals, which never overlap for one pattern and category.  Each capture looks up its own patterns: its address,
its host and the host's parent domains.  As an as-of join on the pattern alone would compare every
capture of a popular host with that host's whole history, both sides also carry the month, and only
intervals of the month of the fetch are compared.

Edge cases: a capture without address or fetch time matches nothing; entries without pattern or date
are ignored; an entry and a removal at the same time leave the pattern unlisted; repeated entries and
repeated removals change nothing.  A removal ends its own category, or all if it names none.  Scheme, user
name, port, fragment and the case of the host make no difference, in addresses and in patterns.  Columns of
the captures with the name of a result are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# An address: scheme, user name, host, port, and the rest without fragment.
ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]+)(?::[0-9]*)?([^#]*)"


def _host(address: Column) -> Column:
    return F.lower(F.regexp_extract(address, ADDRESS, 1))


def _page(address: Column) -> Column:
    """The host and what follows it, by which addresses of the same page agree."""
    return F.concat(_host(address), F.regexp_extract(address, ADDRESS, 2))


def _patterns(url: Column) -> Column:
    """The page, its host and all parent domains."""
    labels = F.split(_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.array_append(domains, _page(url)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Times in which each pattern is listed, from ``pattern``, ``listed`` (or removed), ``since`` and ``category``.

    Returns ``pattern``, ``category``, ``since`` and ``until`` (exclusive; null while it lasts).
    """
    own = Window.partitionBy("pattern", "category").orderBy(F.col("since"), F.col("listed").desc())
    later = Window.partitionBy("pattern").orderBy("since").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    ends_all = F.min(F.when(~F.col("listed") & F.col("category").isNull(), F.col("since"))).over(later)
    return (entries.where("pattern is not null and since is not null").withColumn("pattern", _page(F.col("pattern")))
            .withColumn("until", F.least(F.lead("since").over(own), ends_all))
            .where(F.col("listed") & (F.col("until").isNull() | (F.col("until") > F.col("since")))).drop("listed"))


def match_captures(captures: DataFrame, entries: DataFrame, *, id_col: str, url_col: str, time_col: str) -> DataFrame:
    """``captures`` with ``blocked``, the most specific ``pattern`` listed at fetch time and its ``category``."""
    captures = captures.drop("blocked", "pattern", "category")
    looked_up = (captures.select(F.col(id_col).alias("_id"), F.col(time_col).alias("time"), F.explode(_patterns(F.col(url_col))).alias("pattern"))
                 .where("pattern != '' and time is not null").withColumn("month", F.trunc("time", "month")))
    # Open intervals reach to the last fetch, and none starts before the first.
    span = captures.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last")).where("first is not null")
    intervals = (validity_intervals(entries).join(F.broadcast(span))
                 .withColumns({"from": F.greatest("since", "first"), "to": F.least(F.coalesce("until", "last"), "last")})
                 .where(F.col("from") <= F.col("to"))
                 .withColumn("month", F.explode(F.sequence(F.trunc("from", "month"), F.trunc("to", "month"), F.expr("interval 1 month"))))
                 .select("pattern", "month", "category", "since", "until"))
    active = (F.col("time") >= F.col("since")) & (F.col("until").isNull() | (F.col("time") < F.col("until")))
    found = (looked_up.join(intervals, ["pattern", "month"]).where(active).groupBy("_id")
             .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "category")).alias("found")))
    return captures.join(found, captures[id_col] == found["_id"], "left").select(
        *[captures[c] for c in captures.columns], F.col("found").isNotNull().alias("blocked"), "found.pattern", "found.category")
