"""Shards of near equal bytes by histogram sort.

Documents are ordered by a key, the hash of their text and then of their id, so that equal texts lie
side by side and even a text that makes up a third of the data can be divided.  Splitters between
shards are found by counting exact bytes: each round counts the bytes between many candidate
boundaries over all partitions and looks closer only where a splitter must lie, until every one is
within the tolerance.  Then the rows are exchanged once.

Edge cases: a null text has no bytes and the checksum of an empty text; rows equal in id and text
have equal keys and can't be divided; with fewer documents than shards some shards are empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import work_root

ROUND_BITS = 10


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Smallest key of every shard but the first, from rows of ``key`` and ``size``.

    ``tolerance`` is the accepted error of a boundary as a part of a shard's size.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return [0] * (shards - 1)
    found: dict[int, int] = {}
    # For every open splitter, the leading bits of its key so far and the bytes below them.
    ranges: dict[int, tuple[int, int]] = dict.fromkeys(range(1, shards), (0, 0))
    known = 64
    while ranges:
        inside = keyed if known == 64 else keyed.where(F.shiftright("key", known).isin({start for start, _ in ranges.values()}))
        finer = max(0, known - ROUND_BITS)
        counts: dict[int, list[tuple[int, int]]] = {}
        for part, size in inside.groupBy(F.shiftright("key", finer).alias("part")).agg(F.sum("size")).orderBy("part").collect():
            counts.setdefault(part >> (known - finer) if known < 64 else 0, []).append((part, size))
        for shard, (start, below) in list(ranges.items()):
            goal = total * shard // shards
            for part, size in counts[start]:
                if below + size > goal:
                    break
                below += size
            short, over = goal - below, below + size - goal
            if finer == 0 or min(short, over) <= tolerance * total / shards:
                found[shard] = min((part + (over < short)) << finer, (1 << 63) - 1)
                del ranges[shard]
            else:
                ranges[shard] = part, below
        known = finer
    return [found[shard] for shard in range(1, shards)]


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_by_bytes(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text and one for its end), ``shard`` and ``slot``.

    Shards are numbered from 0 in key order; slots count the rows of a shard from 0 without gaps.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    low = F.xxhash64(F.col(id_col)).bitwiseAND(F.lit((1 << 32) - 1))
    key = F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32).bitwiseOR(low)
    size = text_bytes(F.col(text_col)) + 1
    splitters = find_splitters(docs.select(key.alias("key"), size.alias("size")).checkpoint(), shards, tolerance)
    shard = reduce(lambda a, b: a + b, [(key >= splitter).cast("int") for splitter in splitters], F.lit(0))
    order = Window.partitionBy("shard").orderBy(key, F.col(id_col))
    return docs.withColumns({"size": size, "shard": shard}).withColumn("slot", (F.row_number().over(order) - 1).cast("long"))
