"""Benchmark decontamination by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words; a document is hit wherever a whole
window occurs in it.  For a window to occur, every one of its shingles must, so its rarest shingle
is all that has to be joined (the prefix of a full-containment join).  Documents are scanned once
for shingles of the benchmark.  Their counts give the order by rarity; the join on each window's
rarest shingle gives the only places where it can start; length and position bounds and then a
comparison of all its shingles at those places decide.

Edge cases: null texts and texts without words have no hits; an item shorter than a window is one
window, an item without words has none; equal windows of several items count for each item.
Rows that repeat an id get the same result each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words
from fundlake.session import work_root

SHINGLE = 3
# Benchmark shingles up to this many (8 bytes each) go to every task and thin out the scan.  With
# more, the scan reports all shingles, and the joins on them decide alone.
BROADCAST_SHINGLES = 2_000_000
_SLOTS = 1 << 20


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Windows of every item: ``item``, ``size`` (words a shingle) and ``tokens`` (its shingles)."""
    def cut(batches):
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.hash_words(part.column("text"), words.ALPHANUMERIC)
                items, rows = part.column("item").to_pylist(), []
                runs = {size: words.shingles(found, size) for size in range(1, SHINGLE + 1)}
                for i, n in enumerate(np.diff(found.first)):
                    if n:
                        size = min(SHINGLE, int(n))
                        hashes, text, _ = runs[size]
                        own = hashes[np.searchsorted(text, i):np.searchsorted(text, i, "right")].view(np.int64)
                        span = min(window, int(n)) - size + 1
                        rows += [(items[i], size, own[k:k + span].tolist()) for k in range(len(own) - span + 1)]
                yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                    (pa.string(), pa.int32(), pa.list_(pa.int64())))], ["item", "size", "tokens"])

    return (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "item string, size int, tokens array<long>").distinct())


def _shingles_found(docs: DataFrame, sizes: list[int], known: np.ndarray | None) -> DataFrame:
    """Number of words of each document, and the places and hashes of its shingles in ``known``."""
    shared = None if known is None else docs.sparkSession.sparkContext.broadcast(np.sort(known))

    def scan(batches):
        if shared is not None and len(shared.value):
            slots = np.zeros(_SLOTS, bool)
            slots[(shared.value & (_SLOTS - 1)).astype(np.int64)] = True
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.hash_words(part.column("text"), words.ALPHANUMERIC)
                n = np.diff(found.first)
                hits = []
                for size in sizes:
                    hashes, text, place = words.shingles(found, size)
                    hashes = hashes.view(np.int64)
                    keep = n[text] >= size
                    if shared is not None:
                        keep &= slots[hashes & (_SLOTS - 1)] if len(shared.value) else False
                        at = np.flatnonzero(keep)
                        near = np.minimum(np.searchsorted(shared.value, hashes[at]), max(len(shared.value) - 1, 0))
                        keep[at] = shared.value[near] == hashes[at] if len(at) else False
                    hits.append((text[keep], place[keep], hashes[keep]))
                text, place, hashes = (np.concatenate([h[k] for h in hits]) for k in range(3))
                order = np.argsort(text, kind="stable")
                offsets = pa.array(np.searchsorted(text[order], np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.record_batch([
                    part.column("id"), pa.array(n), pa.ListArray.from_arrays(offsets, pa.array(place[order].astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(hashes[order]))], ["id", "n_words", "places", "tokens"])

    return docs.mapInArrow(scan, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, "
                                 "places array<int>, tokens array<long>")


def _confirm(batches):
    """Keep the candidate windows that really occur; report them and the words they cover."""
    for batch in batches:
        ids, hits, windows = [], [], []
        for row in batch.to_pylist():
            present = set(zip(row["places"], row["tokens"], strict=True))
            covered, found = set(), set()
            for c in row["candidates"]:
                if all((c["start"] + k, token) in present for k, token in enumerate(c["tokens"])):
                    covered.update(range(c["start"], c["start"] + len(c["tokens"]) + c["size"] - 1))
                    found.add(c["window"])
            if found:
                ids.append(row["id"])
                hits.append(len(covered))
                windows.append(sorted(found))
        yield pa.record_batch([pa.array(ids, batch.schema.field("id").type), pa.array(hits, pa.int64()),
                               pa.array(windows, pa.list_(pa.int64()))], ["id", "n_hit", "windows"])


def contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Words of every document that benchmark windows cover, and the items they come from.

    Returns the id, ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``items``
    (ids of the items found, as sorted strings), one row per row of ``docs``.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    by_item = item_windows(benchmark, item_col, item_text_col, window).withColumn(
        "window", F.xxhash64("size", "tokens")).checkpoint()
    distinct = by_item.select("window", "size", "tokens").distinct()
    tokens = distinct.select("window", "size", F.posexplode("tokens").alias("offset", "token"))
    known = tokens.select("token").distinct().limit(BROADCAST_SHINGLES + 1).toPandas()["token"].to_numpy(np.int64)
    sizes = sorted(r[0] for r in distinct.select("size").distinct().collect())
    found = _shingles_found(docs, sizes or [SHINGLE], known if len(known) <= BROADCAST_SHINGLES else None).checkpoint()

    # Windows with a shingle that no document has are out; the others are joined by their rarest.
    places = found.select("id", "n_words", F.explode(F.arrays_zip("places", "tokens")).alias("at")).select(
        "id", "n_words", F.col("at.places").alias("place"), F.col("at.tokens").alias("token"))
    rarity = places.groupBy("token").count()
    keys = (tokens.join(rarity, "token", "left").groupBy("window")
            .agg(F.min(F.coalesce("count", F.lit(0))).alias("least"),
                 F.min(F.struct("count", "offset", "token")).alias("key"))
            .where("least > 0").select("window", "key.offset", "key.token"))
    keys = keys.join(distinct, "window")
    start = F.col("place") - F.col("offset")
    candidates = (places.join(keys, "token")
                  .where((start >= 0) & (start + F.size("tokens") + F.col("size") - 1 <= F.col("n_words")))
                  .groupBy("id").agg(F.collect_set(F.struct(start.alias("start"), "window", "size", "tokens")).alias("candidates")))
    id_type = docs.schema["id"].dataType.simpleString()
    hits = (found.select("id", "places", "tokens").join(candidates, "id")
            .mapInArrow(_confirm, f"id {id_type}, n_hit long, windows array<long>"))
    items = (hits.select("id", "n_hit", F.explode("windows").alias("window"))
             .join(by_item.select("window", "item"), "window")
             .groupBy("id").agg(F.max("n_hit").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")))
    return found.select("id", "n_words").join(items, "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit: F.Column, n_words: F.Column, one_in: int = 20) -> F.Column:
    """True if at least one in ``one_in`` words is covered by benchmark windows."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)
