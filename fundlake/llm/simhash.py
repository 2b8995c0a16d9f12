"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's fingerprint has 64 bits.  Each is set if it is set in more than half of the hashes of the text's word
shingles, so similar texts differ in few bits.  Texts link when their fingerprints differ in at most ``distance``
bits; groups are the connected components.

Equal fingerprints are one entry.  Entries within the distance are found by vantage-point trees:

1. Of several parts of the bits, one must differ in fewer bits than the whole (for three parts and a distance of
   4: in one bit at most).  Each part has a tree of its own, since small distances prune well.
2. A tree level measures every entry's distance to a vantage point and sends the nearer half to one branch and the
   others to the other.  The leaves are shards.
3. An entry also visits every other shard that may hold a close one.  By the triangle inequality only entries
   near a branch's radius can have neighbours across it.  Of these, each bit that may differ is followed by
   itself, so no shard is visited in vain.
4. Every shard compares its entries and visitors exactly and returns links that keep what is connected
   together, never all pairs.  Large shards are compared in blocks.

The trees' radii are medians of a sample of ``SAMPLE`` entries.  They only affect how evenly shards are filled.

Edge cases: null and empty texts have the fingerprint zero and link like any other; a text shorter than a shingle
is one shingle as a whole; documents with a null id are grouped, and a group of only such has none as
its component.  Other columns are not read and can't clash.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundlake.llm import words
from fundlake.llm.components import connected_components
from fundlake.session import new_run_dir

SEED = 42
SAMPLE = 100_000
SHARD = 1024
BLOCK = 16_384
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """Hashes of all runs of ``size`` words, in lower case and joined by single spaces."""
    found = _WORD.findall((text or "").encode().lower())
    if not found:
        return []
    ends = np.cumsum([len(word) + 1 for word in found])
    joined = b" ".join(found)
    runs = max(len(found) - size + 1, 1)
    starts = [0, *ends[:runs - 1].tolist()]
    return [xxh64_intdigest(joined[start:end], SEED) for start, end in zip(starts, (ends[-runs:] - 1).tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For consecutive groups of ``n`` hashes, the bits that more than half of the group have."""
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        first = (np.cumsum(n) - n)[some]
        for bit in range(64):
            counts = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64), first)
            out[some] |= (2 * counts > n[some]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 4) -> DataFrame:
    """The id and the ``fingerprint`` of every whole text, as a signed number."""
    def scan(batches):
        for batch in batches:
            for part in words.slices(batch, "text"):
                hashes = [np.array(shingle_hashes(text, size), np.uint64) for text in part.column("text").to_pylist()]
                bits = majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes]))
                yield pa.record_batch([part.column("id"), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long").withColumnRenamed("id", id_col)


def masks(distance: int) -> list[int]:
    """Parts of the 64 bits, so many that entries within ``distance`` differ in at most one bit of some part."""
    ends = [64 * k // (distance // 2 + 1) for k in range(distance // 2 + 2)]
    return [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:], strict=False)]


class VantageTree:
    """A balanced tree over one part of the bits.

    Every level has one vantage point, and every node a radius: entries at most that far away go left.
    """

    def __init__(self, sample: np.ndarray, mask: int, depth: int):
        rng = np.random.default_rng(mask % (1 << 32))
        self.mask = np.uint64(mask)
        self.points = rng.integers(0, 1 << 63, depth, np.uint64) * np.uint64(2) + rng.integers(0, 2, depth, np.uint64)
        self.radii = []
        node = np.zeros(len(sample), np.int64)
        for level, point in enumerate(self.points):
            # Half of all possible entries are nearer than half of the bits.
            radii = np.full(1 << level, (mask.bit_count() - 1) // 2, np.int8)
            away = self._away(sample, point)
            order = np.lexsort((away, node))
            n = np.bincount(node, minlength=1 << level)
            enough = np.flatnonzero(n >= 32)
            radii[enough] = away[order][(np.cumsum(n) - n + (n - 1) // 2)[enough]]
            self.radii.append(radii)
            node = 2 * node + (away > radii[node])

    def _away(self, entries: np.ndarray, point: np.uint64) -> np.ndarray:
        return np.bitwise_count((entries ^ point) & self.mask).astype(np.int8)

    def shards(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry numbers, the shards they belong to or visit, and which of these are visits.

        Visits look for entries with one more bit set in this part; the others find this entry themselves.
        """
        entry, node = np.arange(len(entries)), np.zeros(len(entries), np.int64)
        home, flips = np.ones(len(entries), bool), ~entries & self.mask
        for point, radii in zip(self.points, self.radii, strict=True):
            away, radius = self._away(entries[entry], point), radii[node]
            # Setting a bit that the point has brings an entry nearer by one, any other bit takes it away by one.
            nearer, farther = flips & point, flips & ~point
            inside = away <= radius
            left = np.where(away < radius, flips, np.where(away == radius, nearer, np.where(away == radius + 1, nearer, 0)))
            right = np.where(away > radius + 1, flips, np.where(away == radius + 1, farther, np.where(away == radius, farther, 0)))
            stay_left, stay_right = (left != 0) | (home & inside), (right != 0) | (home & ~inside)
            entry = np.concatenate([entry[stay_left], entry[stay_right]])
            home = np.concatenate([(home & inside)[stay_left], (home & ~inside)[stay_right]])
            flips = np.concatenate([left[stay_left], right[stay_right]])
            node = np.concatenate([2 * node[stay_left], 2 * node[stay_right] + 1])
        return entry, node, ~home


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all entries once every ``a`` is linked with its ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def spanning_links(entries: np.ndarray, home: np.ndarray, second: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all entries within ``distance`` of each other, directly or through others.

    Only pairs with at least one ``home`` entry count.  If some entries are marked as the ``second`` block,
    only pairs between both blocks do.
    """
    root = np.arange(len(entries))
    mine, visiting = np.flatnonzero(home), np.flatnonzero(~home)
    sides = [(mine, np.concatenate([mine, visiting]))]
    if second.any():
        sides = [(mine[~second[mine]], np.flatnonzero(second)), (visiting[~second[visiting]], mine[second[mine]])]
    for left, right in sides:
        step = max(1, (1 << 20) // max(len(right), 1))
        for start in range(0, len(left), step):
            some = left[start:start + step]
            near = np.bitwise_count(entries[some, None] ^ entries[right]) <= distance
            a, b = np.nonzero(near)
            root = _unite(root, some[a], right[b])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return entries[linked], entries[root[linked]]


def close_entries(entries: DataFrame, distance: int, *, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints within ``distance`` of each other."""
    spark, folder = entries.sparkSession, new_run_dir(entries.sparkSession, "shards")
    count = entries.count()
    sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(min(1, SAMPLE / max(count, 1)) * (1 << 30))
    sample = entries.where(sampled).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    depth = max(count // shard, 1).bit_length() - 1
    trees = spark.sparkContext.broadcast([VantageTree(np.sort(sample), mask, depth) for mask in masks(distance)])

    def place(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for number, tree in enumerate(trees.value):
                entry, node, visit = tree.shards(values)
                yield pa.record_batch([pa.array(node << 8 | number), pa.array(values[entry].view(np.int64)), pa.array(~visit)], ["shard", "entry", "home"])

    entries.select("fingerprint").mapInArrow(place, "shard long, entry long, home boolean").write.parquet(folder)
    placed = spark.read.parquet(folder)
    # Every pair of blocks of a large shard is compared by itself; other shards are one block.
    large = (placed.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > block)
             .select("shard", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    own, blocks = F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int"), F.coalesce("blocks", F.lit(1))
    dealt = (placed.join(large, "shard", "left").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("shard", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "entry", "home",
                     (F.col("own") > F.col("other")).alias("second")))

    def compare(table: pa.Table) -> pa.Table:
        values, home, second = (table[name].to_numpy() for name in ("entry", "home", "second"))
        a, b = spanning_links(values.view(np.uint64), home, second, distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("shard", "x", "y").applyInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 4, distance: int = 4) -> DataFrame:
    """Per document: the id, its ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id that
    it reaches by links, its own included."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "simhash")
    fingerprints(docs, id_col=id_col, text_col=text_col, size=size).write.parquet(folder)
    found = spark.read.parquet(folder).withColumnRenamed(id_col, "id")
    entries = found.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(close_entries(entries, distance)).withColumnRenamed("node", "fingerprint")
    members = entries.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    members = members.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
