"""N-gram Jaccard join by prefix filters under several token orders.

Documents link when the sets of their word shingles have a Jaccard similarity of at least
``min_percent``.  The join finds the connected groups of linked documents without comparing
all pairs:

1. Documents with equal sets form a class, and one member stands for it.
2. Every set is sorted under several global orders.  All put rare shingles first, judged by a
   frequency table of fixed size, and break ties by different hashes.  If two sets are similar
   enough, their first few tokens (the prefix) share a token under every order.
3. Documents that share a prefix token are first compared with one central member of that
   token's list.  Only documents that this leaves in different groups are paired with each
   other.  So a large group of near copies costs one comparison each, not all pairs.
4. Every set also has a bitmap of the parity of its tokens in hash buckets.  Two bitmaps differ
   in at most as many bits as the sets differ in tokens, which rules most chance pairs out
   while lists are joined, before a pair is written.
5. Pairs that pass all orders and the bounds on size, position and parity are verified exactly.

Edge cases: null and empty texts have no shingles and link with nothing; a text shorter than a
shingle is one shingle as a whole; repeated texts are one class.  Ids are expected to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words
from fundlake.llm.components import connected_components
from fundlake.llm.selection import with_ids
from fundlake.session import work_root

TOKEN_BITS = 48
CLASS_BITS = 6
SLOTS = 1 << 22
BLOCKS = 256
# Slots from this class on lie four standard deviations above the mean or more.
COMMON = 10
PARITY = [f"parity{k}" for k in range(4)]

_ORDER_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def token_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle tokens of each text, sorted by text, and the text number of each."""
    hashes, text, _ = words.shingles(words.hash_words(texts, words.SPACED), size)
    keys = np.sort((text.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (hashes >> np.uint64(64 - TOKEN_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & np.uint64((1 << TOKEN_BITS) - 1), (keys >> np.uint64(TOKEN_BITS)).astype(np.int64)


def _text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    rows = 1 << (64 - TOKEN_BITS)
    for start in range(0, batch.num_rows, rows):
        yield from words.slices(batch.slice(start, rows), column)


def _rarity_classes(docs: DataFrame, size: int) -> np.ndarray:
    """Rarity class of every slot of the token hash space: 0 for the rarest.

    All shingles of all documents are counted in a table of ``SLOTS`` counters, which every task
    fills for its own documents and sends on in blocks.  Unique shingles spread evenly, so a slot
    stands out by the shingles in it that many documents have.  Classes follow from how far it
    lies above the mean, in standard deviations of an even spread.
    """
    length = SLOTS // BLOCKS

    def blocks(numbers: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        width = length * values.itemsize
        offsets = np.arange(len(numbers) + 1, dtype=np.int32) * width
        data = pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
        return pa.record_batch([pa.array(numbers), data, pa.array(values.reshape(-1, length).sum(1, dtype=np.int64))],
                               ["block", "data", "total"])

    def count(batches):
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in _text_slices(batch, "text"):
                hashes, _, _ = words.shingles(words.hash_words(part.column("text"), words.SPACED), size)
                np.add.at(counts, ((hashes >> np.uint64(64 - TOKEN_BITS)) & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        yield blocks(np.arange(BLOCKS), counts)

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield blocks(np.array(list(sums)), np.concatenate(list(sums.values())))

    schema = "block long, data binary, total long"
    counted = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add_up, schema).checkpoint()
    mean = (counted.agg(F.sum("total")).first()[0] or 0) / SLOTS

    def classify(batches):
        for batch in batches:
            for number, counts in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                above = (np.frombuffer(counts.as_buffer(), np.int64) - mean) / max(mean, 1) ** 0.5 + 0.5
                classes = np.minimum(np.ceil(4 * np.log2(1 + np.maximum(above, 0))), (1 << CLASS_BITS) - 1)
                yield blocks(np.array([number]), classes.astype(np.uint8))

    # One byte a slot is all that leaves the executors.
    found = counted.mapInArrow(classify, schema).toArrow()
    classes = np.zeros((BLOCKS, length), np.uint8)
    for number, data in zip(found["block"].to_pylist(), found["data"], strict=True):
        classes[number] = np.frombuffer(data.as_buffer(), np.uint8)
    return classes.ravel()


def _signatures(docs: DataFrame, size: int, min_percent: int, orders: int) -> DataFrame:
    """Set size, set identity, parity bitmap and the prefix under every order, for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(_rarity_classes(docs, size))
    low = np.uint64(TOKEN_BITS - CLASS_BITS)

    def sign(batches):
        classes = shared.value
        for batch in batches:
            for part in _text_slices(batch, "text"):
                tokens, text = token_sets(part.column("text"), size)
                n = np.bincount(text, minlength=part.num_rows)
                first = np.cumsum(n) - n
                some = np.flatnonzero(n)
                identity = []
                for values in (words.mix(tokens), words.mix(tokens ^ np.uint64(_ORDER_FACTORS[0]))):
                    sums = np.zeros(part.num_rows, np.uint64)
                    if len(some):
                        sums[some] = np.add.reduceat(values, first[some])
                    identity.append(pa.array(sums.view(np.int64)))
                bucket = words.mix(tokens ^ np.uint64(_ORDER_FACTORS[1])) % np.uint64(64 * len(PARITY))
                bit = np.uint64(1) << (bucket & np.uint64(63))
                for k in range(len(PARITY)):
                    parity = np.zeros(part.num_rows, np.uint64)
                    if len(some):
                        parity[some] = np.bitwise_xor.reduceat(np.where(bucket >> np.uint64(6) == k, bit, np.uint64(0)), first[some])
                    identity.append(pa.array(parity.view(np.int64)))
                rarity = classes[(tokens & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64)
                rare = np.bincount(text[rarity < COMMON], minlength=part.num_rows)
                taken = np.where(n, n * (100 - min_percent) // 100 + 1, 0)
                at = np.repeat(first - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())
                offsets = pa.array(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32))
                high = (text.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (rarity << low)
                prefixes = []
                for k in range(orders):
                    ranked = words.mix(tokens * np.uint64(_ORDER_FACTORS[k])) >> (np.uint64(64) - low)
                    ranked = np.sort(high | ranked)[at] & np.uint64((1 << TOKEN_BITS) - 1)
                    prefixes.append(pa.ListArray.from_arrays(offsets, pa.array(ranked.view(np.int64))))
                yield pa.record_batch([part.column("id"), pa.array(n), pa.array(rare), *identity, *prefixes], names)

    names = ["id", "n", "rare", "key1", "key2", *PARITY] + [f"prefix{k}" for k in range(orders)]
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n long, rare long, key1 long, key2 long" + "".join(
        f", {name} long" for name in PARITY) + "".join(f", prefix{k} array<long>" for k in range(orders))
    return docs.select("id", "text").mapInArrow(sign, schema)


def _verified(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, size: int, min_percent: int,
              orders: int) -> DataFrame:
    """The pairs whose prefixes leave room for enough overlap under every order, and that have it."""
    others = [f"prefix{k}" for k in range(1, orders)]
    signatures = with_ids(signatures, pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
    for side in "ab":
        pairs = pairs.join(signatures.select(F.col("id").alias(side), *[F.col(c).alias(c + side) for c in ("n", *others)]), side)
    for prefix in others:
        # The prefix that ends first can meet the other set only within the other prefix.
        (n, x), (m, y) = ((F.col("n" + side), F.col(prefix + side)) for side in "ab")
        common = F.size(F.array_intersect(x, y))
        most = F.when(F.element_at(x, -1) <= F.element_at(y, -1), common + n - F.size(x)).otherwise(common + m - F.size(y))
        pairs = pairs.where((common > 0) & (most * (100 + min_percent) >= (n + m) * min_percent))
    pairs = pairs.select("a", "b").checkpoint()
    texts = with_ids(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")

    def compare(batches):
        for batch in batches:
            for part in _text_slices(batch, "text_a"):
                rows = part.num_rows
                (a, in_a), (b, in_b) = (token_sets(part.column(c), size) for c in ("text_a", "text_b"))
                keys = [(row.astype(np.uint64) << np.uint64(TOKEN_BITS)) | token for token, row in ((a, in_a), (b, in_b))]
                common = np.intersect1d(*keys, assume_unique=True) >> np.uint64(TOKEN_BITS)
                common = np.bincount(common.astype(np.int64), minlength=rows)
                union = np.bincount(in_a, minlength=rows) + np.bincount(in_b, minlength=rows) - common
                linked = (100 * common >= min_percent * union) & (common > 0)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    kind = docs.schema["id"].dataType.simpleString()
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def jaccard_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                   min_percent: int = 90, orders: int = 3) -> DataFrame:
    """Group documents that are connected by links of sufficient shingle similarity.

    Returns one row per document: the id, ``n_shingles`` (its set's size) and ``component_id``
    (the smallest id in its group, its own if it links with nothing).
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signatures = _signatures(docs, size, min_percent, orders).checkpoint()
    key = ["key1", "key2", "n"]
    classes = signatures.where("n > 0").groupBy(*key).agg(F.min("id").alias("first"))
    members = with_ids(signatures, classes.select(F.col("first").alias("id")), "id")

    # Lists of documents by prefix token.  Tokens of one document only can't link anything.  The first token
    # that two similar sets share comes early in the smaller one, so a list without such a place can't either.
    listed = members.select("id", "n", F.posexplode("prefix0").alias("place", "token"))
    early = F.col("place") * (100 + min_percent) <= F.col("n") * (100 - min_percent)
    shared = (listed.groupBy("token").agg(F.count("*").alias("documents"), F.max(early).alias("early"))
              .where("documents > 1"))
    listed = listed.drop("n").join(shared, "token").checkpoint()
    # A set's own tokens are those that no other prefix has.  If another prefix reaches beyond them all,
    # that set lacks them, which bounds the overlap closely.  A shared token's place less its position among
    # the shared ones is the number of own tokens before it; the first with all of them before it ends them.
    held = listed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("shared"))
    beyond = F.filter("shared", lambda token, position: token["place"] - position == F.col("own"))
    known = (members.select("id", "n", "rare", *PARITY, F.size("prefix0").alias("taken"), F.element_at("prefix0", -1).alias("last"))
             .join(held, "id").withColumn("own", F.col("taken") - F.size("shared"))
             .withColumn("own_last", F.coalesce(F.get(beyond, F.lit(0))["token"], "last")).drop("taken", "shared").checkpoint())
    listed = listed.where("early").drop("early").join(known, "id").checkpoint()
    facts = ["id", "n", "place", "last", "own", "own_last", *PARITY]

    def possible(x: str, y: str) -> F.Column:
        """Bounds on size, overlap and parity for two sets that share a token at the given places."""
        n, m = F.col(x + "n"), F.col(y + "n")
        overlap = F.least(
            F.least(x + "place", y + "place") + F.least(n - F.col(x + "place"), m - F.col(y + "place")),
            F.when(F.col(x + "own_last") <= F.col(y + "last"), n - F.col(x + "own")).otherwise(n),
            F.when(F.col(y + "own_last") <= F.col(x + "last"), m - F.col(y + "own")).otherwise(m))
        differing = reduce(add, [F.bit_count(F.col(x + name).bitwiseXOR(F.col(y + name))) for name in PARITY])
        return ((F.least(n, m) * 100 >= F.greatest(n, m) * min_percent)
                & (differing * (100 + min_percent) <= (n + m) * (100 - min_percent))
                & (overlap * (100 + min_percent) >= (n + m) * min_percent))

    centres = (listed.groupBy("token").agg(F.min(F.struct("rare", "id", "place")).alias("centre"))
               .select("token", "centre.id", "centre.place").join(known, "id")
               .select("token", *[F.col(c).alias("centre_" + c) for c in facts]))
    listed = listed.drop("rare")
    central = (listed.join(centres, "token").where((F.col("id") != F.col("centre_id")) & possible("", "centre_"))
               .select(F.col("centre_id").alias("a"), F.col("id").alias("b")).distinct().checkpoint())
    found = connected_components(_verified(central, members, docs, size, min_percent, orders))

    # What the centres left apart: documents outside a list's largest group, against the others.
    # In a list of two, the only pair has been compared.
    groups = found.withColumnRenamed("node", "id")
    listed = (listed.where("documents > 2").drop("documents").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"))
    largest = (listed.groupBy("token", "group").count().groupBy("token")
               .agg(F.max(F.struct("count", "group")).alias("most"), F.count("*").alias("groups"))
               .where("groups > 1").select("token", F.col("most.group").alias("main")))
    listed = listed.join(largest, "token")
    apart = listed.where(F.col("group") != F.col("main")).select(
        "token", *[F.col(c).alias("other_" + c) for c in (*facts, "group")])
    rest = (listed.join(apart, "token")
            .where((F.col("group") != F.col("other_group")) & possible("", "other_")
                   & ((F.col("group") == F.col("main")) | (F.col("id") < F.col("other_id"))))
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))
            .distinct().join(central, ["a", "b"], "left_anti").checkpoint())
    # The groups found so far stand for their links.
    links = found.toDF("a", "b").unionByName(_verified(rest, members, docs, size, min_percent, orders))

    groups = connected_components(links).withColumnRenamed("node", "first")
    classes = classes.join(groups, "first", "left").select(*key, F.coalesce("component", "first").alias("component_id"))
    return signatures.select("id", *key).join(classes, key, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
