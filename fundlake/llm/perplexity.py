"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each letter from the ``ORDER - 1`` before it, across word borders.  Its alphabet is
open: any character in lower case, with one symbol for all digits, one for white space, and one for a
whole word that repeats the word before it.  It holds every n-gram of the trusted texts.

A text's log probability is a sum of one ``gain`` for every n-gram of every order that ends at one of
its letters; n-grams that the model lacks add nothing.  So documents are scored by joining their n-grams
to the model, which stays sharded.  The most frequent n-grams, ``FREQUENT`` at most, would be hot join keys,
so every task looks them up instead.  Every task also has a bit filter of all others, of fixed size, so
n-grams that the model surely lacks aren't sent.

A fifth of the trusted texts is held out from training.  A document is kept if its perplexity is at most a margin
above a high quantile of the held-out texts of its language.

Edge cases: null and empty texts have no perplexity and are rejected.  A language without held-out texts, or a
null one, takes the quantile over all of them.  Without any, every document with text is kept.  Equal texts in
the same language get equal verdicts.  Columns of ``docs`` with the name of a result are replaced by it.
"""

from __future__ import annotations

import zlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words
from fundlake.session import work_root

ORDER = 6
FREQUENT = 1_000_000
HELD_OUT = 5
# Texts are scored in slices of this size, which keeps their n-grams in the processor's cache.
SCORED_BYTES = 1 << 18
START, END, REPEAT, OWN = 1, 2, 3, 4
FILTER_BITS = 26
# Tables of at most this many contexts or shorter n-grams go to every task, so that the many long n-grams needn't move.
BROADCAST_ROWS = 500_000
# An odd multiplier for each place of an n-gram, counted from its end.
_PLACE = words.mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


class LetterModel(NamedTuple):
    grams: DataFrame
    """Of every n-gram: ``gram``, ``seen`` (how often), ``gain`` and ``total`` (the gain with that of all its endings)."""
    unseen: float
    """Probability of a symbol that the model lacks."""
    letters: int
    order: int


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each between a start and an end mark, and each text's offset."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    data, at = words.text_bytes(texts)
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
    codes[codes <= 32] = 32
    codes[(codes >= 48) & (codes <= 57)] = 48
    found, offsets = words.hash_words(texts, words.SPACED), place[at]
    repeats = np.concatenate([[False], found.hashes[1:] == found.hashes[:-1]])[:len(found.hashes)]
    repeats[found.first[:-1][found.first[:-1] < len(repeats)]] = False
    if repeats.any():
        # The symbol also stands for the white space behind the word, so that a run of repeats stays a surprise.
        follows = np.minimum(np.append(found.start[1:], len(data)), at[np.searchsorted(found.first, np.arange(len(repeats)), side="right")])
        begins, ends = place[found.start[repeats]], place[follows[repeats]]
        inside = np.zeros(len(codes) + 1, np.int32)
        np.add.at(inside, begins + 1, 1)
        np.add.at(inside, ends, -1)
        keep = np.cumsum(inside[:-1]) <= 0
        codes[begins] = REPEAT
        codes, offsets = codes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
    some = np.diff(offsets) > 0
    marks = np.concatenate([offsets[1:][some], offsets[:-1][some]])
    codes = np.insert(codes, marks, np.repeat(np.array([END, START], np.uint32), some.sum()))
    return codes, offsets + 2 * np.concatenate([[0], np.cumsum(some)])


def windows(codes: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` symbols up to every symbol, with start marks before a text's first."""
    place = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = np.full((len(codes), order), START, np.uint32)
    out[:, -1] = codes
    for k in range(1, order):
        out[k:, -1 - k] = np.where(place[k:] >= k, codes[:-k], START)
    return out


def _strings(grams: np.ndarray) -> pa.Array:
    """Rows of code points as strings."""
    size = grams.shape[1]
    data = np.ascontiguousarray(grams).tobytes().decode("utf-32-le").encode()
    heads = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[::size]
    return pa.StringArray.from_buffers(len(grams), pa.py_buffer(np.append(heads, len(data)).astype(np.int32)), pa.py_buffer(data))


def _keys(grams: np.ndarray) -> np.ndarray:
    """64-bit keys of n-grams that all have the same size."""
    size = grams.shape[1]
    key = np.repeat(_PLACE[-size:][:1], len(grams))
    for k in range(size):
        key += grams[:, size - 1 - k] * _PLACE[k]
    return key


def _string_keys(grams: pa.Array) -> np.ndarray:
    sizes, keys = pc.utf8_length(grams).to_numpy(), np.zeros(len(grams), np.uint64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        codes = "".join(grams.take(pa.array(rows)).to_pylist()).encode("utf-32-le")
        keys[rows] = _keys(np.frombuffer(codes, np.uint32).reshape(-1, size))
    return keys


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


class Lookup(NamedTuple):
    """Values by key: one probe of ``table`` finds most keys, the others lie in order in ``rest``."""

    bits: int
    table: np.ndarray
    table_values: np.ndarray
    rest: np.ndarray
    rest_values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> Lookup:
        bits = max(int(len(keys) * 4).bit_length(), 4)
        table, held = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.float32)
        slots = _slot(keys, bits)
        table[slots], held[slots] = keys, values
        left = np.flatnonzero(table[slots] != keys)
        left = left[np.argsort(keys[left])]
        return cls(bits, table, held, keys[left], values[left].astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = _slot(keys, self.bits)
        found, values = self.table[slots] == keys, self.table_values[slots]
        if len(self.rest):
            missed = np.flatnonzero(~found)
            at = np.minimum(np.searchsorted(self.rest, keys[missed]), len(self.rest) - 1)
            found[missed], values[missed] = self.rest[at] == keys[missed], self.rest_values[at]
        return found, values


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Modified Kneser-Ney discounts of counts of one, two, and three or more, from how many n-grams have each count up to four."""
    n1, n2, n3, n4 = (max(n, 1) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def _discount(n: Column, by_count: list[float]) -> Column:
    return F.when(n == 1, by_count[0]).when(n == 2, by_count[1]).otherwise(by_count[2])


def _beside(table: DataFrame, rows: int) -> DataFrame:
    """A stored table as the smaller side of a join: sent to every task if it's small, else shuffled."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def train(trusted: DataFrame, *, text_col: str = "text", order: int = ORDER) -> LetterModel:
    """Count the n-grams of all trusted texts and derive the gain of each."""
    work_root(trusted.sparkSession)

    def count(batches):
        for batch in batches:
            for part in words.slices(batch, "text"):
                grams = windows(*symbols(part.column("text")), order)
                _, at, n = np.unique(_keys(grams), return_index=True, return_counts=True)
                yield pa.record_batch([_strings(grams[at]), pa.array(n)], ["gram", "n"])

    counted = (trusted.select(F.col(text_col).alias("text")).mapInArrow(count, "gram string, n long")
               .groupBy("gram").agg(F.sum("n").alias("n")).withColumn("seen", F.col("n")).checkpoint())
    orders = [counted]
    for _ in range(order - 1):
        # Shorter n-grams count the different symbols seen before them, not their occurrences.
        orders.append(orders[-1].groupBy(F.expr("substring(gram, 2)").alias("gram"))
                      .agg(F.count("*").alias("n"), F.sum("seen").alias("seen")).checkpoint())
    # A start mark is never predicted; it only stands before what follows.
    predicted = ~F.endswith("gram", F.lit(chr(START)))
    # All orders are summed up in one job each; the length of an n-gram or a context tells its order.
    every = reduce(DataFrame.unionByName, orders)
    sums = {row["length"]: row for row in every.groupBy(F.length("gram").alias("length")).agg(
        F.count("*").alias("rows"), F.count_if(predicted).alias("predicted"), F.sum(F.when(predicted, F.col("seen"))).alias("seen"),
        *[F.count_if(predicted & (F.col("n") == k)).alias(f"n{k}") for k in range(1, 5)]).collect()}
    by_count = [discounts(*(sums[size][f"n{k}"] if size in sums else 0 for k in range(1, 5))) for size in range(order, 0, -1)]
    withheld = reduce(lambda rest, size: rest.when(F.length("gram") == size, _discount(F.col("n"), by_count[order - size])), range(1, order + 1), F)
    stored = (every.where(predicted).groupBy(F.expr("left(gram, length(gram) - 1)").alias("context"))
              .agg(F.sum("n").alias("all"), F.sum(withheld).alias("withheld")).checkpoint())
    held = {row["length"]: row["count"] for row in stored.groupBy(F.length("context").alias("length")).count().collect()}
    contexts = [_beside(stored.where(F.length("context") == size), held.get(size, 0)) for size in range(order - 1, -1, -1)]
    size, letters = (sums[1]["predicted"], sums[1]["seen"]) if sums else (0, 0)
    whole = contexts[-1].first()
    unseen = whole["withheld"] / whole["all"] / (size + 1) if whole else 1.0
    shorter, model = None, None
    for k in range(order - 1, -1, -1):
        grams = orders[k].withColumn("held", _discount(F.col("n"), by_count[k])).withColumn("context", F.expr("left(gram, length(gram) - 1)"))
        if shorter is None:
            grams = grams.withColumn("p", (F.col("n") - F.col("held")) / F.lit(float(whole["all"] if whole else 1)) + unseen)
            grams = grams.withColumn("gain", F.log(F.col("p") / unseen)).withColumn("before", F.lit(0.0))
        else:
            grams = (grams.withColumn("ending", F.expr("substring(gram, 2)")).join(contexts[k], "context", "left")
                     .join(_beside(shorter.select(F.col("gram").alias("ending"), F.col("p").alias("shorter_p"), F.col("total").alias("before")),
                                   sums[order - k - 1]["rows"] if sums else 0), "ending"))
            backed = F.col("withheld") * F.col("shorter_p")
            grams = grams.withColumn("gain", F.log1p((F.col("n") - F.col("held")) / backed)).withColumn("p", (F.col("n") - F.col("held") + backed) / F.col("all"))
        gain = F.when(F.endswith("gram", F.lit(chr(START))), 0.0).otherwise(F.col("gain"))
        if k:
            # As the start of longer n-grams, this one also brings their back-off weight.
            follows = contexts[k - 1].select(F.col("context").alias("gram"), F.log(F.col("withheld") / F.col("all")).alias("weight"))
            grams = grams.join(follows, "gram", "left")
            gain = gain + F.coalesce("weight", F.lit(0.0))
        shorter = (grams.withColumn("gain", gain).withColumn("p", F.coalesce("p", F.lit(1.0)))
                   .select("gram", "seen", "p", "gain", (F.col("gain") + F.col("before")).alias("total")).checkpoint())
        model = shorter.drop("p") if model is None else model.unionByName(shorter.drop("p"))
    return LetterModel(model, unseen, letters or 0, order)


def _keyed(grams: DataFrame) -> DataFrame:
    """The 64-bit ``key`` and the ``total`` of every n-gram."""
    def keys(batches):
        for batch in batches:
            yield pa.record_batch([pa.array(_string_keys(batch.column(0)).view(np.int64)), batch.column(1).cast(pa.float32())], ["key", "total"])

    return grams.select("gram", "total").mapInArrow(keys, "key long, total float")


def _filter(keyed: DataFrame) -> np.ndarray:
    """Bits that are set for every key, and for few others."""
    found = (keyed.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _least_frequent(grams: DataFrame) -> int:
    """How often an n-gram must occur to be among the ``FREQUENT`` most frequent; steps of an eighth of a power of two."""
    step = F.floor(F.log2("seen") * 8)
    least, room = None, FREQUENT
    for row in grams.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("seen").alias("seen")).orderBy(F.desc("step")).collect():
        room -= row.n
        if room < 0:
            break
        least = row.seen
    return least if least is not None else (1 << 63) - 1


def share(model: LetterModel) -> Broadcast:
    """What every task needs of the model, in compact form: keys and totals of frequent n-grams, and the filter of the others."""
    frequent = F.col("seen") >= _least_frequent(model.grams)
    table = _keyed(model.grams.where(frequent)).toArrow()
    return model.grams.sparkSession.sparkContext.broadcast((
        table["key"].to_numpy().view(np.uint64), table["total"].to_numpy(), zlib.compress(_filter(_keyed(model.grams.where(~frequent))).tobytes(), 1)))


def perplexities(docs: DataFrame, model: LetterModel, shared: Broadcast | None = None, *, text_col: str = "text") -> DataFrame:
    """``perplexity`` of every different text, which two hashes (``text_a``, ``text_b``) identify."""
    order, base = model.order, float(np.log(model.unseen))
    shared = shared or share(model)

    def scan(batches):
        keys, totals, bits = shared.value
        table, bits = Lookup.build(keys, totals), np.frombuffer(zlib.decompress(bits), np.uint64)
        for batch in batches:
            for part in words.slices(batch, "text", SCORED_BYTES):
                codes, offsets = symbols(part.column("text"))
                grams = windows(codes, offsets, order)
                text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                some = np.flatnonzero(np.diff(offsets))
                sums, left = np.zeros(part.num_rows), np.arange(len(codes))
                a, b = part.column("text_a"), part.column("text_b")
                for size in range(order, 0, -1):
                    keys = _keys(grams[left, order - size:] if size < order else grams)
                    found, total = table.find(keys)
                    sums += np.bincount(text[left[found]], total[found], part.num_rows)
                    slots = _slot(keys, FILTER_BITS)
                    maybe = left[~found & ((bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) > 0)]
                    at = pa.array(text[maybe])
                    yield pa.record_batch([a.take(at), b.take(at), _strings(grams[maybe, order - size:]), pa.nulls(len(maybe), pa.int64()),
                                           pa.nulls(len(maybe), pa.float64())], names)
                    left = left[~found]
                # One row for the text itself, under one of many keys that no n-gram has.
                own = np.stack([np.full(len(some), OWN), 256 + some % 4096], axis=1).astype(np.uint32)
                length = np.diff(offsets)[some] - 1
                yield pa.record_batch([a.take(pa.array(some)), b.take(pa.array(some)), _strings(own), pa.array(length), pa.array(sums[some] + base * length)], names)

    names = ["text_a", "text_b", "gram", "length", "sum"]
    rows = docs.select(*text_key(text_col), F.col(text_col).alias("text")).mapInArrow(
        scan, "text_a long, text_b long, gram string, length long, sum double")
    # Copies of a text add the same to both sums.
    return (rows.join(model.grams.select("gram", "gain"), "gram", "left").where("length is not null or gain is not null")
            .groupBy("text_a", "text_b").agg(F.exp(-F.sum(F.coalesce("sum", "gain")) / F.sum("length")).alias("perplexity")))


def text_key(text_col: str = "text") -> list[Column]:
    """Two hashes that identify a text without its bytes."""
    return [F.xxhash64(F.col(text_col)).alias("text_a"), F.xxhash64(F.lit(1), F.col(text_col)).alias("text_b")]


def classify(docs: DataFrame, trusted: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
             quantile: float = 0.99, margin: float = 1.25, order: int = ORDER) -> DataFrame:
    """``docs`` with ``perplexity``, the limit for its language (``max_perplexity``) and ``kept``.

    Clean documents vary little, so a limit lies at ``margin`` times the held-out quantile.
    """
    docs = docs.drop("perplexity", "max_perplexity", "kept")
    held_out = F.pmod(F.xxhash64(F.lit(2), F.col(text_col)), F.lit(HELD_OUT)) == 0
    model = train(trusted.where(~held_out), text_col=text_col, order=order)
    asked, shared = trusted.where(held_out), share(model)
    limits = (asked.select(*text_key(text_col), F.col(lang_col).cast("string").alias("language"))
              .join(perplexities(asked, model, shared, text_col=text_col), ["text_a", "text_b"])
              .rollup("language").agg((F.percentile_approx("perplexity", quantile, 1000) * margin).alias("limit"), F.grouping("language").alias("overall"))
              .collect())
    overall = next((r.limit for r in limits if r.overall and r.limit is not None), float("inf"))
    by_language = docs.sparkSession.createDataFrame([(r.language, r.limit) for r in limits if not r.overall and r.language is not None],
                                                    "_language string, _limit double")
    scored = perplexities(docs, model, shared, text_col=text_col).select(F.col("text_a").alias("_a"), F.col("text_b").alias("_b"), "perplexity")
    # As columns of their own, the keys let a caller that needs no texts join without moving them.
    a, b = text_key(text_col)
    return (docs.withColumns({"_own_a": a, "_own_b": b}).join(scored, (F.col("_own_a") == F.col("_a")) & (F.col("_own_b") == F.col("_b")), "left")
            .join(by_language, F.col(lang_col).cast("string") == F.col("_language"), "left")
            .withColumn("max_perplexity", F.coalesce("_limit", F.lit(float(overall))))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("max_perplexity"), F.lit(False)))
            .drop("_own_a", "_own_b", "_a", "_b", "_language", "_limit"))
