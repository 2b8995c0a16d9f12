"""Perplexity of documents under a word-pair model of all trusted texts.

Words and pairs are 64-bit hashes, so the vocabulary is open and the model grows with the texts.  It
stays sharded by hash: each document's distinct words and pairs are joined to it, and their log
probabilities are summed per document.

The model is interpolated modified Kneser-Ney.  A pair that wasn't seen has the back-off weight of its
first word times the probability of its second, so a text's log probability is a sum over its words,
plus a gain for every pair that was seen.  Words and pairs that make up more than one in ``FREQUENT`` of
the trusted ones are looked up during the scan, as all documents would meet in their join keys.

Edge cases: texts without words have no perplexity; ids must be unique.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words
from fundlake.session import work_root

FREQUENT = 100_000
# Stands before the first word of a text and after the last.
_EDGE = 0x51ED270B7A3F9C15


class WordModel(NamedTuple):
    grams: DataFrame
    """Of every word and pair: ``gram``, ``seen`` (how often), ``gain`` (words) and ``prior`` (pairs)."""
    discounts: list[float]
    unseen: float
    """Probability of a word that the model lacks."""
    total: int


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts of counts ``n`` of one, two, and three or more."""
    tally = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(tally.get(k, 0), 1) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def discount(n: Column, by_count: list[float]) -> Column:
    return F.when(n == 1, by_count[0]).when(n == 2, by_count[1]).otherwise(by_count[2])


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every pair, its two words, and the number of its text."""
    found = words.hash_words(texts, words.SPACED)
    n = np.diff(found.first)
    word = np.insert(found.hashes, found.first[1:][n > 0], np.uint64(_EDGE))
    before = np.roll(word, 1)
    return words.mix(before * np.uint64(words.BASE) + word), before, word, np.repeat(np.arange(len(n)), n + (n > 0))


def train(trusted: DataFrame, *, text_col: str = "text") -> WordModel:
    """Count the word pairs of all texts and derive the model."""
    work_root(trusted.sparkSession)

    def count(batches):
        for batch in batches:
            for part in words.slices(batch, "text"):
                pairs, before, word, _ = _pairs(part.column("text"))
                pairs, at, n = np.unique(pairs, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(x.view(np.int64)) for x in (pairs, before[at], word[at], n)],
                                      ["gram", "before", "word", "n"])

    pairs = (trusted.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, before long, word long, n long")
             .groupBy("gram", "before", "word").agg(F.sum("n").alias("n")).checkpoint())
    of_pairs = discounts(pairs)
    contexts = pairs.groupBy(F.col("before").alias("word")).agg(
        F.sum("n").alias("seen"), F.sum(discount(F.col("n"), of_pairs)).alias("withheld"))
    # A word by itself is as likely as the number of different words before it suggests.
    known = pairs.groupBy("word").agg(F.count("*").alias("n")).join(contexts, "word").checkpoint()
    of_words = discounts(known)
    held = discount(F.col("n"), of_words)
    size, followed, withheld, total = known.agg(F.count("*"), F.sum("n"), F.sum(held), F.sum("seen")).first()
    unseen = withheld / followed / (size + 1) if size else 1.0
    known = known.withColumn("p", (F.col("n") - held) / F.lit(float(followed or 1)) + unseen)
    of_word = known.select(F.col("word").alias("gram"), "seen", F.log(F.col("p") / unseen * F.col("withheld") / F.col("seen")).alias("gain"),
                           F.lit(None).cast("double").alias("prior"))
    of_pair = (pairs.join(known.select("word", "p"), "word")
               .join(known.select(F.col("word").alias("before"), "withheld"), "before")
               .select("gram", F.col("n").alias("seen"), F.lit(None).cast("double").alias("gain"), (F.col("withheld") * F.col("p")).alias("prior")))
    return WordModel(of_word.unionByName(of_pair).checkpoint(), of_pairs, unseen, total or 0)


def scores(docs: DataFrame, model: WordModel, *, id_col: str, text_col: str = "text", trained_on: bool = False) -> DataFrame:
    """The id and ``word_perplexity`` of every text with words.

    With ``trained_on``, a document's own words and pairs are taken out of the counts first.
    """
    frequent = model.grams.where(F.col("seen") * FREQUENT >= model.total).orderBy("gram").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([frequent[name].to_numpy() for name in ("gram", "seen", "gain", "prior")])
    by_count = np.array([0, *model.discounts])

    def scan(batches):
        known, seen, gain, prior = shared.value
        for batch in batches:
            for part in words.slices(batch, "text"):
                pairs, _, word, text = _pairs(part.column("text"))
                length = np.bincount(text, minlength=part.num_rows)
                grams, text = np.concatenate([word, pairs]).view(np.int64), np.concatenate([text, text])
                order = np.lexsort((grams, text))
                grams, text = grams[order], text[order]
                first = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])])[:len(grams)])
                n, grams, text = np.diff(np.append(first, len(grams))), grams[first], text[first]
                sums = np.zeros(part.num_rows)
                other = np.ones(len(grams), bool)
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    other = known[at] != grams
                    at, own = at[~other], n[~other]
                    left = seen[at] - own * trained_on
                    of_pair = np.log1p((left - by_count[np.clip(left, 0, 3)]) / np.where(np.isnan(prior[at]), 1, prior[at]))
                    gains = np.where(left > 0, np.where(np.isnan(prior[at]), gain[at], of_pair), 0)
                    sums = np.bincount(text[~other], gains * own, part.num_rows)
                ids, some = part.column("id"), np.flatnonzero(length)
                # A row for the document itself, under a key of its own, and one for every other word or pair.
                yield pa.record_batch([ids.take(pa.array(some)), pa.array(words.mix(some + np.uint64(_EDGE)).view(np.int64)),
                                       pa.array(np.zeros(len(some), np.int64)), pa.array(length[some]), pa.array(sums[some])], names)
                yield pa.record_batch([ids.take(pa.array(text[other])), pa.array(grams[other]), pa.array(n[other]),
                                       pa.array(np.zeros(other.sum(), np.int64)), pa.array(np.zeros(other.sum()))], names)

    names = ["id", "gram", "n", "length", "sum"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {docs.schema[id_col].dataType.simpleString()}, gram long, n long, length long, sum double")
    left = F.col("seen") - F.col("n") * int(trained_on)
    gain = F.when(left > 0, F.coalesce("gain", F.log1p((left - discount(left, model.discounts)) / F.col("prior")))).otherwise(0.0)
    rare = model.grams.where(F.col("seen") * FREQUENT < model.total)
    return (rows.join(rare, "gram", "left").where("length > 0 or seen is not null")
            .groupBy("id").agg(F.sum(F.when(F.col("length") > 0, F.col("sum")).otherwise(gain * F.col("n"))).alias("sum"),
                               F.sum("length").alias("length"))
            .select(F.col("id").alias(id_col), (F.exp(-F.col("sum") / F.col("length")) / model.unseen).alias("word_perplexity")))
