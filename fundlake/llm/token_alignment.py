"""Alignment of two tokenizers' tokens over the same bytes of text.

A byte-level vocabulary (A) and a sentence-piece vocabulary (B) cut a text at different places.  Where a
token of each ends at the same byte, the text can be cut for both.  These shared cuts are found by divide
and conquer: a common end near the middle, located by bisection, splits an interval, both halves are treated
alike, and an interval without a common end inside is a group.  All intervals of one level are split together.
Within a group, tokens that overlap in at least one byte are linked, so a group of p and q tokens has
p + q - 1 links.

How often the whole corpus links two ids is counted on Spark from the stored ids.  Then every document's links
are scored: the most frequent id pairs, ``HOT_PAIRS`` at most, go to every task, and all others are joined.

Edge cases: null and empty texts have no tokens, and neither has a text that one vocabulary can't give back
byte by byte, such as one with the piece marker U+2581.  Strings of special tokens are plain text.  Ids may be
null or repeated; every row is treated by itself.  Other columns are not read and can't clash.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundlake.llm import words
from fundlake.session import new_run_dir

HOT_PAIRS = 1_000_000
SLICE_BYTES = 1 << 18
# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder of the byte-level vocabulary can't take very long runs.
_LONG_RUN = re.compile(r"\s{2000}|\S{2000}")


class Vocabularies:
    """Both vocabularies, and the bytes of each of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.byte_file = byte_file
        with open(byte_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Byte-level vocabularies write visible bytes as themselves and the others, in order, from U+0100 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [byte for byte in range(256) if byte not in visible]
        byte_of = {chr(byte): byte for byte in visible} | {chr(0x100 + k): byte for k, byte in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary.items() if token != "<|endoftext|>"}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        self.b_bytes = [bytes([int(self.pieces.id_to_piece(k)[3:5], 16)]) if self.pieces.is_byte(k)
                        else self.pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(self.pieces.get_piece_size())]

    @cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.byte_file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of both vocabularies for every text; none where one of them can't give the text back."""
        found = []
        for text, b in zip(texts, self.pieces.encode([text or "" for text in texts], num_threads=1), strict=True):
            a = []
            if text:
                spaced = " " + text
                a = (self.plain.encode(spaced, add_special_tokens=False).ids if len(text) >= 2000 and _LONG_RUN.search(text)
                     else self.fast.encode_ordinary(spaced))
                if not b"".join([self.a_bytes[k] for k in a]) == spaced.encode() == b"".join([self.b_bytes[k] for k in b]):
                    a, b = [], []
            found.append((a, b))
        return found

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token of A and of B."""
        return tuple(np.array([len(token) for token in tokens]) for tokens in (self.a_bytes, self.b_bytes))


def shared_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which tokens of A end where a token of B ends.

    ``a`` and ``b`` hold the ascending byte offsets at which tokens end.  Interval i spans the A tokens ``first[i]``
    to ``last[i]``, and the last one is known to end at a shared cut.
    """
    cut = np.zeros(len(a), bool)
    cut[last] = True
    while True:
        several = first < last
        first, last = first[several], last[several]
        if not len(first):
            return cut
        middle, at = (first + last - 1) // 2, np.full(len(first), -1)
        waiting, reach = np.arange(len(first)), 0
        while len(waiting):
            # Look at twice as many tokens around the middle each time, the nearest first.
            distance = np.arange(reach, max(2 * reach, 1))
            steps = np.stack([distance, -distance], 1).ravel() if reach else distance
            tokens = middle[waiting, None] + steps
            inside = (tokens >= first[waiting, None]) & (tokens < last[waiting, None])
            ends = a[np.where(inside, tokens, 0)]
            shared = inside & (b[np.searchsorted(b, ends)] == ends)
            nearest = shared.argmax(1)
            found = shared[np.arange(len(waiting)), nearest]
            at[waiting[found]] = tokens[found, nearest[found]]
            reach = max(2 * reach, 1)
            waiting = waiting[~found & ((last - first)[waiting] > reach)]
        split = at >= 0
        cut[at[split]] = True
        first, last = np.concatenate([first[split], at[split] + 1]), np.concatenate([at[split], last[split]])


class Tokens(NamedTuple):
    """Ids of several texts: text i has the next ``n[i]`` of ``ids``."""

    ids: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Tokens:
        n = np.array([len(ids) for ids in lists], np.int64)
        return cls(np.fromiter(chain.from_iterable(lists), np.int64, n.sum()), n)

    def packed(self) -> pa.Array:
        """Every text's ids as little-endian 32-bit numbers."""
        offsets = np.concatenate([[0], 4 * np.cumsum(self.n)]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(self.n), [None, pa.py_buffer(offsets), pa.py_buffer(self.ids.astype("<i4"))])

    @classmethod
    def unpacked(cls, packed: pa.Array) -> Tokens:
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<i4")
        return cls(ids.astype(np.int64), pc.binary_length(packed).to_numpy().astype(np.int64) // 4)


class Groups(NamedTuple):
    n: np.ndarray
    text: list[str]


def group_tokens(tokens_a: Tokens, tokens_b: Tokens, lengths: tuple[np.ndarray, np.ndarray]) -> Groups:
    """Number of groups of every text, and the groups written as ``a1,a2|b1;a3|b2,b3``."""
    (a, n_a), (b, n_b) = tokens_a, tokens_b
    ends_a, ends_b = lengths[0][a].cumsum(), lengths[1][b].cumsum()
    some = n_a > 0
    cut = shared_cuts(ends_a, ends_b, (n_a.cumsum() - n_a)[some], n_a.cumsum()[some] - 1)
    last_a = np.flatnonzero(cut)
    last_b = np.searchsorted(ends_b, ends_a[last_a])
    # Tokens of a group follow each other, first A and then B; each carries the sign that comes after it.
    cut_b = np.zeros(len(b), bool)
    cut_b[last_b] = True
    of_a, of_b = np.cumsum(cut) - cut, np.cumsum(cut_b) - cut_b
    signs, most = (",", "|", ";"), max(map(len, lengths))
    sign_a, sign_b = cut.astype(np.int64), np.zeros(len(b), np.int64)
    sign_b[last_b] = 2
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[of_a]] = a + sign_a * most
    order[np.arange(len(b)) + (last_a + 1)[of_b]] = b + sign_b * most
    names = _names(most, signs)
    written, text, start = [names[k] for k in order.tolist()], [], 0
    for size in (n_a + n_b).tolist():
        text.append("".join(written[start:start + size])[:-1])
        start += size
    groups = np.concatenate([[0], np.cumsum(cut)])
    return Groups(groups[n_a.cumsum()] - groups[n_a.cumsum() - n_a], text)


_written: dict[int, list[str]] = {}


def _names(most: int, signs: tuple[str, ...]) -> list[str]:
    if most not in _written:
        _written[most] = [f"{k}{sign}" for sign in signs for k in range(most)]
    return _written[most]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_a`` and ``n_b`` tokens, their ids ``a`` and ``b`` (little-endian 32-bit numbers), the
    number of groups ``n_groups`` and ``groups``.

    ``groups`` lists the ids of every group in order, as in ``a1,a2|b1;a3|b2,b3``.
    """
    def scan(batches):
        vocabularies = Vocabularies(byte_file, piece_file)
        lengths = vocabularies.lengths()
        for batch in batches:
            for part in words.slices(batch, "text", SLICE_BYTES):
                a, b = map(Tokens.of, zip(*vocabularies.encode(part.column("text").to_pylist()), strict=True))
                groups = group_tokens(a, b, lengths)
                yield pa.record_batch([part.column("id"), pa.array(a.n), pa.array(b.n), a.packed(), b.packed(), pa.array(groups.n), pa.array(groups.text)],
                                      ["id", "n_a", "n_b", "a", "b", "n_groups", "groups"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, a binary, b binary, n_groups long, groups string").withColumnRenamed("id", id_col)


def linked_pairs(a: pa.Array, b: pa.Array, lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The two ids of every link (that of A in the upper 32 bits) and each text's number of links."""
    (ids_a, n_a), (ids_b, _) = Tokens.unpacked(a), Tokens.unpacked(b)
    ends_a, ends_b = lengths[0][ids_a].cumsum(), lengths[1][ids_b].cumsum()
    # For every byte, whether a token ends before it.  Between two neighbouring ends, of whichever vocabulary,
    # lies exactly one linked pair: the tokens that follow all ends before it.
    is_end = np.zeros((2, (ends_a[-1] if len(ends_a) else 0) + 1), bool)
    is_end[0, ends_a] = is_end[1, ends_b] = True
    ends = np.flatnonzero(is_end[0] | is_end[1])
    at_a, at_b = (np.cumsum(side, dtype=np.int32)[ends] - side[ends] for side in is_end)
    of_text = np.searchsorted(ends, np.append(0, ends_a)[n_a.cumsum()], side="right")
    return ids_a[at_a] << 32 | ids_b[at_b], np.diff(of_text, prepend=0)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _most_frequent(counts: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` pairs reach."""
    reached = 0
    for row in (counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("pairs"), F.max("n").alias("most"))
                .orderBy(F.desc("step")).collect()):
        reached += row.pairs
        if reached > limit:
            return row.most + 1
    return 0


def score_links(docs: DataFrame, byte_file: str, piece_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """Per document: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of ``groups`` as in
    ``align_tokens``; empty without tokens) and how its links stand in the whole corpus: ``n_best`` of them hold the
    pair that is most frequent for their id of B, and ``count_sum`` adds up the counts of their pairs.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token_alignment")
    lengths = spark.sparkContext.broadcast(Vocabularies(byte_file, piece_file).lengths())
    (align_tokens(docs, byte_file, piece_file, id_col=id_col, text_col=text_col)
     .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), "n_a", "n_b", "a", "b", "n_groups",
             F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"))
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))
    tokens = spark.read.parquet(f"{folder}/tokens")

    def count(batches):
        for part in _parts(batches):
            pairs, n = np.unique(linked_pairs(part.column("a"), part.column("b"), lengths.value)[0], return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])

    (tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
     .withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))).write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.join(pairs.groupBy("b").agg(F.max("n").alias("most")), "b").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    frequent = _most_frequent(counts, hot_pairs)
    hot = counts.where(F.col("n") >= frequent).toArrow().sort_by("pair")
    # A last pair that no text has keeps the table from being empty.
    shared = spark.sparkContext.broadcast([np.append(hot[name].to_numpy(), end) for name, end in (("pair", np.int64(2**63 - 1)), ("n", 0), ("best", False))])

    def score(batches):
        pair, n, best = shared.value
        for part in _parts(batches):
            links, size = linked_pairs(part.column("a"), part.column("b"), lengths.value)
            at = np.searchsorted(pair, links)
            known = pair[at] == links
            sums = np.zeros((2, len(size)), np.int64)
            some = np.flatnonzero(size)
            if len(some):
                for k, values in enumerate((best, n)):
                    sums[k, some] = np.add.reduceat(np.where(known, values[at], 0).astype(np.int64), (np.cumsum(size) - size)[some])
            rare = np.bincount(np.repeat(np.arange(len(size)), size)[~known], minlength=len(size))
            offsets = pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32))
            yield pa.record_batch([part.column("row"), pa.array(size), *map(pa.array, sums), pa.ListArray.from_arrays(offsets, pa.array(links[~known]))],
                                  ["row", "n_links", "n_best", "count_sum", "rare"])

    (tokens.select("row", "a", "b").mapInArrow(score, "row long, n_links long, n_best long, count_sum long, rare array<long>")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    rare = (links.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < frequent), "pair")
            .select("row", F.lit(0).alias("n_links"), F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum")))
    sums = ["n_links", "n_best", "count_sum"]
    scores = links.select("row", *sums).unionByName(rare).groupBy("row").agg(*[F.sum(name).alias(name) for name in sums])
    return tokens.select("row", "id", "n_a", "n_b", "n_groups", "groups_sha256").join(scores, "row").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", *sums, "groups_sha256")
