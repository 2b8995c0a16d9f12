"""Token-id output: documents as byte-pair ids, packed into sequences of equal length.

Every document's ids, closed by an end mark, are cut into pieces that fit a sequence; no id is
lost, and each piece records its document and place.  Pieces are packed by best-fit decreasing: the
longest first, each into the fullest open sequence that still has room, which a segment tree over
the remaining capacities finds in logarithmic time.  Every task packs its own documents, in blocks
of bounded size, and moves poorly filled sequences' pieces on to the next block; so nothing is
shuffled and memory doesn't grow with the input.

Edge cases: null and empty texts give no piece; repeated documents are packed each time they occur.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import words

# Split pattern that belongs to the byte-level vocabularies in rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TOKENS = 1_000_000
# The pattern can't be matched against white space much longer than this.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class Encoder(dict):
    """Ids of whole texts as little-endian 16-bit numbers, with a bounded cache of words.

    The pattern always splits before a single space between two other characters, so a text's ids
    are those of its space-separated words, each with its leading space.
    """

    def __init__(self, rank_file: str, cached: int = 150_000):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("ids of this vocabulary don't fit 16 bits")
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cached = cached

    def ids(self, text: str) -> bytes:
        found, start = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # The pattern takes white space as one piece, but leaves its last character to what follows.
            end = run.end() - (run.end() < len(text))
            found += self.encoding.encode_ordinary(text[start:run.start()]) + self.encoding._encode_single_piece(text[run.start():end])
            start = end
        return np.array(found + self.encoding.encode_ordinary(text[start:]), np.uint16).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        # White space beside the space makes a longer run, which the pattern splits elsewhere.
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        ids = self.ids(" " + word)
        if len(word) <= 64:
            if len(self) >= self.cached:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.ids(text)
        try:
            return self.ids(first) + b"".join([self[word] for word in rest])
        except TypeError:
            return self.ids(text)


class Capacities:
    """Open sequences by remaining capacity, with a segment tree for the best fit."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, capacity: int, number: int) -> None:
        self.bins.setdefault(capacity, []).append(number)
        self._count(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least capacity of at least ``need``."""
        node = need + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.bins[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Piece numbers of every sequence, for pieces of at most ``capacity`` ids."""
    packed: list[list[int]] = []
    tree = Capacities(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        room, number = tree.take(need) or (capacity, len(packed))
        if number == len(packed):
            packed.append([])
        packed[number].append(piece)
        if room > need:
            tree.add(room - need, number)
    return packed


def pack(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
         end_id: int = 50256, well_filled: float = 0.97) -> DataFrame:
    """Packed sequences of ``length`` ids.

    Columns: ``sequence_id``; ``ids``, a row of the id matrix as little-endian 16-bit numbers,
    padded with ``end_id``; ``n_ids`` before padding; ``cumulative_lengths`` of its segments, from 0;
    ``position_resets``, where position ids start again from 0; and for every segment its document
    (``doc_ids``) and the place of its first id among that document's ids (``doc_offsets``).
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(block: list[tuple], packed: list[list[int]], first: int, kind: pa.DataType) -> pa.RecordBatch:
        matrix = np.full((len(packed), length), end_id, np.uint16)
        ends = []
        for row, pieces in enumerate(packed):
            ends.append(np.cumsum([0, *(len(block[p][2]) for p in pieces)]).tolist())
            matrix[row, :ends[-1][-1]] = np.concatenate([block[p][2] for p in pieces])
        offsets = np.arange(len(packed) + 1, dtype=np.int32) * 2 * length
        ids = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(offsets), pa.py_buffer(matrix.astype("<u2"))])
        return pa.record_batch([
            pa.array(np.arange(first, first + len(packed))), ids, pa.array([e[-1] for e in ends], pa.int32()),
            pa.array(ends, pa.list_(pa.int32())), pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
            pa.array([[block[p][0] for p in pieces] for pieces in packed], pa.list_(kind)),
            pa.array([[block[p][1] for p in pieces] for pieces in packed], pa.list_(pa.int64()))], names)

    names = ["sequence_id", "ids", "n_ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"]

    def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(rank_file)
        number = TaskContext.get().partitionId() << 40
        block, size, kind = [], 0, pa.int64()

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal block, size, number
            packed = best_fit_decreasing(np.array([len(piece[2]) for piece in block], np.int64), length)
            full = [p for p in packed if sum(len(block[i][2]) for i in p) >= well_filled * length]
            if last or 4 * len(full) < 3 * len(packed):
                full = packed  # pieces that fill sequences badly in any block would pile up
            for start in range(0, len(full), 512):
                yield rows(block, full[start:start + 512], number, kind)
                number += len(full[start:start + 512])
            used = {i for p in full for i in p}
            block = [piece for i, piece in enumerate(block) if i not in used]
            size = 0

        for batch in batches:
            kind = batch.schema.field("id").type
            for part in words.slices(batch, "text"):
                for key, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    if text:
                        ids = np.append(np.frombuffer(encoder.encode(text), np.uint16), np.uint16(end_id))
                        block += [(key, k, ids[k:k + length]) for k in range(0, len(ids), length)]
                        size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield from flush(last=False)
        yield from flush(last=True)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        packed_rows, "sequence_id long, ids binary, n_ids int, cumulative_lengths array<int>, "
                     f"position_resets array<int>, doc_ids array<{id_type}>, doc_offsets array<long>")
