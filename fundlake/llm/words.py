"""Word hashing over whole Arrow text columns, without a Python loop over words.

A word is a run of bytes that a byte table maps to non-zero codes.  Its 64-bit hash is a
polynomial in those codes, so all words of a slice of texts are hashed with a handful of numpy
passes.  Texts are processed in slices of bounded size; only a single text longer than the
bound makes a slice larger.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_table(separators: bytes) -> np.ndarray:
    """Codes of the 256 byte values: 0 for separators, and A-Z like a-z."""
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    codes = mix(folded.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


# Words between ASCII white space: [^\x20\x09-\x0D]+
SPACED = byte_table(b" \t\n\x0b\x0c\r")
# Words of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Word hashes of several texts; text i has ``hashes[first[i]:first[i + 1]]``.

    ``start`` is the place of each word's first byte among the bytes of all texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray


_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, SLICE_BYTES)), np.uint64)
        steps[0], steps[1] = BASE, pow(BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1, dtype=np.uint64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each text in it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of a batch whose texts hold at most ``limit`` bytes, or one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, table: np.ndarray) -> Words:
    data, offsets = text_bytes(texts)
    codes = table[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), starts)
    powers = _powers_to(len(data))
    codes *= powers[0, :len(data)]
    hashes = mix(np.add.reduceat(codes, starts) * powers[1, starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text; a shorter text is one run.

    Returns the hashes, the text number of each and its first word's place in that text.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    place = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = words.first[text] + place
    left = words.first[text + 1] - at
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + np.where(left > k, padded[at + k], np.uint64(k + 1))
    return mix(out), text, place
