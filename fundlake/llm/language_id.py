"""Language identification with a string kernel, Nystroem landmarks and kernel ridge regression.

The kernel of two texts is the number of letter n-grams (one to four bytes long) that both hold,
over the geometric mean of their own numbers: a blended-spectrum presence kernel.  Training takes
a bounded sample of labelled rows per language, picks landmarks among them, and solves one ridge
regression per language in the landmarks' feature space.  As the kernel is an inner product of
presence vectors, landmarks and weights fold into one matrix; a batch of documents is scored by
one matrix product.

Edge cases: null texts and texts without letters are ``und`` with score 0; rows without a language
are not learned from; without any usable labelled row every document is ``und``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm import words

GRAMS = 1 << 15
LONGEST = 4
UNKNOWN = "und"

# Letters keep a code of their own, in lower case; all other ASCII bytes separate words.
_LETTERS = words.byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    """One column per language over the n-gram space."""


def gram_presence(texts: pa.Array) -> np.ndarray:
    """A row per text with 1 for every n-gram it holds, in a hashed space of ``GRAMS`` columns."""
    data, offsets = words.text_bytes(texts)
    present = np.zeros((len(texts), GRAMS), np.uint8)
    flat = present.reshape(-1)
    codes = _LETTERS[data].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * GRAMS, np.diff(offsets))
    rolled = np.zeros(len(codes), np.uint32)
    for size in range(1, LONGEST + 1):
        if len(codes) < size:
            break
        # One more byte on the left; the hash of a run covers its bytes and its length.
        rolled = (rolled[1:] if size > 1 else rolled) * np.uint32(0x01000193) + codes[size - 1:]
        slot = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
        within = row[:len(slot)] == row[size - 1:]
        letters = (codes[:len(slot)] != 0) | (codes[size - 1:] != 0)
        keep = within & letters
        flat[row[:len(slot)][keep] + slot[keep]] = 1
    return present


def _normalised(present: np.ndarray) -> np.ndarray:
    values = present.astype(np.float32)
    return values / np.sqrt(np.maximum(values.sum(axis=1, keepdims=True), 1))


def has_letters(texts: pa.Array) -> np.ndarray:
    data, offsets = words.text_bytes(texts)
    ascii_letter = np.concatenate([[0], np.cumsum((_LETTERS[data] != 0) & (data < 128))])
    some = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
    for i in np.flatnonzero(~some):
        some[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return some


def train(labelled: DataFrame, *, text_col: str = "text", label_col: str = "lang", rows_per_language: int = 400,
          max_languages: int = 200, landmarks_per_language: int = 60, ridge: float = 1e-2) -> LanguageModel:
    """Learn from at most ``rows_per_language`` whole texts of each of the ``max_languages`` most
    frequent languages, chosen by a hash of the text so that reruns agree."""
    labelled = labelled.select(F.col(label_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null and lang != ''")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    order = Window.partitionBy("lang").orderBy("draw", "text")
    sample = (labelled.join(F.broadcast(counts.select("lang")), "lang").withColumn("draw", F.xxhash64("text"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows_per_language))

    def presence(batches):
        for batch in batches:
            for part in words.slices(batch, "text", 1 << 18):
                bits = np.packbits(gram_presence(part.column("text")), axis=1)
                keep = pa.array(has_letters(part.column("text")))
                yield pa.record_batch([part.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())],
                                      ["lang", "bits"]).filter(keep)

    rows = sample.select("lang", "text").mapInArrow(presence, "lang string, bits binary").toPandas()
    rows = rows.sort_values(["lang", "bits"], ignore_index=True)
    languages = sorted(set(rows["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32))
    grams = _normalised(np.unpackbits(np.stack([np.frombuffer(b, np.uint8) for b in rows["bits"]]), axis=1))
    landmarks = grams[rows.groupby("lang").cumcount() < landmarks_per_language]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    usable = values > 1e-6 * values.max()
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    features = (grams @ landmarks.T) @ whiten
    targets = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages)[None], 1.0, -1.0)
    # Every language weighs the same, however many rows it has.
    weight = 1 / rows.groupby("lang")["lang"].transform("size").to_numpy()[:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(features.shape[1]),
                             features.T @ (targets * weight))
    return LanguageModel(languages, (landmarks.T @ (whiten @ solved)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicted language of every whole text: the id, ``lang_pred`` and ``score`` (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        languages, weights = shared.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in words.slices(batch, "text", 1 << 19):
                known = has_letters(part.column("text")) & bool(languages)
                best, margin = np.full(part.num_rows, len(languages)), np.zeros(part.num_rows)
                for start in range(0, part.num_rows if languages else 0, 256):
                    rows = slice(start, start + 256)
                    scores = _normalised(gram_presence(part.column("text")[rows])) @ weights
                    best[rows], margin[rows] = scores.argmax(axis=1), np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
                best[~known], margin[~known] = len(languages), 0
                yield pa.record_batch([part.column("id"), pa.array(names[best], pa.string()), pa.array(margin)],
                                      ["id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col))
