"""Stages of the corpus pipeline over small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fundlake.llm import packing, queries

DOCS = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_copy_with_some_more_text_is_a_near_copy(spark):
    rows = [(1, prose(1, 250)), (2, f"{prose(1, 250)} {prose(2, 37)}"), (3, prose(3, 250))]
    docs = spark.createDataFrame([(i, text, "xx", "s") for i, text in rows], DOCS)
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()} == {1, 3}


def test_stages_treat_rows_without_a_unique_id_as_documents(spark, scratch):
    rows = [(None, prose(1, 60), "xx", "s"), (None, prose(2, 60), "xx", "s"), *[(7, prose(3, 60), "xx", "s")] * 3]
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([("a", prose(2, 60))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def texts(stage):
        return Counter(r.text for r in stage(spark, docs, scratch).collect())

    assert texts(corpus_pipeline.keep_one_of_near_copies) == {prose(k, 60): 1 for k in (1, 2, 3)}
    assert texts(corpus_pipeline.drop_contaminated) == {prose(1, 60): 1, prose(3, 60): 3}
    # One and a half times the words of the five rows, none of them more than twice.
    mixed = texts(corpus_pipeline.mix_sources)
    assert 6 <= mixed.total() <= 8 and all(n <= 2 * Counter(r[1] for r in rows)[text] for text, n in mixed.items())


def test_stages_keep_columns_that_clash_with_their_own(spark, scratch):
    clashing = ("copies", "kept", "perplexity", "row", "count", "size")
    docs = spark.createDataFrame([(k, prose(k, 80), "xx", "s") for k in range(12)], DOCS).withColumns({name: F.lit(f"own {name}") for name in clashing})
    spark.createDataFrame([(k, 1, 0) for k in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (corpus_pipeline.keep_quality, corpus_pipeline.mix_sources):
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(row[name] == f"own {name}" for row in rows for name in clashing)


@pytest.mark.parametrize("text", ["a" + " " * 20_000 + "b", "a" + "\n" * 20_000, "\n" * 15_000 + "b  c", " " * 1_200_000, "x " + "\n " * 9_000 + "?"])
def test_long_white_space_is_encoded(text):
    folder = os.environ["TOKENIZER_DIR"]
    found = packing.Encoder(queries.rank_file()).encode(text)
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text).ids
    assert memoryview(found).cast("H").tolist() == want
