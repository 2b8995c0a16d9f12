"""The subpackage's operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (decontaminate, jaccard_join, language_id, line_rules, manifest, mixing, packing, perplexity, sharding, simhash,
                          token_alignment, warc)
from fundlake.llm.selection import with_ids
from fundlake.session import new_run_dir

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """Byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and of which items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join.jaccard_groups(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of each document a mixture by source weights takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept; its source counts as its host."""
    return line_rules.apply_rules(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of near equal bytes."""
    docs = _table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_by_bytes(docs, SHARDS).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                                                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify documents by a model of those that the labels call good and not toxic."""
    trusted = with_ids(docs, labels.where("quality = 1 and coalesce(toxic, 0) = 0"), "doc_id")
    return perplexity.classify(docs, trusted)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    return quality(_table(spark, folder, "documents").select("doc_id", "lang", "text"), _table(spark, folder, "labels")).select(
        "doc_id", "lang", "perplexity", "max_perplexity", "kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as byte-pair ids in packed sequences of 2,048."""
    return packing.pack(_table(spark, folder, "documents"), rank_file())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and give one row per capture."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path, id_col="page_id", uri_col="url", payload_col="html")
    captures = warc.assemble(warc.read_records(spark, path, with_payload=False))

    def page(record: str) -> F.Column:
        return F.regexp_extract(record, "^<urn:capture:(.*):response>$", 1).cast("long")

    return captures.select(
        page("record_id").alias("page_id"),
        F.regexp_extract(F.col("metadata.payload").cast("string"), "payload-bytes: ([0-9]+)", 1).cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.when(F.col("response.refers_to").isNotNull(), page("response.refers_to")).alias("refers_to"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary align in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return token_alignment.score_links(_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                                       os.path.join(tokenizers, "piece_bpe_32k.model"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, and a check against it of a copy in which every fifth text is in lower case."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lower).otherwise(F.col("text"))
    built = manifest.build(_table(spark, folder, "documents"), fields, id_col="doc_id", group_col="source",
                           claimed=manifest.row_digest([*map(F.col, fields[:-1]), changed]))
    return manifest.prove(built, built.leaves).withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))
