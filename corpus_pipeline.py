"""Prepare a training corpus from the ``documents`` table, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns of
``documents``; the last returns packed token ids.  ``run`` writes each stage's result as Parquet in the
shared working folder and reads it back for the next, so a lost executor repeats one stage at most.

Every row is a document of its own, also if its ``doc_id`` is null or repeats another row's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import decontaminate, jaccard_join, mixing, packing, queries
from fundlake.llm.selection import numbered, with_ids
from fundlake.session import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps, with whatever columns they have."""
    read = ["doc_id", "lang", "text"]
    # The other columns travel as one, so that none can clash with a column of the classifier.
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{name}`") for name in docs.columns if name not in read])
    judged = queries.quality(docs.select(*read, others.alias("_others")), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where("kept").select(*[F.col(name if name in read else f"_others.`{name}`") for name in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near copies: texts that share at least 80 % of their five-word runs."""
    rows, row = numbered(docs)
    groups = jaccard_join.jaccard_groups(rows, id_col=row, size=5, min_percent=80)
    # The lowest doc_id is the first, whatever the order of the rows.
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", row))[row].alias(row))
    return with_ids(rows, first, row).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a significant share of benchmark passages."""
    rows, row = numbered(docs)
    found = decontaminate.contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=row)
    clean = found.where(~decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")))
    return with_ids(rows, clean, row).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mixture takes it."""
    rows, row = numbered(docs)
    copies = mixing.mix(rows, id_col=row).where("copies > 0").select(row, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return rows.join(copies.select(row), row).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed sequences of token ids."""
    return packing.pack(docs, queries.rank_file())


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
