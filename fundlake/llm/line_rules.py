"""Quality rules for documents: counts within a text, and lines that many documents share.

Lines are normalised and hashed, and the documents of a host that hold each line are counted.  A line
above the limit is boilerplate: it is removed everywhere but in the first document that has it.  A
document that keeps too few of its words is rejected as depleted.

Edge cases: null and empty texts have no words and fail the base rules; null is a host of its own;
a line that a document repeats counts once for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import work_root

SPACE = r"[\x20\x09-\x0D]+"
NO_SYMBOL = r"[^#*$%&|<>]+"


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts within each ``text`` that the base rules use, beside the other columns.

    ``n_words`` and ``word_chars`` count words and the code points in them, ``n_symbols`` characters that
    mark up or format text, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside three-word windows found twice or more.

    For the last, each window becomes its 64-bit hash and its place.  Once sorted, equal windows are
    neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.length(F.regexp_replace(text, NO_SYMBOL, "")).cast("long")}).drop("text")
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}).drop("_lines")
    docs = docs.withColumn("_windows", F.expr("""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
            (word, i) -> struct(xxhash64(word, _words[i + 1], _words[i + 2]) as hash, i as place)))""")).drop("_words")
    docs = docs.withColumn("_places", F.expr("""
        transform(filter(_windows, (window, i) -> window.hash = get(_windows, i - 1).hash
                                               or window.hash = get(_windows, i + 1).hash),
                  window -> window.place)""")).drop("_windows")
    return docs.withColumn("n_repeat_words", F.expr("""
        cast(size(array_union(array_union(_places, transform(_places, place -> place + 1)),
                              transform(_places, place -> place + 2))) as long)""")).drop("_places")


def depleted_documents(docs: DataFrame, *, max_documents: int = 2, keep_share: float = 0.5) -> DataFrame:
    """Ids of documents that lose more than ``1 - keep_share`` of their characters with shared lines.

    Takes ``id``, ``text`` and ``host``.  A line, compared without case and outer spaces, is removed if more
    than ``max_documents`` documents of a host hold it, however many documents the host has.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col("host").cast("string")), F.lit(""))
    line = F.lower(F.trim("line"))
    lines = (docs.select("id", host.alias("host"), F.explode(F.split("text", "\n")).alias("line"))
             .select("id", "host", F.xxhash64(line).alias("line"), F.length(line).alias("size")).where("size > 0")
             .groupBy("host", "line", "id").agg(F.sum("size").alias("size")).checkpoint())
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("id").alias("first"))
              .where(F.col("n") > max_documents).select("host", "line", "first"))
    removed = F.sum(F.when(F.col("first") != F.col("id"), F.col("size")).otherwise(0))
    return (lines.join(common, ["host", "line"], "left").groupBy("id").agg(F.sum("size").alias("all"), removed.alias("removed"))
            .where((F.col("all") - F.col("removed")) < F.col("all") * keep_share).select("id"))


def apply_rules(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Counts and verdict of every document: the id, the counts, ``base_failed`` and ``kept``."""
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    depleted = depleted_documents(docs).withColumn("depleted", F.lit(True))
    # Stored, so that a later filter on a count can't be pushed down and repeat the work on the text.
    counted = text_counts(docs.drop("host")).checkpoint().withColumn("base_failed", (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent))
    return counted.join(depleted, "id", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("depleted").isNull()).alias("kept"))
