"""Landed NAV download responses: flattening, per-scheme landing and merging into the NAV fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import coerce_date, coerce_number
from fundlake.session import work_root
from fundlake.sources.csv_io import write_csv_by_scheme

# Stored NAV fact that payload records are merged into.
STORED_NAV_SCHEMA = "amfi_code bigint, date date, nav double, source string, fetched_at timestamp"

# A usable payload is JSON whose member ``data`` is a list of objects; each
# object's members are read as text.
PAYLOAD_SCHEMA = "array<struct<data: array<map<string,string>>>>"
# A date or NAV given as a JSON number.  Parsing would drop its trailing zeros, so it is quoted first.
NUMBER_MEMBER = r'(?<!\\)("(?:date|nav)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
# Without these options the parser also takes single quotes and a bare NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RECORD_FIELDS = ("date", "nav")


def parse_payloads(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_records``: the payload's data list, NULL when the payload is not usable.

    The parser stops after the first value of a text.  As the only element of a list, a payload
    with anything behind it is invalid or no longer the only element.
    """
    exact = F.regexp_replace(payload_col, NUMBER_MEMBER, '$1"$2"')
    roots = F.from_json(F.concat(F.lit("["), exact, F.lit("]")), PAYLOAD_SCHEMA, STRICT_JSON)
    records = F.when(F.size(roots) == 1, F.get(roots, F.lit(0))["data"])
    return df.withColumn("_records", F.when(F.forall(records, lambda record: record.isNotNull()), records))


def flatten_nav_payloads(df: DataFrame, payload_col: str = "payload",
                         keep: tuple[str, ...] = ("scheme", "amfi_code", "fetched_at"),
                         fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """One row per record of each usable payload, with the payload row's ``keep``
    columns and each record's ``fields`` as text (NULL when absent).

    Unusable payloads give no rows; see ``unusable_payloads`` for the report.
    """
    parsed = parse_payloads(df, payload_col)
    rec = F.explode("_records").alias("_rec")
    return (parsed.select(*keep, rec).select(*keep, *[F.col("_rec")[f].alias(f) for f in fields]))


def unusable_payloads(df: DataFrame, payload_col: str = "payload",
                      keep: tuple[str, ...] = ("scheme", "fetched_at")) -> DataFrame:
    """Payload rows that are not valid JSON with a list of objects under ``data``."""
    return parse_payloads(df, payload_col).where(F.col("_records").isNull()).select(*keep)


def land_nav_payloads_by_scheme(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Flatten payloads and store one headed CSV output per scheme under ``out_dir/navs``.

    Only the schemes present in ``payloads`` are rewritten; other schemes'
    outputs stay.  Unusable payloads are reported by scheme and fetch time
    under ``out_dir/unusable`` instead of failing the run.
    """
    flat = flatten_nav_payloads(payloads)
    write_csv_by_scheme(flat, f"{out_dir}/navs")
    unusable_payloads(payloads).write.mode("overwrite").parquet(f"{out_dir}/unusable")
    return flat


def latest_payload_navs(records: DataFrame) -> DataFrame:
    """Usable payload records reduced to one NAV per (scheme, date).

    A record is usable when its date is a yyyy-MM-dd date and its NAV a number
    above 0; the latest fetch wins, ties going to the larger NAV.
    """
    usable = (records.select("amfi_code", coerce_date("date").alias("date"), coerce_number("nav").alias("nav"),
                             "fetched_at")
              .where(F.col("date").isNotNull() & (F.col("nav") > 0)))
    best = F.max(F.struct("fetched_at", "nav"))
    return usable.groupBy("amfi_code", "date").agg(best.alias("_b")).select(
        "amfi_code", "date", F.col("_b.nav").alias("nav"), F.col("_b.fetched_at").alias("fetched_at"))


def merge_payload_navs(fact_nav: DataFrame, records: DataFrame) -> DataFrame:
    """Merge downloaded records into the NAV fact, newest fetch winning per scheme and date.

    A record replaces every fact row of its scheme and date (``source`` =
    payload), unless the fact holds a later fetch for them already; at the
    same fetch time the larger NAV stays.  So the order in which fetches are
    merged doesn't matter.  All other fact rows stay unchanged, undated ones
    included.  A fact without ``source`` and ``fetched_at`` is all history.
    """
    for name, value in (("source", F.lit("history")), ("fetched_at", F.lit(None).cast("timestamp"))):
        fact_nav = fact_nav if name in fact_nav.columns else fact_nav.withColumn(name, value)
    keys = ["amfi_code", "date"]
    stored = (fact_nav.where(F.col("fetched_at").isNotNull()).groupBy(*keys)
              .agg(F.max(F.struct("fetched_at", "nav")).alias("_stored")))
    incoming = (latest_payload_navs(records).withColumn("source", F.lit("payload")).join(stored, keys, "left")
                .where(F.col("_stored").isNull() | (F.struct("fetched_at", "nav") > F.col("_stored"))).drop("_stored"))
    kept = fact_nav.select(*keys, "nav", "source", "fetched_at").join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming)


def upsert_stored_nav(records: DataFrame, table_path: str) -> DataFrame:
    """Merge records into the NAV fact stored at ``table_path`` (Parquet, partitioned by scheme).

    Only the schemes the records touch are read, merged and rewritten (dynamic
    partition overwrite); the merged rows are checkpointed first so the
    rewrite does not read the files it replaces.  Applying the same records
    again rewrites the same rows.
    """
    spark = records.sparkSession
    work_root(spark)
    stored = spark.read.schema(STORED_NAV_SCHEMA).parquet(table_path)
    touched = latest_payload_navs(records).select("amfi_code").distinct()
    current = stored.join(touched, "amfi_code", "left_semi")
    merged = merge_payload_navs(current, records).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("amfi_code")
     .parquet(table_path))
    return spark.read.schema(STORED_NAV_SCHEMA).parquet(table_path).select("amfi_code", "date", "nav", "source")


def store_nav_fact(fact_nav: DataFrame, table_path: str) -> None:
    """Store the NAV fact for merging: Parquet partitioned by scheme, every row from history."""
    (fact_nav.select("amfi_code", "date", "nav", F.lit("history").alias("source"),
                     F.lit(None).cast("timestamp").alias("fetched_at"))
     .repartition("amfi_code").write.mode("overwrite").partitionBy("amfi_code").parquet(table_path))
