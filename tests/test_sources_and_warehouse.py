"""Sources, sinks and the warehouse: round trips, selective rewrites and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from fundlake import jobs
from fundlake.plans import payloads, publishing, warehouse
from fundlake.plans.quality import infer_column_types, profile_table
from fundlake.sources.csv_io import read_exported_csv, write_csv, write_csv_by_key
from fundlake.sources.tables import read_csv, read_table
from tests.conftest import data_dir
from tests.helpers import same_rows


def test_csv_export_reads_back_same_values(spark, scratch):
    df = spark.createDataFrame(
        [(1, " padded ", "", None, 1.5, dt.date(2024, 1, 2)), (2, 'quote "x", comma', "a", "b", None, None)],
        "k bigint, s string, e string, n string, x double, d date")
    path = os.path.join(scratch, "export")
    write_csv(df, path)
    write_csv(df, path)  # replacing an earlier export leaves one copy
    back = read_exported_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_by_key_rewrites_only_present_keys(spark, scratch):
    path = os.path.join(scratch, "by_scheme")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "scheme string, v bigint")
    write_csv_by_key(first, path, "scheme")
    write_csv_by_key(spark.createDataFrame([("a", 10)], "scheme string, v bigint"), path, "scheme")
    back = spark.read.option("header", True).csv(path)
    assert sorted((r.scheme, r.v) for r in back.collect()) == [("a", "10"), ("b", "2")]


def test_csv_feeds_are_found_with_and_without_a_number(spark, scratch):
    for folder, name in (("numbered", "02_nav_history.csv"), ("plain", "nav_history.csv")):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, name), "w") as out:
            out.write("nav,amfi_code,date\n12.5,101,2024-01-02\n")
        rows = read_table(spark, os.path.join(scratch, folder), "nav_history", fmt="csv").collect()
        assert [(r.amfi_code, r.date, float(r.nav)) for r in rows] == [(101, "2024-01-02", 12.5)]


def test_read_csv_nulls_missing_texts_and_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w") as f:
        f.write("nav,amfi_code,date\nN/A,1,2024-01-02\n 5,2,\n")
    df = read_csv(spark, path, "amfi_code bigint, date string, nav string")
    rows = sorted(df.collect(), key=lambda r: r.amfi_code)
    assert [(r.amfi_code, r.date, r.nav) for r in rows] == [(1, "2024-01-02", None), (2, None, " 5")]


def test_profile_matches_pandas(spark):
    source = data_dir("odd")
    raw = spark.read.parquet(f"{source}/investor_transactions.parquet")
    got = {r.column_name: (r.row_count, r.missing_count) for r in profile_table(raw, "t").collect()}
    pdf = pd.read_parquet(f"{source}/investor_transactions.parquet")
    missing = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    for col in pdf.columns:
        values = pdf[col]
        expect = int(values.isna().sum()) + (int(values.dropna().isin(missing).sum()) if values.dtype == object else 0)
        assert got[col] == (len(pdf), expect), col


def test_infer_column_types_rules(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "True", "x", None, " 2", "2024-01-02", "inf", 3)],
        "i string, f string, b string, t string, m string, pad string, d string, special string, n bigint")
    got = {r.column_name: r.inferred_type for r in infer_column_types(df, "t").collect()}
    assert got == {"i": "integer", "f": "float", "b": "boolean", "t": "text", "m": "float", "pad": "text",
                   "d": "text", "special": "float", "n": "integer"}


def test_payload_flatten_keeps_usable_records(spark):
    # Made-up download responses, some deliberately broken.
    rows = [
        ("s1", 1, dt.datetime(2025, 1, 1), '{"meta":{},"data":[{"date":"2024-01-02","nav":"N.A."},'
                                             '{"date":"2024-01-01"}],"status":"SUCCESS"}'),
        ("s1", 1, dt.datetime(2025, 1, 2), '{"data":[],"status":"ERROR"}'),
        ("s2", 2, dt.datetime(2025, 1, 3), '{"data":[{"date":"2024-01-0'),
        ("s3", 3, dt.datetime(2025, 1, 4), '{"status":"SUCCESS"}'),
        ("s4", 4, dt.datetime(2025, 1, 5), '{"data":[{"date":"2024-01-03","nav":12.3400}]}'),
        ("s5", 5, dt.datetime(2025, 1, 6), '{"data":[{"date":"2024-01-03","nav":"1"}]} more'),
        ("s6", 6, dt.datetime(2025, 1, 7), '{"data":[null]}'),
    ]
    df = spark.createDataFrame(rows, "scheme string, amfi_code bigint, fetched_at timestamp, payload string")
    flat = sorted((r.scheme, r.date, r.nav) for r in payloads.flatten_nav_payloads(df).collect())
    assert flat == [("s1", "2024-01-01", None), ("s1", "2024-01-02", "N.A."), ("s4", "2024-01-03", "12.3400")]
    assert sorted(r.scheme for r in payloads.unusable_payloads(df).collect()) == ["s2", "s3", "s5", "s6"]


def test_payload_merge_newest_fetch_wins_and_is_idempotent(spark, scratch):
    fact = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10.0), (1, dt.date(2024, 1, 1), 10.5),
                                  (1, dt.date(2024, 1, 2), 11.0), (1, None, 9.0), (2, dt.date(2024, 1, 1), 5.0)],
                                 "amfi_code bigint, date date, nav double")
    records = spark.createDataFrame([
        ("s", 1, dt.datetime(2025, 1, 1), "2024-01-01", "12"), ("s", 1, dt.datetime(2025, 2, 1), "2024-01-01", "13"),
        ("s", 1, dt.datetime(2025, 2, 1), "2024-01-03", "N.A."), ("s", 1, dt.datetime(2025, 2, 1), "bad", "1")],
        "scheme string, amfi_code bigint, fetched_at timestamp, date string, nav string")
    path = os.path.join(scratch, "fact_nav")
    payloads.store_nav_fact(fact, path)
    once = sorted((tuple(r) for r in payloads.upsert_stored_nav(records, path).collect()), key=str)
    twice = sorted((tuple(r) for r in payloads.upsert_stored_nav(records, path).collect()), key=str)
    assert once == twice
    assert once == sorted([
        (1, dt.date(2024, 1, 1), 13.0, "payload"), (1, dt.date(2024, 1, 2), 11.0, "history"),
        (1, None, 9.0, "history"), (2, dt.date(2024, 1, 1), 5.0, "history")], key=str)


def test_warehouse_rerun_leaves_same_tables(spark, scratch):
    source = data_dir("odd")
    first = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, source, scratch, "wh_test").collect()}
    second = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, source, scratch, "wh_test").collect()}
    assert first == second and len(first) == 11
    assert first["fact_nav"] == jobs.clean_nav_history(spark, source).count()
    audit = {r.table_name: r.row_count for r in warehouse.warehouse_row_count_audit(spark, "wh_test").collect()}
    assert audit == first
    dim_fund = spark.table("wh_test.dim_fund")
    assert dict(dim_fund.dtypes)["launch_date"] == "date"
    assert dim_fund.schema["expense_ratio_pct"].metadata["comment"]
    exported = read_exported_csv(spark, os.path.join(scratch, "exports", "clean_nav_history"),
                                 spark.table("wh_test.fact_nav").schema)
    assert exported.exceptAll(spark.table("wh_test.fact_nav")).count() == 0
    assert spark.table("wh_test.fact_nav").exceptAll(exported).count() == 0


def test_conform_keeps_unparsed_dates_as_text(spark):
    df = spark.createDataFrame([("Q3-2024", "A", 1.0, 2, 3)],
                               "date string, fund_house string, aum_lakh_crore double, aum_crore bigint, num_schemes bigint")
    out = warehouse.conform_table(df, "fact_aum")
    assert dict(out.dtypes)["date"] == "string"
    assert out.select(F.col("date")).first()[0] == "Q3-2024"


def test_warehouse_from_csv_feeds_matches_parquet_feeds(spark, scratch):
    source = data_dir("odd")
    csv_dir = os.path.join(scratch, "csv_feeds")
    from fundlake.schemas import RAW_FEEDS
    for feed in RAW_FEEDS:
        write_csv(spark.read.parquet(f"{source}/{feed}.parquet"), os.path.join(csv_dir, f"{feed}.csv"))
    from_csv = {r.table_name: r.row_count for r in warehouse.build_warehouse(
        spark, csv_dir, os.path.join(scratch, "wh_csv"), "wh_csv", fmt="csv").collect()}
    from_parquet = {r.table_name: r.row_count for r in warehouse.build_warehouse(
        spark, source, os.path.join(scratch, "wh_parquet"), "wh_parquet").collect()}
    # CSV cannot tell an empty text from a missing one, and empty texts are
    # missing values on reading; the NAV and transaction feeds hold both, so
    # compare the feeds whose cleaning does not depend on that distinction.
    for table in ("dim_fund", "fact_aum", "fact_sip_industry", "fact_folio_count", "fact_benchmark_indices"):
        assert from_csv[table] == from_parquet[table], table


def test_landing_writes_each_scheme_and_reports_unusable(spark, scratch):
    # Made-up landed responses for two schemes, one of them truncated.
    rows = [("s1", 1, dt.datetime(2025, 1, 1), '{"data":[{"date":"2024-01-02","nav":"10.5"}]}'),
            ("s2", 2, dt.datetime(2025, 1, 1), '{"data":[{"date":"2024-01-02","nav":"20.5"}]}'),
            ("s2", 2, dt.datetime(2025, 1, 2), '{"data":[{"date":"2024-')]
    df = spark.createDataFrame(rows, "scheme string, amfi_code bigint, fetched_at timestamp, payload string")
    flat = payloads.land_nav_payloads_by_scheme(df, scratch)
    assert flat.count() == 2
    assert sorted(d for d in os.listdir(os.path.join(scratch, "navs")) if d.startswith("scheme=")) == ["scheme=s1", "scheme=s2"]
    again = spark.createDataFrame(rows[:1], df.schema)
    payloads.land_nav_payloads_by_scheme(again, scratch)
    # Only scheme s1 was rewritten; s2's output from the first run stays.
    back = spark.read.option("header", True).csv(os.path.join(scratch, "navs"))
    assert sorted((r.scheme, r.nav) for r in back.collect()) == [("s1", "10.5"), ("s2", "20.5")]

    first = os.path.join(scratch, "first")
    payloads.land_nav_payloads_by_scheme(df, first)
    unusable = spark.read.parquet(os.path.join(first, "unusable")).collect()
    assert [(r.scheme, r.fetched_at) for r in unusable] == [("s2", dt.datetime(2025, 1, 2))]


def test_csv_by_key_spreads_a_hot_key_over_several_writers(spark, scratch):
    path = os.path.join(scratch, "hot")
    df = spark.range(2000).select(F.lit("hot").alias("scheme"), F.col("id").cast("string").alias("v"))
    # Adaptive execution would merge this tiny shuffle into one task; keep the
    # partitions apart so the test sees how a large hot key is split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv_by_key(df.repartition(4), path, "scheme", writers_per_key=4)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [f for f in os.listdir(os.path.join(path, "scheme=hot")) if f.startswith("part-")]
    assert len(parts) > 1
    assert spark.read.option("header", True).csv(path).count() == 2000


def test_stored_reports_and_dictionary_match_the_raw_feeds(spark, scratch):
    source = data_dir("sf0.001")
    warehouse.build_warehouse(spark, source, scratch, "wh_reports")
    stored = publishing.stored_reports(spark, "wh_reports")
    for name in ("transactions_by_state", "monthly_average_nav", "sip_growth", "negative_sharpe_funds"):
        assert same_rows(stored[name].toPandas(), getattr(jobs, name)(spark, source).toPandas()), name
    book = publishing.report_book(spark, "wh_reports")
    assert {r.report for r in book.select("report").distinct().collect()} <= set(stored)
    dictionary = publishing.data_dictionary(spark, "wh_reports").collect()
    assert len({r.table_description for r in dictionary}) == 11
    assert all(r.table_description and r.column_description for r in dictionary)
