"""CSV feeds and exports with odd texts.  All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlake.functions.columns import exact_sum
from fundlake.plans import arrivals, payloads, quality
from fundlake.sources.catalog import ensure_database, replace_table
from fundlake.sources.csv_io import read_exported_csv, write_csv

TEXTS = ['plain', ' outer blanks ', 'comma, "quoted"', 'two\nlines', 'cr\rlf\r\nend', 'é 漢字 😀', '"', '\\', 'back\\"slash', '\t', "'", 'NA ', '#x']
CODES = "amfi_code long, fund_house string, scheme_name string, expense_ratio_pct double"


def test_exports_with_line_breaks_read_back(spark, scratch):
    df = spark.createDataFrame([(i, text) for i, text in enumerate([*TEXTS, "", None])], "id long, text string")
    write_csv(df, f"{scratch}/export")
    assert sorted(read_exported_csv(spark, f"{scratch}/export", df.schema).collect()) == sorted(df.collect())


def test_large_exports_are_split_into_files(spark, scratch):
    write_csv(spark.range(600_000).coalesce(1), f"{scratch}/export")
    counts = spark.read.text(f"{scratch}/export").groupBy(F.input_file_name()).count().collect()
    # Every file has a header too.
    assert sorted(row[1] for row in counts) == [100_001, 250_001, 250_001]


def test_numbered_feeds_keep_every_value(spark, scratch):
    rows = [(i, text, text * 2, 0.1 + i) for i, text in enumerate(TEXTS)] + [(None, None, None, None), (None, "", "NaN", 1e-300), (0, "plain", "N/A", 0.1)]
    df = spark.createDataFrame(rows, CODES)
    # Columns stand in another order than declared.
    write_csv(df.select(*reversed(df.columns)), f"{scratch}/in/01_fund_master.csv")
    loaded = arrivals.load_csv_folder(spark, f"{scratch}/in", f"{scratch}/out", ["fund_master"])["fund_master"]
    missing = {"", "NaN", "N/A"}
    want = [tuple(None if value in missing else value for value in row) for row in rows]
    assert sorted(map(str, map(tuple, loaded.select(*df.columns).collect()))) == sorted(map(str, want))
    assert dict(loaded.dtypes)["amfi_code"] == "bigint" and dict(loaded.dtypes)["expense_ratio_pct"] == "double"
    found = {row.column_name: tuple(row)[2:] for row in arrivals.report_arrivals({"fund_master": loaded}).collect()}
    for k, name in enumerate(df.columns):
        values = [row[k] for row in want]
        assert found[name] == (len(rows), values.count(None), len(set(values) - {None}))


def test_tables_without_rows_are_reported(spark):
    found = arrivals.column_arrivals(spark.createDataFrame([], CODES), "none").collect()
    assert len(found) == 4 and all(tuple(row)[2:] == (0, 0, 0) for row in found)


def test_totals_of_tiny_and_huge_amounts(spark):
    amounts = spark.createDataFrame([("tiny", 1e-7), ("tiny", 2e-7), ("huge", 1e33), ("huge", 5.0), ("usual", 0.1), ("usual", 0.2), ("none", None)],
                                    "kind string, amount double")
    found = dict(amounts.groupBy("kind").agg(exact_sum("amount")).collect())
    assert found == {"tiny": pytest.approx(3e-7), "huge": 1e33, "usual": 0.3, "none": None}


def test_only_valid_json_is_usable(spark):
    good = '{"data":[{"date":"2024-01-01","nav":"1.5"}]}'
    rows = [(good,), (good.replace('"', "'"),), (good.replace('"1.5"', "NaN"),)]
    assert payloads.flatten_nav_payloads(spark.createDataFrame(rows, "payload string"), keep=()).count() == 1


def test_only_two_spellings_are_boolean(spark):
    df = spark.createDataFrame([("True", "true"), ("False", "False"), (None, "True")], "a string, b string")
    assert [row.inferred_type for row in quality.infer_column_types(df, "t").collect()] == ["boolean", "text"]


def test_a_table_can_be_replaced_while_it_is_read(spark, scratch):
    ensure_database(spark, "replacing", f"{scratch}/database")
    replace_table(spark.range(5), "replacing", "numbers", f"{scratch}/numbers", "first")
    reader = spark.table("replacing.numbers")
    replace_table(reader.select((F.col("id") + 10).alias("id")), "replacing", "numbers", f"{scratch}/numbers", "second")
    assert sorted(row.id for row in spark.table("replacing.numbers").collect()) == [10, 11, 12, 13, 14]
    with pytest.raises(Exception, match="no such number"):
        replace_table(spark.range(3).select(F.raise_error(F.lit("no such number")).cast("long").alias("id")), "replacing", "numbers", f"{scratch}/numbers")
    assert spark.table("replacing.numbers").count() == 5
    replace_table(spark.range(2).withColumn("more", F.lit("x")), "replacing", "numbers", f"{scratch}/numbers")
    assert spark.table("replacing.numbers").columns == ["id", "more"]
