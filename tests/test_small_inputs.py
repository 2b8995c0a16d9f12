"""Small inputs, made up for these tests, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlake import jobs
from fundlake.functions.columns import coerce_date, coerce_number, mean_value
from fundlake.plans import payloads
from tests.conftest import data_dir


def test_line_break_after_a_number_or_date_is_not_accepted(spark):
    row = spark.createDataFrame([("5000\n", "2024-01-02\n")], "n string, d string").select(coerce_number("n"), coerce_date("d")).first()
    assert tuple(row) == (None, None)


def test_mean_keeps_small_digits(spark):
    df = spark.createDataFrame([(0.0000001,), (0.0000003,)], "nav double")
    assert df.agg(mean_value("nav")).first()[0] == pytest.approx(2e-7)


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 1, 0)])
def test_newest_fetch_wins_in_any_order(spark, order):
    day = dt.date(2024, 1, 2)
    fact = spark.createDataFrame([(1, day, 11.0), (1, None, 10.0), (2, day, 20.0)], "amfi_code long, date date, nav double")
    fetches = [(1, "2024-01-02", "12", dt.datetime(2024, 2, 1)), (1, "2024-01-02", "13", dt.datetime(2024, 3, 1))]
    for k in order:
        fact = payloads.merge_payload_navs(fact, spark.createDataFrame([fetches[k]], "amfi_code long, date string, nav string, fetched_at timestamp"))
    assert {(r.amfi_code, r.date, r.nav, r.source) for r in fact.collect()} == {
        (1, day, 13.0, "payload"), (1, None, 10.0, "history"), (2, day, 20.0, "history")}


def test_stream_reads_a_feed_of_several_files(spark, scratch):
    source = data_dir("sf0.001")
    whole = jobs.large_redemption_alerts_stream(spark, source)
    spark.read.parquet(f"{source}/investor_transactions.parquet").repartition(3).write.parquet(f"{scratch}/investor_transactions.parquet")
    parts = jobs.large_redemption_alerts_stream(spark, scratch)
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
