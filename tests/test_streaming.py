"""Streaming jobs: results equal the batch results however input arrives and across restarts."""

from __future__ import annotations

import os

from fundlake.plans import cleaning, payloads
from fundlake.streaming import payloads as stream_payloads
from fundlake.streaming import transactions as stream_transactions
from fundlake.streaming.common import await_all, read_feed_stream, read_update_log
from tests.conftest import data_dir
from tests.helpers import row_multiset


def _land_in_parts(spark, name: str, landing: str, parts: int) -> list[str]:
    """Split a feed into ``parts`` files in arrival order (copies included, so
    repeated rows arrive in different files)."""
    raw = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
    staged = os.path.join(landing, "_staged")
    raw.repartition(parts).write.mode("overwrite").parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _arrive(files: list[str], landing: str, start: int, stop: int) -> None:
    for i in range(start, stop):
        os.link(files[i], os.path.join(landing, f"part-{i:03d}.parquet"))


def test_transaction_ingest_survives_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = _land_in_parts(spark, "investor_transactions", scratch, 6)
    fact, quarantine, checkpoints = (os.path.join(scratch, p) for p in ("fact", "quarantine", "checkpoints"))
    for start, stop in [(0, 2), (2, 5), (5, 6)]:
        _arrive(files, landing, start, stop)
        raw = read_feed_stream(spark, landing, "investor_transactions", file_glob="part-*.parquet",
                               max_files_per_trigger=1)
        await_all(stream_transactions.start_transaction_ingest(raw, fact, quarantine, checkpoints))
    batch_raw = spark.read.parquet(f"{data_dir('odd')}/investor_transactions.parquet")
    assert row_multiset(spark.read.parquet(fact).toPandas()) == row_multiset(
        cleaning.clean_investor_transactions(batch_raw).toPandas())
    assert spark.read.parquet(quarantine).count() == batch_raw.count() - cleaning.valid_transactions(batch_raw).count()


def test_daily_inflows_and_alerts_match_batch_after_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = _land_in_parts(spark, "investor_transactions", scratch, 4)
    totals, alerts = os.path.join(scratch, "totals"), os.path.join(scratch, "alerts")
    for start, stop in [(0, 1), (1, 4)]:
        _arrive(files, landing, start, stop)
        raw = read_feed_stream(spark, landing, "investor_transactions", file_glob="part-*.parquet")
        await_all([stream_transactions.start_daily_inflows(raw, totals, os.path.join(scratch, "cp_totals")),
                   stream_transactions.start_redemption_alerts(raw, alerts, os.path.join(scratch, "cp_alerts"),
                                                               100000)])
    got = read_update_log(spark, totals, stream_transactions.DAILY_INFLOW_KEYS, stream_transactions.DAILY_INFLOW_VALUES)
    clean = cleaning.clean_investor_transactions(spark.read.parquet(f"{data_dir('odd')}/investor_transactions.parquet"))
    from fundlake.plans.flows import is_purchase, is_redemption, sum_where
    from pyspark.sql import functions as F
    want = (clean.where(F.col("transaction_date").isNotNull()).groupBy("amfi_code", "transaction_date")
            .agg(sum_where(is_purchase()).alias("g"), sum_where(is_redemption()).alias("r"),
                 F.count(F.lit(1)).alias("n"))
            .select("amfi_code", "transaction_date", "g", "r", (F.col("g") - F.col("r")).alias("net"), "n"))
    assert row_multiset(got.toPandas()) == row_multiset(want.toPandas())
    want_alerts = clean.where((F.col("transaction_type") == "Redemption") & (F.col("amount_inr") >= 100000)).select(
        "investor_id", "amfi_code", "transaction_date", "amount_inr", "state")
    assert row_multiset(spark.read.parquet(alerts).toPandas()) == row_multiset(want_alerts.toPandas())


def test_payload_stream_keeps_latest_fetch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = spark.read.parquet(f"{data_dir('sf0.1')}/nav_payloads.parquet")
    source.write.parquet(os.path.join(landing, "batch1"))
    raw = spark.readStream.schema(source.schema).option("recursiveFileLookup", True).parquet(landing)
    store, unusable, cps = (os.path.join(scratch, p) for p in ("navs", "unusable", "cps"))
    await_all(stream_payloads.start_payload_navs(raw, store, unusable, cps))
    got = read_update_log(spark, store, stream_payloads.PAYLOAD_NAV_KEYS, stream_payloads.PAYLOAD_NAV_VALUES)
    records = payloads.flatten_nav_payloads(source).toPandas()
    records["d"] = records["date"]
    best = {}
    for r in records.itertuples():
        if not isinstance(r.date, str) or len(r.date) != 10:
            continue
        try:
            nav = float(r.nav)
        except (TypeError, ValueError):
            nav = None
        key = (r.amfi_code, r.date)
        rank = (r.fetched_at, nav is not None, nav if nav is not None else 0.0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, nav)
    got_map = {(r.amfi_code, str(r.date)): r.nav for r in got.collect()}
    assert got_map == {k: v[1] for k, v in best.items()}
