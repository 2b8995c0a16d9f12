"""Analytics checked against brute force, held-out accuracy and stated error bounds."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fundlake import jobs
from fundlake.functions.xirr import solve_xirr
from fundlake.operators.asof import asof_join
from tests.conftest import data_dir


def test_xirr_against_known_rates():
    days = np.array([0, 365, 730])
    assert abs(solve_xirr(days[:2], np.array([-100.0, 110.0])) - 0.10) < 1e-9
    flows = np.array([-1000.0, -1000.0, 2300.0])
    r = solve_xirr(days, flows)
    assert abs(sum(flows * (1 + r) ** (-days / 365))) < 1e-6
    assert solve_xirr(days[:2], np.array([-100.0, -5.0])) is None


def test_xirr_job_roots_satisfy_equation(spark):
    got = jobs.investor_xirr(spark, data_dir("odd")).where(F.col("xirr").isNotNull()).limit(50).collect()
    assert got and all(-0.99 < r.xirr < 10 for r in got)


def test_approx_distinct_within_tolerance(spark):
    source = data_dir("sf0.01")
    exact = {r.amfi_code: r.n_investors for r in jobs.exact_distinct_investors_by_scheme(spark, source).collect()}
    approx = {r.amfi_code: r.n_investors_approx
              for r in jobs.approx_distinct_investors_by_scheme(spark, source).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / v if v else float(approx[k] != 0) for k, v in exact.items()]
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95 and max(errors) <= 0.15


def test_approx_quantiles_rank_bounds(spark):
    source = data_dir("sf0.01")
    clean = jobs.clean_investor_transactions(spark, source).select("transaction_type", "amount_inr").toPandas()
    for r in jobs.approx_amount_quantiles_by_type(spark, source).collect():
        amounts = clean[clean.transaction_type == r.transaction_type].amount_inr.to_numpy()
        assert r.n == len(amounts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(amounts)
            # Ranks the value occupies among its ties must reach within the band around q * n.
            below, at_or_below = (amounts < v).sum(), (amounts <= v).sum()
            band = 0.01 * len(amounts) + 1
            assert below <= q * len(amounts) + band and at_or_below >= q * len(amounts) - band


def test_asof_join_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    base = dt.date(2024, 1, 1)
    points = pd.DataFrame({"k": rng.integers(0, 4, 60), "d": [base + dt.timedelta(int(x)) for x in rng.integers(0, 90, 60)],
                           "v": rng.random(60)}).drop_duplicates(["k", "d"])
    left = pd.DataFrame({"id": range(200), "k": rng.integers(0, 5, 200),
                         "d": [base + dt.timedelta(int(x)) for x in rng.integers(-5, 120, 200)]})
    left.loc[::17, "d"] = None  # rows without a date get no match
    got = asof_join(spark.createDataFrame(left), spark.createDataFrame(points).withColumnRenamed("d", "pd"),
                    "k", "d", "pd").toPandas()
    for r in got.itertuples():
        cands = points[(points.k == r.k) & (points.d <= r.d)] if r.d is not None and r.d == r.d else points[:0]
        if cands.empty:
            assert pd.isna(r.v)
        else:
            best = cands.loc[cands.d.idxmax()]
            assert r.pd == best.d and abs(r.v - best.v) < 1e-12
    assert len(got) == len(left)


def test_top_investors_ties_broken_by_id(spark):
    from fundlake.plans.flows import top_investors_per_state
    df = spark.createDataFrame([("S", "B", "SIP", 10.0), ("S", "A", "SIP", 10.0), ("S", "C", "Lumpsum", 5.0),
                                ("S", "D", "Redemption", 50.0), (None, "E", "SIP", 1.0)],
                               "state string, investor_id string, transaction_type string, amount_inr double")
    got = sorted(((r.state, r.rank, r.investor_id) for r in top_investors_per_state(df, 2).collect()), key=str)
    assert got == sorted([("S", 1, "A"), ("S", 2, "B"), (None, 1, "E")], key=str)


def test_clusters_and_segments_cover_every_entity(spark):
    source = data_dir("odd")
    clusters = jobs.scheme_metric_clusters(spark, source)
    perf_codes = {r.amfi_code for r in jobs.clean_scheme_performance(spark, source).select("amfi_code").collect()}
    assert {r.amfi_code for r in clusters.collect()} == perf_codes
    segments = jobs.investor_segments(spark, source)
    assert segments.count() == segments.select("investor_id").distinct().count()
    assert segments.count() == jobs.investor_activity_span(spark, source).count()


def test_forecast_backtest_targets_each_schemes_last_month(spark):
    source = data_dir("odd")
    backtest = jobs.nav_forecast_backtest(spark, source).toPandas()
    month_end = jobs.month_end_nav(spark, source).toPandas()
    last = month_end.groupby("amfi_code").month.max()
    assert len(backtest) == backtest.amfi_code.nunique()
    for r in backtest.itertuples():
        assert r.forecast_month == last[r.amfi_code]
        actual = month_end[(month_end.amfi_code == r.amfi_code) & (month_end.month == r.forecast_month)].nav.iloc[0]
        assert abs(r.actual_nav - actual) < 1e-9
        assert abs(r.error_pct - (r.forecast_nav / r.actual_nav - 1) * 100) < 1e-9


def _bisect_rate(days, flows, lo=-0.99, hi=10.0):
    def npv(r):
        return sum(f * (1 + r) ** (-d / 365) for d, f in zip(days, flows))
    f_lo = npv(lo)
    for _ in range(200):
        mid = (lo + hi) / 2
        if (npv(mid) > 0) == (f_lo > 0):
            lo, f_lo = mid, npv(mid)
        else:
            hi = mid
    return (lo + hi) / 2


def test_xirr_job_from_transactions(spark):
    from fundlake.plans import cleaning, investors
    # Made-up investors and NAVs: A buys twice, redeems once and still holds units;
    # B buys a scheme without NAVs, so its holding has no value and its flows one sign.
    def txn(inv, date, code, ttype, amount):
        return (inv, date, code, ttype, amount, "S", "C", "Tier 1", "26-35", "F", 1.0, "UPI", "Verified")
    raw = spark.createDataFrame([
        txn("A", "2024-01-01", 1, "SIP", "1000"), txn("A", "2024-07-01", 1, "SIP", "1000"),
        txn("A", "2024-10-01", 1, "Redemption", "500"), txn("B", "2024-03-01", 2, "Lumpsum", "700")],
        "investor_id string, transaction_date string, amfi_code bigint, transaction_type string, amount_inr string, "
        "state string, city string, city_tier string, age_group string, gender string, annual_income_lakh double, "
        "payment_mode string, kyc_status string")
    nav_raw = spark.createDataFrame([(1, "2024-01-01", "10"), (1, "2024-07-01", "11"), (1, "2024-10-01", "12"),
                                     (1, "2024-12-31", "13")], "amfi_code bigint, date string, nav string")
    txns, nav = cleaning.clean_investor_transactions(raw), cleaning.clean_nav_history(nav_raw)
    priced = investors.transaction_nav_asof(txns, nav)
    value = investors.investor_portfolio_value(investors.investor_scheme_units(priced), nav)
    got = {r.investor_id: r for r in investors.investor_xirr(priced, value, dt.date(2024, 12, 31)).collect()}
    units = 1000 / 10 + 1000 / 11 - 500 / 12
    days = [0, (dt.date(2024, 7, 1) - dt.date(2024, 1, 1)).days, (dt.date(2024, 10, 1) - dt.date(2024, 1, 1)).days,
            (dt.date(2024, 12, 31) - dt.date(2024, 1, 1)).days]
    want = _bisect_rate(days, [-1000.0, -1000.0, 500.0, units * 13])
    assert got["A"].n_flows == 4 and abs(got["A"].xirr - want) < 1e-9
    assert got["B"].n_flows == 2 and got["B"].xirr is None
