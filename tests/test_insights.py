"""Scheme and investor insights on small inputs whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlake.plans import insights

JAN, FEB, MAR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
NAV = "amfi_code bigint, date date, nav double"


def test_portfolio_changes_names_every_kind_of_change(spark):
    rows = [(1, "2024-01-31", "A", 5.0), (1, "2024-01-31", "B", 4.0), (1, "2024-01-31", "C", 3.0), (1, "2024-01-31", "D", None),
            (1, "2024-03-31", "A", 6.0), (1, "2024-03-31", "A", 5.5), (1, "2024-03-31", "B", 3.0), (1, "2024-03-31", "D", 1.0),
            (1, "2024-03-31", "E", 2.0), (1, "soon", "F", 1.0), (2, "2024-01-31", "A", 9.0)]
    holdings = spark.createDataFrame(rows, "amfi_code bigint, portfolio_date string, stock_symbol string, weight_pct double")
    got = {r.stock_symbol: (r.portfolio_date, r.previous_date, r.weight_before, r.weight_after, r.change)
           for r in insights.portfolio_changes(holdings).collect()}
    assert got == {"A": (MAR, JAN, 5.0, 6.0, "INCREASED"), "B": (MAR, JAN, 4.0, 3.0, "REDUCED"),
                   "C": (MAR, JAN, 3.0, None, "EXITED"), "D": (MAR, JAN, None, 1.0, "UNKNOWN"), "E": (MAR, JAN, None, 2.0, "NEW")}


def test_scorecard_counts_months_above_the_peer_median(spark):
    later = dt.date(2025, 1, 31)
    navs = spark.createDataFrame([(c, d, v) for c, end in ((1, 12.0), (2, 11.0), (3, 10.0), (4, 15.0))
                                  for d, v in ((JAN, 10.0), (later, end))], NAV)
    funds = spark.createDataFrame([(1, "Large Cap", "Direct"), (1, "Large Cap", "Direct"), (2, "Large Cap", "Direct"),
                                   (3, "Large Cap", "Direct"), (4, "Liquid", "Direct")], "amfi_code bigint, sub_category string, plan string")
    got = {r.amfi_code: (r.months_ranked, r.months_ahead, r.ahead_pct)
           for r in insights.fund_consistency_scorecard(navs, funds).collect()}
    assert got == {1: (1, 1, 100.0), 2: (1, 0, 0.0), 3: (1, 0, 0.0), 4: (1, 0, 0.0)}


def test_instalments_buy_on_the_first_day_of_each_month(spark):
    navs = spark.createDataFrame([(1, dt.date(2023, 1, 2), 10.0), (1, dt.date(2023, 1, 20), 50.0), (1, dt.date(2024, 1, 2), 11.0),
                                  (2, dt.date(2024, 1, 2), 4.0), (None, dt.date(2024, 1, 2), 5.0)], NAV)
    got = {r.amfi_code: r for r in insights.sip_plan_outcomes(navs, 100.0).collect()}
    assert (got[1].n_instalments, got[1].invested_inr, got[1].as_of_date) == (2, 200.0, dt.date(2024, 1, 2))
    # 10 units bought at 10 are worth 110 after 365 days; the second instalment is worth itself.
    assert got[1].value_inr == pytest.approx(210) and got[1].xirr == pytest.approx(0.1)
    assert got[2].xirr is None and got[None].value_inr == pytest.approx(100)


def test_lookthrough_spreads_positions_over_sectors(spark):
    units = spark.createDataFrame([("i", 1, 10.0), ("i", 2, 5.0), ("i", 3, 7.0), ("j", 1, 0.0005), (None, 1, 3.0)],
                                  "investor_id string, amfi_code bigint, units double")
    navs = spark.createDataFrame([(1, JAN, 10.0), (2, JAN, 20.0)], NAV)
    holdings = spark.createDataFrame(
        [(1, "2023-12-31", "Old", 90.0, 1.0), (1, "2024-01-31", "Banks", 30.0, 1.0), (1, "2024-01-31", "Banks", 20.0, 1.0),
         (1, "2024-01-31", None, 40.0, 1.0)],
        "amfi_code bigint, portfolio_date string, sector string, weight_pct double, market_value_cr double")
    got = {(r.investor_id, r.sector): (r.exposure_inr, round(r.share_pct, 6), r.n_schemes)
           for r in insights.investor_sector_lookthrough(units, navs, holdings).collect()}
    # Scheme 1 is worth 100, half of it banks and 40 without a sector; scheme 2 reports no stocks; 3 has no NAV.
    assert got == {("i", "Banks"): (50.0, round(50 / 190 * 100, 6), 1), ("i", None): (140.0, round(140 / 190 * 100, 6), 2)}


def test_asset_bridge_carries_flows_over_months_without_nav(spark):
    navs = spark.createDataFrame([(1, JAN, 10.0), (1, MAR, 12.0), (2, JAN, 3.0)], NAV)
    priced = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5), "SIP", 100.0, 10.0), (1, dt.date(2024, 2, 5), "Lumpsum", 50.0, 5.0),
         (1, dt.date(2024, 3, 5), "Redemption", 24.0, 2.0), (1, dt.date(2024, 4, 5), "SIP", 99.0, 9.0),
         (1, dt.date(2024, 1, 5), "SIP", 100.0, None)],
        "amfi_code bigint, transaction_date date, transaction_type string, amount_inr double, units double")
    got = sorted(tuple(r) for r in insights.scheme_asset_bridge(priced, navs).collect())
    assert got == [(1, dt.date(2024, 1, 1), 0.0, 100.0, 0.0, 100.0, 10.0), (1, dt.date(2024, 3, 1), 100.0, 26.0, 30.0, 156.0, 13.0),
                   (2, dt.date(2024, 1, 1), 0.0, 0.0, 0.0, 0.0, 0.0)]
