"""Hand-derived edge cases of the cleaning rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from fundlake.plans import cleaning
from fundlake.plans.quality import quarantine_bad_nav, quarantine_bad_transactions

D = dt.date


def test_nav_cleaning_order_of_steps(spark):
    raw = spark.createDataFrame([
        (1, "2024-01-01", None), (1, "2024-01-02", "10"), (1, "2024-01-02", "10.0"), (1, "2024-01-03", "abc"),
        (1, "2024-01-04", "0"), (1, "2024-01-05", None), (1, "2024-01-08", "12.5"), (1, "bad", "25"),
        (2, "2024-01-02", "NaN"), (2, "2024-01-03", "20"), (None, "2024-01-02", "5"),
    ], "amfi_code bigint, date string, nav string")
    got = sorted(((r.amfi_code, r.date, r.nav, None if r.daily_return is None else round(r.daily_return, 10))
                  for r in cleaning.clean_nav_history(raw).collect()), key=str)
    assert got == sorted([
        (1, D(2024, 1, 2), 10.0, None), (1, D(2024, 1, 3), 10.0, 0.0), (1, D(2024, 1, 8), 12.5, 0.25),
        (1, None, 25.0, 1.0), (2, D(2024, 1, 3), 20.0, None)], key=str)
    dim = cleaning.build_dim_date(cleaning.clean_nav_history(raw)).orderBy("date").collect()
    assert len(dim) == 7 and dim[0].date_id == 20240102 and dim[-1].date_id == 20240108
    assert {r.month_name for r in dim} == {"January"}
    assert [r.date.day for r in dim if not r.is_weekday] == [6, 7]


def test_nav_same_day_corrections_both_survive(spark):
    raw = spark.createDataFrame([(7, "2024-03-01", "11"), (7, "2024-03-01", "10"), (7, "2024-03-01", None),
                                 (7, "2024-03-02", "12")], "amfi_code bigint, date string, nav string")
    got = sorted(((r.date.day, r.nav, r.daily_return) for r in cleaning.clean_nav_history(raw).collect()), key=str)
    # Order within the day: 10, 11, then the missing NAV filled with 11.
    want = [(1, 10.0, None), (1, 11.0, 11 / 10 - 1), (1, 11.0, 0.0), (2, 12.0, 12 / 11 - 1)]
    assert got == sorted(want, key=str)


def test_nav_quarantine_lists_dropped_rows(spark):
    raw = spark.createDataFrame([
        (1, "2024-01-04", "0"), (1, "2024-01-04", "0"), (1, "2024-01-05", None), (1, "2024-01-08", "12.5"),
        (None, "2024-01-02", "5")], "amfi_code bigint, date string, nav string")
    got = sorted(((r.amfi_code, r.date, r.nav, r.reject_reason) for r in quarantine_bad_nav(raw).collect()), key=str)
    assert got == sorted([(1, "2024-01-04", "0", "not_positive"), (1, "2024-01-04", "0", "not_positive"),
                          (1, "2024-01-05", None, "not_positive"), (None, "2024-01-02", "5", "no_code")],
                         key=str)


TXN_SCHEMA = ("investor_id string, transaction_date string, amfi_code bigint, transaction_type string, "
              "amount_inr string, state string, city string, city_tier string, age_group string, gender string, "
              "annual_income_lakh double, payment_mode string, kyc_status string")


def _txn(date, ttype, amount, kyc):
    # A made-up investor; only date, type, amount and KYC vary between rows.
    return ("INV0000000001", date, 100001, ttype, amount, "Kerala", "Kochi", "Tier 2", "26-35", "F", 5.0, "UPI", kyc)


def test_transaction_cleaning_rules(spark):
    raw = spark.createDataFrame([
        _txn("2024-01-02", " sip ", "500", "verified"),
        _txn("2024-01-02", "SIP", "500.0", "VERIFIED"),
        _txn("bad", "\tLUMPSUM", "1e3", "pending"),
        _txn("2024-01-03", "redemption", "200", "Verified"),
        _txn("2024-01-03", "Redemption ", "-200", "Verified"),
        _txn("2024-01-03", "SIP", "1,000", "Verified"),
        _txn("2024-01-03", "Lump Sum", "100", "Verified"),
        _txn("2024-01-03", None, "100", "Verified"),
        _txn("2024-01-03", "SIP", "100", "Rejected"),
    ], TXN_SCHEMA)
    got = sorted(((r.transaction_date, r.transaction_type, r.amount_inr, r.kyc_status)
                  for r in cleaning.clean_investor_transactions(raw).collect()), key=str)
    assert got == sorted([(D(2024, 1, 2), "SIP", 500.0, "Verified"), (None, "Lumpsum", 1000.0, "Pending"),
                          (D(2024, 1, 3), "Redemption", 200.0, "Verified")], key=str)
    reasons = sorted((str(r.transaction_type), r.amount_inr, r.reject_reason)
                     for r in quarantine_bad_transactions(raw).collect())
    assert reasons == sorted([("Redemption ", "-200", "amount"), ("SIP", "1,000", "amount"),
                              ("Lump Sum", "100", "type"), ("None", "100", "type"), ("SIP", "100", "kyc")])
    # Every raw row is either rejected or passes the rules (before repeats are removed).
    assert cleaning.valid_transactions(raw).count() + quarantine_bad_transactions(raw).count() == raw.count()


def test_performance_flags(spark):
    raw = spark.createDataFrame([
        Row(amfi_code=1, expense_ratio_pct="0.1", sharpe_ratio="-0.01"),
        Row(amfi_code=2, expense_ratio_pct="2.5", sharpe_ratio="0"),
        Row(amfi_code=3, expense_ratio_pct="0.09", sharpe_ratio=None),
        Row(amfi_code=4, expense_ratio_pct="2.51", sharpe_ratio="abc"),
        Row(amfi_code=5, expense_ratio_pct=None, sharpe_ratio="1"),
        Row(amfi_code=6, expense_ratio_pct="abc", sharpe_ratio="1"),
    ])
    got = {r.amfi_code: (r.expense_ratio_flag, r.sharpe_flag)
           for r in cleaning.clean_scheme_performance(raw).collect()}
    assert got == {1: ("OK", "NEGATIVE"), 2: ("OK", "OK"), 3: ("CHECK", "OK"), 4: ("CHECK", "OK"),
                   5: ("CHECK", "OK"), 6: ("CHECK", "OK")}
    no_flags = cleaning.clean_scheme_performance(spark.createDataFrame([Row(amfi_code=1, alpha="1.5")]))
    assert no_flags.columns == ["amfi_code", "alpha"]


def test_date_columns_convert_only_when_all_parse(spark):
    raw = spark.createDataFrame([
        Row(month="2024-01", Trade_Date="2024-01-02", period="2024-01", monthly_total=5),
        Row(month=None, Trade_Date="soon", period="2024-02", monthly_total=6),
    ])
    got = cleaning.clean_supporting_table(raw).orderBy("monthly_total").collect()
    assert [r.month for r in got] == ["2024-01-01", None]
    assert [r.Trade_Date for r in got] == ["2024-01-02", "soon"]
    assert [r.period for r in got] == ["2024-01", "2024-02"]
    assert [r.monthly_total for r in got] == [5, 6]


def test_supporting_tables_remove_only_exact_repeats(spark):
    raw = spark.createDataFrame([("2024-03-31", "A", 1), ("2024-03-31", "A", 1), ("2024-03-31", "A ", 1),
                                 ("Q3-2024", "A", 2)], "date string, fund_house string, aum_crore bigint")
    got = sorted(tuple(r) for r in cleaning.clean_aum_by_fund_house(raw).collect())
    assert got == [("2024-03-31", "A", 1), ("2024-03-31", "A ", 1), ("Q3-2024", "A", 2)]


def test_empty_inputs(spark):
    empty_nav = spark.createDataFrame([], "amfi_code bigint, date string, nav string")
    assert cleaning.clean_nav_history(empty_nav).count() == 0
    assert cleaning.build_dim_date(cleaning.clean_nav_history(empty_nav)).count() == 0
    assert cleaning.clean_investor_transactions(spark.createDataFrame([], TXN_SCHEMA)).count() == 0


def test_unknown_columns_pass_through(spark):
    raw = spark.createDataFrame([(1, "2024-01-02", "10", "x")], "amfi_code bigint, date string, nav string, note string")
    assert cleaning.clean_nav_history(raw).columns == ["amfi_code", "date", "nav", "daily_return", "note"]
