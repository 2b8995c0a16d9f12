"""Cleaning pipelines: one per raw feed, plus the calendar dimension.

Each pipeline takes the raw DataFrame and returns the cleaned one.  The order
of steps is part of the result (a forward fill before a filter differs from a
filter before a fill), so each function documents it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import (
    coerce_date,
    coerce_number,
    map_labels,
    negative_flag,
    normalize_label,
    range_flag,
)
from fundlake.operators.dates import (
    calendar_attributes,
    convert_date_columns,
    convertible_date_columns,
    date_spine,
)
from fundlake.operators.dedup import bring_equal_rows_together, drop_duplicate_rows
from fundlake.operators.filters import keep_positive
from fundlake.operators.timeseries import forward_fill, period_return
from fundlake.plans import sqltext as q

# Allowed transaction types and identity-check states after normalisation, and
# the one label the normalised spelling maps to a different form.
TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption")
PURCHASE_TYPES = ("SIP", "Lumpsum")
KYC_STATUSES = ("Verified", "Pending")
TYPE_LABELS = {"Sip": "SIP"}

# The stated metrics of scheme performance that arrive as text.
PERFORMANCE_METRICS = (
    "return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct",
    "alpha", "beta", "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct",
    "max_drawdown_pct", "expense_ratio_pct",
)

TRANSACTION_COLUMNS = (
    "investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr",
    "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh",
    "payment_mode", "kyc_status",
)

# ---------------------------------------------------------------- NAV history


def _nav_order() -> list[Column]:
    # Date ascending with bad dates last, then the NAV as reported (before the
    # fill) ascending with missing last: a total order once repeats are gone.
    return [F.col("date").asc_nulls_last(), F.col("_nav_reported").asc_nulls_last()]


def nav_fill_states(raw: DataFrame) -> DataFrame:
    """Coerced, de-duplicated NAV rows with the forward-filled NAV.

    Steps: coerce date and NAV; drop rows without a scheme code; remove rows
    equal in all coerced columns; within each scheme, in date then reported-NAV
    order, fill a missing NAV from the last known one.  Keeps the reported NAV
    in ``_nav_reported``.  Nothing is filtered on the NAV yet.
    """
    coerced = raw.withColumns({"date": coerce_date("date"), "nav": coerce_number("nav")})
    deduped = drop_duplicate_rows(coerced.where(F.col("amfi_code").isNotNull()))
    w = Window.partitionBy("amfi_code").orderBy(*_nav_order())
    return (deduped.withColumnRenamed("nav", "_nav_reported")
            .withColumn("nav", forward_fill("_nav_reported", w)))


def clean_nav_history(raw: DataFrame) -> DataFrame:
    """Cleaned daily NAV: ``amfi_code, date, nav, daily_return``.

    After the fill (see ``nav_fill_states``) only rows with NAV > 0 stay, and
    the daily return is the NAV over the previous kept row's NAV minus 1 in the
    same order, so a return spans any dropped rows.  Rows with a bad date stay
    (NULL date, ordered last); same-day rows with different NAVs both stay.
    """
    w = Window.partitionBy("amfi_code").orderBy(*_nav_order())
    extra = [c for c in raw.columns if c not in ("amfi_code", "date", "nav")]
    kept = keep_positive(nav_fill_states(raw), "nav")
    return kept.select("amfi_code", "date", "nav", period_return("nav", w).alias("daily_return"), *extra)


CLEAN_NAV_HISTORY_SQL = f"""
WITH coerced AS (
  SELECT amfi_code, {q.date('date')} AS date, {q.number('nav')} AS nav
  FROM nav_history WHERE amfi_code IS NOT NULL),
dedup AS (SELECT DISTINCT * FROM coerced),
filled AS (
  SELECT amfi_code, date, nav AS nav_reported,
         last_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date ASC NULLS LAST,
           nav ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
  FROM dedup),
kept AS (SELECT * FROM filled WHERE nav > 0)
SELECT amfi_code, date, nav,
       nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date ASC NULLS LAST, nav_reported ASC NULLS LAST) - 1
         AS daily_return
FROM kept
"""

# ------------------------------------------------------- investor transactions


def normalize_transactions(raw: DataFrame) -> DataFrame:
    """Coerce date and amount and normalise the type and KYC labels; no filtering."""
    return raw.withColumns({
        "transaction_date": coerce_date("transaction_date"),
        "amount_inr": coerce_number("amount_inr"),
        "transaction_type": map_labels(normalize_label("transaction_type"), TYPE_LABELS),
        "kyc_status": normalize_label("kyc_status"),
    })


def transaction_reject_reason(type_col: Column, amount_col: Column, kyc_col: Column) -> Column:
    """The first cleaning rule a normalised transaction fails, or NULL when it passes.

    ``type``: the type is missing or not SIP, Lumpsum or Redemption; ``amount``:
    the amount is missing or not above 0; ``kyc``: KYC is not Verified or Pending.
    """
    return (F.when(~F.coalesce(type_col.isin(*TRANSACTION_TYPES), F.lit(False)), F.lit("type"))
            .when(~F.coalesce(amount_col > 0, F.lit(False)), F.lit("amount"))
            .when(~F.coalesce(kyc_col.isin(*KYC_STATUSES), F.lit(False)), F.lit("kyc")))


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Normalised transactions that pass every rule, repeats still included."""
    norm = normalize_transactions(raw)
    reason = transaction_reject_reason(F.col("transaction_type"), F.col("amount_inr"), F.col("kyc_status"))
    return norm.where(reason.isNull())


def clean_investor_transactions(raw: DataFrame) -> DataFrame:
    """Cleaned transactions: coerce, normalise, keep valid rows, then remove repeats.

    Bad dates become NULL and the row stays.  Removing repeats comes last, so
    rows that differ only in spelling (`` SIP `` and ``SIP``, ``5000`` and
    ``5000.0``) collapse into one.
    """
    return drop_duplicate_rows(bring_equal_rows_together(valid_transactions(raw)))


def _transactions_normalized_sql(source: str = "investor_transactions") -> str:
    return f"""
  SELECT investor_id, {q.date('transaction_date')} AS transaction_date, amfi_code,
         CASE WHEN {q.label('transaction_type')} = 'Sip' THEN 'SIP' ELSE {q.label('transaction_type')} END
           AS transaction_type,
         {q.number('amount_inr')} AS amount_inr, state, city, city_tier, age_group, gender,
         annual_income_lakh, payment_mode, {q.label('kyc_status')} AS kyc_status
  FROM {source}"""


VALID_TRANSACTIONS_SQL = f"""
SELECT * FROM ({_transactions_normalized_sql()}) n
WHERE transaction_type IN ('SIP', 'Lumpsum', 'Redemption') AND amount_inr > 0
  AND kyc_status IN ('Verified', 'Pending')
"""

CLEAN_INVESTOR_TRANSACTIONS_SQL = f"SELECT DISTINCT * FROM ({VALID_TRANSACTIONS_SQL}) v"

# ---------------------------------------------------------- scheme performance


def clean_scheme_performance(raw: DataFrame) -> DataFrame:
    """Coerce the stated metrics present, add the two flags, then remove repeats.

    ``expense_ratio_flag``: OK within 0.1-2.5 inclusive, else CHECK (missing is
    CHECK).  ``sharpe_flag``: NEGATIVE below 0, else OK (missing is OK).  Each
    flag is added only when its source column exists.  No row is dropped
    except repeats.
    """
    present = [c for c in PERFORMANCE_METRICS if c in raw.columns]
    out = raw.withColumns({c: coerce_number(c) for c in present})
    if "expense_ratio_pct" in out.columns:
        out = out.withColumn("expense_ratio_flag", range_flag("expense_ratio_pct", 0.1, 2.5))
    if "sharpe_ratio" in out.columns:
        out = out.withColumn("sharpe_flag", negative_flag("sharpe_ratio"))
    return drop_duplicate_rows(out)


CLEAN_SCHEME_PERFORMANCE_SQL = f"""
WITH c AS (
  SELECT amfi_code, scheme_name, fund_house, category, plan,
         {q.number('return_1yr_pct')} AS return_1yr_pct, {q.number('return_3yr_pct')} AS return_3yr_pct,
         {q.number('return_5yr_pct')} AS return_5yr_pct, {q.number('benchmark_3yr_pct')} AS benchmark_3yr_pct,
         {q.number('alpha')} AS alpha, {q.number('beta')} AS beta, {q.number('sharpe_ratio')} AS sharpe_ratio,
         {q.number('sortino_ratio')} AS sortino_ratio, {q.number('std_dev_ann_pct')} AS std_dev_ann_pct,
         {q.number('max_drawdown_pct')} AS max_drawdown_pct, aum_crore,
         {q.number('expense_ratio_pct')} AS expense_ratio_pct, morningstar_rating, risk_grade
  FROM scheme_performance)
SELECT DISTINCT *,
       CASE WHEN expense_ratio_pct BETWEEN 0.1 AND 2.5 THEN 'OK' ELSE 'CHECK' END AS expense_ratio_flag,
       CASE WHEN sharpe_ratio < 0 THEN 'NEGATIVE' ELSE 'OK' END AS sharpe_flag
FROM c
"""

# ------------------------------------------------------- supporting tables


def clean_fund_master(raw: DataFrame) -> DataFrame:
    """The scheme dimension: exact repeated rows removed, nothing else changed."""
    return drop_duplicate_rows(raw)


def clean_supporting_table(raw: DataFrame, parse_dates: bool = True) -> DataFrame:
    """Remove exact repeats, then convert date-like text columns that fully parse.

    A column is converted (to yyyy-MM-dd text, yyyy-MM meaning the first of
    the month) only when every non-NULL value parses; otherwise it stays
    exactly as given.  Other columns pass unchanged.
    """
    deduped = drop_duplicate_rows(raw)
    if not parse_dates:
        return deduped
    # Removing repeats leaves the set of values unchanged, so the check reads
    # the raw feed (one single-row aggregate) and the conversion follows the dedup.
    return convert_date_columns(deduped, convertible_date_columns(raw))


def clean_aum_by_fund_house(raw: DataFrame) -> DataFrame:
    return clean_supporting_table(raw)


def clean_monthly_sip_inflows(raw: DataFrame) -> DataFrame:
    return clean_supporting_table(raw)


def clean_category_inflows(raw: DataFrame) -> DataFrame:
    return clean_supporting_table(raw)


def clean_industry_folio_count(raw: DataFrame) -> DataFrame:
    return clean_supporting_table(raw)


def clean_portfolio_holdings(raw: DataFrame) -> DataFrame:
    return clean_supporting_table(raw)


def clean_benchmark_indices(raw: DataFrame) -> DataFrame:
    return clean_supporting_table(raw)


CLEAN_FUND_MASTER_SQL = "SELECT DISTINCT * FROM fund_master"

CLEAN_AUM_BY_FUND_HOUSE_SQL = f"""
SELECT {q.convert_when_all_parse('aum_by_fund_house', 'date')} AS date, fund_house, aum_lakh_crore,
       aum_crore, num_schemes
FROM (SELECT DISTINCT * FROM aum_by_fund_house) d
"""

CLEAN_MONTHLY_SIP_INFLOWS_SQL = f"""
SELECT {q.convert_when_all_parse('monthly_sip_inflows', 'month')} AS month, sip_inflow_crore,
       active_sip_accounts_crore, new_sip_accounts_lakh, sip_aum_lakh_crore, yoy_growth_pct
FROM (SELECT DISTINCT * FROM monthly_sip_inflows) d
"""

CLEAN_CATEGORY_INFLOWS_SQL = f"""
SELECT {q.convert_when_all_parse('category_inflows', 'month')} AS month, category, net_inflow_crore
FROM (SELECT DISTINCT * FROM category_inflows) d
"""

CLEAN_INDUSTRY_FOLIO_COUNT_SQL = f"""
SELECT {q.convert_when_all_parse('industry_folio_count', 'month')} AS month, total_folios_crore,
       equity_folios_crore, debt_folios_crore, hybrid_folios_crore, others_folios_crore
FROM (SELECT DISTINCT * FROM industry_folio_count) d
"""

CLEAN_PORTFOLIO_HOLDINGS_SQL = f"""
SELECT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
       {q.convert_when_all_parse('portfolio_holdings', 'portfolio_date')} AS portfolio_date
FROM (SELECT DISTINCT * FROM portfolio_holdings) d
"""

CLEAN_BENCHMARK_INDICES_SQL = f"""
SELECT {q.convert_when_all_parse('benchmark_indices', 'date')} AS date, index_name, close_value
FROM (SELECT DISTINCT * FROM benchmark_indices) d
"""

# ------------------------------------------------------------ calendar


def build_dim_date(fact_nav: DataFrame) -> DataFrame:
    """Calendar spanning the cleaned NAV dates, one row per day, no gaps.

    Empty when the NAV fact has no dates.  Other facts' dates play no part.
    """
    return calendar_attributes(date_spine(fact_nav, "date"), "date")


BUILD_DIM_DATE_SQL = f"""
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM ({CLEAN_NAV_HISTORY_SQL}) n),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL)
SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name,
       CAST(quarter(date) AS INTEGER) AS quarter, isodow(date) <= 5 AS is_weekday
FROM s
"""
