"""The warehouse's standing reports over the cleaned tables.

Each takes cleaned DataFrames (``dim_fund``, ``fact_nav``, ``fact_transactions``,
...) and returns the report.  Money and NAV totals are exact decimal sums, so a
report does not change with the number of tasks that computed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import coerce_month, mean_value, exact_sum, month_key
from fundlake.plans import sqltext as q
from fundlake.plans.cleaning import (
    CLEAN_AUM_BY_FUND_HOUSE_SQL,
    CLEAN_FUND_MASTER_SQL,
    CLEAN_INVESTOR_TRANSACTIONS_SQL,
    CLEAN_MONTHLY_SIP_INFLOWS_SQL,
    CLEAN_NAV_HISTORY_SQL,
    CLEAN_SCHEME_PERFORMANCE_SQL,
)


def top_fund_houses_by_aum(fact_aum: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fund houses with the highest peak AUM over all dates.

    Houses are grouped exactly as written; ties are broken by name.
    """
    return (fact_aum.groupBy("fund_house").agg(F.max("aum_crore").alias("max_aum"))
            .orderBy(F.col("max_aum").desc_nulls_last(), F.col("fund_house").asc_nulls_last())
            .limit(n))


TOP_FUND_HOUSES_BY_AUM_SQL = f"""
SELECT fund_house, max(aum_crore) AS max_aum FROM ({CLEAN_AUM_BY_FUND_HOUSE_SQL}) a
GROUP BY fund_house ORDER BY max_aum DESC NULLS LAST, fund_house ASC NULLS LAST LIMIT 5
"""


def monthly_average_nav(fact_nav: DataFrame) -> DataFrame:
    """Mean NAV per (yyyy-MM month, scheme), filled values and same-day ties included.

    Rows with no date form their own NULL month.  Ordered by month.
    """
    return (fact_nav.groupBy(month_key("date").alias("month"), "amfi_code")
            .agg(mean_value("nav").alias("avg_nav"))
            .orderBy(F.col("month").asc_nulls_last()))


MONTHLY_AVERAGE_NAV_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, amfi_code, {q.mean_value('nav')} AS avg_nav
FROM ({CLEAN_NAV_HISTORY_SQL}) n GROUP BY 1, 2 ORDER BY 1 NULLS LAST
"""


def sip_growth(fact_sip_industry: DataFrame) -> DataFrame:
    """Industry SIP inflow with its published year-on-year growth, in month order."""
    return (fact_sip_industry.select(coerce_month("month").alias("month"), "sip_inflow_crore", "yoy_growth_pct")
            .orderBy(F.col("month").asc_nulls_last()))


SIP_GROWTH_SQL = f"""
SELECT {q.month('month')} AS month, sip_inflow_crore, yoy_growth_pct
FROM ({CLEAN_MONTHLY_SIP_INFLOWS_SQL}) s ORDER BY 1 NULLS LAST
"""


def transactions_by_state(fact_transactions: DataFrame) -> DataFrame:
    """Count and total amount of transactions per state, largest amount first."""
    return (fact_transactions.groupBy("state")
            .agg(F.count(F.lit(1)).alias("total_transactions"), exact_sum("amount_inr").alias("total_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last()))


TRANSACTIONS_BY_STATE_SQL = f"""
SELECT state, count(*) AS total_transactions, {q.exact_sum('amount_inr')} AS total_amount
FROM ({CLEAN_INVESTOR_TRANSACTIONS_SQL}) t GROUP BY state ORDER BY total_amount DESC NULLS LAST
"""


def low_expense_funds(dim_fund: DataFrame, below: float = 1.0) -> DataFrame:
    """Schemes with an expense ratio strictly below ``below`` percent, cheapest first."""
    return (dim_fund.where(F.col("expense_ratio_pct") < below)
            .select("scheme_name", "fund_house", "expense_ratio_pct")
            .orderBy(F.col("expense_ratio_pct").asc()))


LOW_EXPENSE_FUNDS_SQL = f"""
SELECT scheme_name, fund_house, expense_ratio_pct FROM ({CLEAN_FUND_MASTER_SQL}) f
WHERE expense_ratio_pct < 1 ORDER BY expense_ratio_pct
"""


def top_funds_by_return(fact_performance: DataFrame, dim_fund: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` joined schemes with the highest stated three-year return.

    The name comes from the scheme master; ties are broken by code, then name.
    """
    perf = fact_performance.select("amfi_code", "return_3yr_pct")
    dim = dim_fund.select("amfi_code", "scheme_name")
    return (perf.join(dim, "amfi_code")
            .orderBy(F.col("return_3yr_pct").desc_nulls_last(), F.col("amfi_code").asc(),
                     F.col("scheme_name").asc_nulls_last())
            .limit(n).select("scheme_name", "return_3yr_pct"))


TOP_FUNDS_BY_RETURN_SQL = f"""
SELECT f.scheme_name, p.return_3yr_pct
FROM ({CLEAN_SCHEME_PERFORMANCE_SQL}) p JOIN ({CLEAN_FUND_MASTER_SQL}) f ON p.amfi_code = f.amfi_code
ORDER BY p.return_3yr_pct DESC NULLS LAST, p.amfi_code, f.scheme_name NULLS LAST LIMIT 5
"""


def negative_sharpe_funds(fact_performance: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Joined schemes whose stated Sharpe ratio is below 0, named from the master."""
    perf = fact_performance.where(F.col("sharpe_ratio") < 0).select("amfi_code", "sharpe_ratio")
    return perf.join(dim_fund.select("amfi_code", "scheme_name"), "amfi_code").select("scheme_name", "sharpe_ratio")


NEGATIVE_SHARPE_FUNDS_SQL = f"""
SELECT f.scheme_name, p.sharpe_ratio
FROM ({CLEAN_SCHEME_PERFORMANCE_SQL}) p JOIN ({CLEAN_FUND_MASTER_SQL}) f ON p.amfi_code = f.amfi_code
WHERE p.sharpe_ratio < 0
"""


def amount_by_transaction_type(fact_transactions: DataFrame) -> DataFrame:
    """Total amount per transaction type."""
    return fact_transactions.groupBy("transaction_type").agg(exact_sum("amount_inr").alias("total_amount"))


AMOUNT_BY_TRANSACTION_TYPE_SQL = f"""
SELECT transaction_type, {q.exact_sum('amount_inr')} AS total_amount
FROM ({CLEAN_INVESTOR_TRANSACTIONS_SQL}) t GROUP BY 1
"""


def funds_per_category(dim_fund: DataFrame) -> DataFrame:
    """Scheme rows per asset category (Direct and Regular plans count separately)."""
    return dim_fund.groupBy("category").agg(F.count(F.lit(1)).alias("total_funds"))


FUNDS_PER_CATEGORY_SQL = f"""
SELECT category, count(*) AS total_funds FROM ({CLEAN_FUND_MASTER_SQL}) f GROUP BY 1
"""


def average_nav_by_fund(fact_nav: DataFrame) -> DataFrame:
    """Mean NAV per scheme over its whole history, highest first."""
    return (fact_nav.groupBy("amfi_code").agg(mean_value("nav").alias("average_nav"))
            .orderBy(F.col("average_nav").desc_nulls_last()))


AVERAGE_NAV_BY_FUND_SQL = f"""
SELECT amfi_code, {q.mean_value('nav')} AS average_nav FROM ({CLEAN_NAV_HISTORY_SQL}) n
GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""
