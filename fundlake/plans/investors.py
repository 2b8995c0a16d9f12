"""Investor holdings: pricing transactions at NAV, units held, value and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import exact_sum, month_start
from fundlake.functions.xirr import xirr_udf
from fundlake.operators.asof import asof_join
from fundlake.plans import sqltext as q
from fundlake.plans.cleaning import CLEAN_INVESTOR_TRANSACTIONS_SQL
from fundlake.plans.flows import PURCHASE_SQL, REDEMPTION_SQL, is_purchase, is_redemption, sum_where
from fundlake.plans.navstats import DAILY_NAV_SQL, MONTHLY_SCHEME_RETURNS_SQL, daily_nav

TXN = f"({CLEAN_INVESTOR_TRANSACTIONS_SQL}) t"

# Decimal places kept when summing units and holdings values exactly.
UNIT_SCALE = 12


def transaction_nav_asof(txns: DataFrame, fact_nav: DataFrame) -> DataFrame:
    """Price each cleaned transaction at its scheme's latest NAV on or before its date.

    ``nav_date``, ``nav`` and ``units = amount / nav`` are NULL when the date or
    code is missing or no earlier NAV exists.
    """
    points = daily_nav(fact_nav).select("amfi_code", F.col("date").alias("nav_date"), "nav")
    left = txns.select("investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr")
    priced = asof_join(left, points, "amfi_code", "transaction_date", "nav_date")
    return priced.select("investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr",
                         "nav_date", "nav", F.try_divide(F.col("amount_inr"), F.col("nav")).alias("units"))


TRANSACTION_NAV_ASOF_SQL = f"""
SELECT t.investor_id, t.amfi_code, t.transaction_date, t.transaction_type, t.amount_inr,
       d.date AS nav_date, d.nav, t.amount_inr / d.nav AS units
FROM {TXN} ASOF LEFT JOIN ({DAILY_NAV_SQL}) d
  ON t.amfi_code = d.amfi_code AND t.transaction_date >= d.date
"""


def investor_scheme_units(priced: DataFrame) -> DataFrame:
    """Units held and money invested and redeemed per (investor, scheme)."""
    signed_units = F.when(is_purchase(), F.col("units")).when(is_redemption(), -F.col("units"))
    return priced.groupBy("investor_id", "amfi_code").agg(
        F.coalesce(exact_sum(signed_units, UNIT_SCALE), F.lit(0.0)).alias("units"),
        sum_where(is_purchase()).alias("invested_inr"),
        sum_where(is_redemption()).alias("redeemed_inr"),
        F.count_if(F.col("units").isNull()).alias("n_unpriced"))


INVESTOR_SCHEME_UNITS_SQL = f"""
SELECT investor_id, amfi_code,
       coalesce({q.exact_sum(f'CASE WHEN {PURCHASE_SQL} THEN units WHEN {REDEMPTION_SQL} THEN -units END', 12)}, 0)
         AS units,
       coalesce({q.exact_sum(f'CASE WHEN {PURCHASE_SQL} THEN amount_inr END')}, 0) AS invested_inr,
       coalesce({q.exact_sum(f'CASE WHEN {REDEMPTION_SQL} THEN amount_inr END')}, 0) AS redeemed_inr,
       count(*) FILTER (WHERE units IS NULL) AS n_unpriced
FROM ({TRANSACTION_NAV_ASOF_SQL}) a GROUP BY 1, 2
"""


def latest_nav(fact_nav: DataFrame) -> DataFrame:
    """Each scheme's NAV on its latest dated NAV day: ``amfi_code, latest_nav``."""
    return daily_nav(fact_nav).groupBy("amfi_code").agg(F.max_by("nav", "date").alias("latest_nav"))


def investor_portfolio_value(units: DataFrame, fact_nav: DataFrame) -> DataFrame:
    """Current value of each investor's units at the latest NAVs, against net money put in.

    The per-scheme latest NAV has one row per scheme; Spark broadcasts it when
    its measured size allows and falls back to a shuffle join otherwise.
    """
    valued = units.where(F.col("investor_id").isNotNull()).join(latest_nav(fact_nav), "amfi_code", "left")
    value = F.col("units") * F.col("latest_nav")
    money = "decimal(38,6)"
    net = F.sum(F.col("invested_inr").cast(money)) - F.sum(F.col("redeemed_inr").cast(money))
    return valued.groupBy("investor_id").agg(
        F.coalesce(exact_sum(value, UNIT_SCALE), F.lit(0.0)).alias("current_value_inr"),
        net.cast("double").alias("net_invested_inr"),
        F.count_if(F.col("latest_nav").isNull()).alias("n_unvalued_schemes"))


INVESTOR_PORTFOLIO_VALUE_SQL = f"""
WITH u AS ({INVESTOR_SCHEME_UNITS_SQL}),
l AS (SELECT amfi_code, arg_max(nav, date) AS latest_nav FROM ({DAILY_NAV_SQL}) d GROUP BY 1)
SELECT u.investor_id, coalesce({q.exact_sum('u.units * l.latest_nav', 12)}, 0) AS current_value_inr,
       CAST(sum(CAST(u.invested_inr AS DECIMAL(38,6))) - sum(CAST(u.redeemed_inr AS DECIMAL(38,6))) AS DOUBLE)
         AS net_invested_inr,
       count(*) FILTER (WHERE l.latest_nav IS NULL) AS n_unvalued_schemes
FROM u LEFT JOIN l ON u.amfi_code = l.amfi_code WHERE u.investor_id IS NOT NULL GROUP BY 1
"""

# ------------------------------------------------------------------ XIRR


def investor_xirr(priced: DataFrame, portfolio_value: DataFrame, valuation_date) -> DataFrame:
    """Annualised money-weighted return per investor.

    Purchases are negative flows and redemptions positive, on their dates;
    the current value is a positive flow on ``valuation_date``.  Flows are
    first netted per (investor, day), so the series handed to the solver is
    bounded by the number of calendar days, however active the investor.
    The solver runs in Arrow batches on the executors.
    """
    sign = F.when(is_purchase(), -1.0).when(is_redemption(), 1.0)
    flows = (priced.where(F.col("investor_id").isNotNull() & F.col("transaction_date").isNotNull())
             .select("investor_id", F.col("transaction_date").alias("day"), (sign * F.col("amount_inr")).alias("flow"),
                     F.lit(1).alias("n")))
    terminal = (portfolio_value.select("investor_id", F.lit(valuation_date).cast("date").alias("day"),
                                       F.col("current_value_inr").alias("flow"), F.lit(1).alias("n"))
                if valuation_date is not None else None)
    all_flows = flows.unionByName(terminal) if terminal is not None else flows
    # Signs are judged on the individual flows, before same-day netting.
    per_day = all_flows.groupBy("investor_id", "day").agg(
        F.sum("flow").alias("flow"), F.sum("n").alias("n"),
        F.max(F.col("flow") > 0).alias("_pos"), F.max(F.col("flow") < 0).alias("_neg"))
    # Partitioned by investor with an explicit count: the series table is small
    # in bytes but costly to solve, so it must not be merged into a few tasks.
    spark = priced.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    series = per_day.repartition(tasks, "investor_id").groupBy("investor_id").agg(
        F.sum("n").alias("n_flows"), F.min("day").alias("_start"),
        F.max("_pos").alias("_pos"), F.max("_neg").alias("_neg"),
        F.collect_list(F.struct("day", "flow")).alias("_series"))
    days = F.transform("_series", lambda s: F.datediff(s["day"], F.col("_start")).cast("double"))
    amounts = F.transform("_series", lambda s: s["flow"])
    xirr = F.when(F.col("_pos") & F.col("_neg"), xirr_udf(days, amounts))
    return series.select("investor_id", "n_flows", xirr.alias("xirr"))


def scheme_month_summary(monthly_returns: DataFrame, txns: DataFrame) -> DataFrame:
    """One line per (scheme, month) with month-end NAV, monthly return and investor flows.

    A full outer join of the NAV side and the flow side, both first reduced to
    one row per scheme and month; missing sides give NULLs, and
    ``active_investors`` is 0 when the scheme had no transactions that month.
    """
    flows = (txns.where(F.col("amfi_code").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("amfi_code", month_start("transaction_date").alias("month"))
             .agg(sum_where(is_purchase()).alias("gross_inflow_inr"),
                  sum_where(is_redemption()).alias("redemptions_inr"),
                  F.countDistinct("investor_id").alias("_active"))
             .withColumn("net_flow_inr", F.col("gross_inflow_inr") - F.col("redemptions_inr")))
    navs = (monthly_returns.where(F.col("amfi_code").isNotNull() & F.col("month").isNotNull())
            .select("amfi_code", "month", "nav", "monthly_return"))
    return navs.join(flows, ["amfi_code", "month"], "full_outer").select(
        "amfi_code", "month", "nav", "monthly_return", "gross_inflow_inr", "redemptions_inr", "net_flow_inr",
        F.coalesce(F.col("_active"), F.lit(0)).cast("bigint").alias("active_investors"))


SCHEME_MONTH_SUMMARY_SQL = f"""
WITH f AS (SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
                  coalesce({q.exact_sum(f'CASE WHEN {PURCHASE_SQL} THEN amount_inr END')}, 0) AS g,
                  coalesce({q.exact_sum(f'CASE WHEN {REDEMPTION_SQL} THEN amount_inr END')}, 0) AS r,
                  count(DISTINCT investor_id) AS a
           FROM {TXN} WHERE amfi_code IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT * FROM ({MONTHLY_SCHEME_RETURNS_SQL}) x WHERE amfi_code IS NOT NULL AND month IS NOT NULL)
SELECT coalesce(m.amfi_code, f.amfi_code) AS amfi_code, coalesce(m.month, f.month) AS month, m.nav, m.monthly_return,
       f.g AS gross_inflow_inr, f.r AS redemptions_inr, f.g - f.r AS net_flow_inr, coalesce(f.a, 0) AS active_investors
FROM m FULL OUTER JOIN f ON m.amfi_code = f.amfi_code AND m.month = f.month
"""
