"""Investor-flow analytics over the cleaned transaction fact.

Everything here is a grouped aggregate, so Spark combines partial results on
each task before shuffling: a scheme or investor that holds a large share of
the transactions contributes one partial row per task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import exact_sum, month_start
from fundlake.operators.topk import top_k_per_group
from fundlake.plans import sqltext as q
from fundlake.plans.cleaning import CLEAN_FUND_MASTER_SQL, CLEAN_INVESTOR_TRANSACTIONS_SQL, PURCHASE_TYPES

TXN = f"({CLEAN_INVESTOR_TRANSACTIONS_SQL}) t"


def is_purchase(type_col: str = "transaction_type") -> Column:
    return F.col(type_col).isin(*PURCHASE_TYPES)


def is_redemption(type_col: str = "transaction_type") -> Column:
    return F.col(type_col) == "Redemption"


def sum_where(cond: Column, value: str = "amount_inr") -> Column:
    """Exact sum of ``value`` over rows meeting ``cond``; 0 when there are none."""
    return F.coalesce(exact_sum(F.when(cond, F.col(value))), F.lit(0.0))


def net_flows_by_scheme_month(txns: DataFrame) -> DataFrame:
    """Gross purchases, redemptions and net flow per (scheme, month)."""
    return (txns.groupBy("amfi_code", month_start("transaction_date").alias("month"))
            .agg(sum_where(is_purchase()).alias("gross_inflow_inr"),
                 sum_where(is_redemption()).alias("redemptions_inr"),
                 F.count(F.lit(1)).alias("n_transactions"))
            .select("amfi_code", "month", "gross_inflow_inr", "redemptions_inr",
                    (F.col("gross_inflow_inr") - F.col("redemptions_inr")).alias("net_flow_inr"),
                    "n_transactions"))


def _sum_where_sql(cond: str) -> str:
    return f"coalesce({q.exact_sum(f'CASE WHEN {cond} THEN amount_inr END')}, 0)"


PURCHASE_SQL = "transaction_type IN ('SIP', 'Lumpsum')"
REDEMPTION_SQL = "transaction_type = 'Redemption'"

NET_FLOWS_BY_SCHEME_MONTH_SQL = f"""
SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       {_sum_where_sql(PURCHASE_SQL)} AS gross_inflow_inr, {_sum_where_sql(REDEMPTION_SQL)} AS redemptions_inr,
       {_sum_where_sql(PURCHASE_SQL)} - {_sum_where_sql(REDEMPTION_SQL)} AS net_flow_inr, count(*) AS n_transactions
FROM {TXN} GROUP BY 1, 2
"""


def fund_house_inflow_share(txns: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Each fund house's share of the month's gross purchases.

    Purchases are first totalled per (scheme, month), so the join to the
    scheme dimension compares one row per scheme and month.  A code with two
    houses counts for each; unknown codes drop out.
    """
    per_scheme = (txns.where(is_purchase() & F.col("transaction_date").isNotNull())
                  .groupBy("amfi_code", month_start("transaction_date").alias("month"))
                  .agg(F.sum(F.col("amount_inr").cast("decimal(38,6)")).alias("_inflow")))
    houses = dim_fund.select("amfi_code", "fund_house").distinct()
    per_house = (per_scheme.join(houses, "amfi_code").groupBy("month", "fund_house")
                 .agg(F.sum("_inflow").alias("_inflow")))
    month_total = F.sum("_inflow").over(Window.partitionBy("month"))
    return per_house.select("month", "fund_house", F.col("_inflow").cast("double").alias("inflow_inr"),
                            (F.col("_inflow").cast("double") / month_total.cast("double") * 100).alias("share_pct"))


FUND_HOUSE_INFLOW_SHARE_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, h.fund_house,
                  sum(CAST(t.amount_inr AS DECIMAL(38,6))) AS inflow
           FROM {TXN} JOIN (SELECT DISTINCT amfi_code, fund_house FROM ({CLEAN_FUND_MASTER_SQL}) f) h
             ON t.amfi_code = h.amfi_code
           WHERE t.{PURCHASE_SQL} AND t.transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT month, fund_house, CAST(inflow AS DOUBLE) AS inflow_inr,
       CAST(inflow AS DOUBLE) / CAST(sum(inflow) OVER (PARTITION BY month) AS DOUBLE) * 100 AS share_pct
FROM p
"""


def state_tier_type_rollup(txns: DataFrame) -> DataFrame:
    """Counts and amounts rolled up over state, city tier and transaction type.

    ``level`` is the number of rolled-up columns (0 detail, 3 grand total), so
    NULL data values stay distinguishable from rolled-up NULLs.
    """
    gid = F.grouping_id("state", "city_tier", "transaction_type")
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3).cast("int")
    return (txns.rollup("state", "city_tier", "transaction_type")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("n_transactions"),
                 exact_sum("amount_inr").alias("total_amount"))
            .select("level", "state", "city_tier", "transaction_type", "n_transactions", "total_amount"))


STATE_TIER_TYPE_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(state, city_tier, transaction_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       state, city_tier, transaction_type, count(*) AS n_transactions, {q.exact_sum('amount_inr')} AS total_amount
FROM {TXN} GROUP BY ROLLUP (state, city_tier, transaction_type)
"""


def demographic_mix(txns: DataFrame) -> DataFrame:
    """Transactions, amounts and distinct investors by age group, gender and type."""
    return (txns.groupBy("age_group", "gender", "transaction_type")
            .agg(F.count(F.lit(1)).alias("n_transactions"), exact_sum("amount_inr").alias("total_amount"),
                 F.countDistinct("investor_id").alias("n_investors")))


DEMOGRAPHIC_MIX_SQL = f"""
SELECT age_group, gender, transaction_type, count(*) AS n_transactions, {q.exact_sum('amount_inr')} AS total_amount,
       count(DISTINCT investor_id) AS n_investors
FROM {TXN} GROUP BY 1, 2, 3
"""


def top_investors_per_state(txns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest purchasers in each state (ties by investor id)."""
    per_investor = (txns.where(is_purchase() & F.col("investor_id").isNotNull())
                    .groupBy("state", "investor_id").agg(exact_sum("amount_inr").alias("purchase_inr")))
    ranked = top_k_per_group(per_investor, ["state"],
                             [F.col("purchase_inr").desc(), F.col("investor_id").asc()], k)
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "investor_id", "purchase_inr")


TOP_INVESTORS_PER_STATE_SQL = f"""
WITH p AS (SELECT state, investor_id, {q.exact_sum('amount_inr')} AS purchase_inr FROM {TXN}
           WHERE {PURCHASE_SQL} AND investor_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY purchase_inr DESC, investor_id) AS rank FROM p)
SELECT state, CAST(rank AS INTEGER) AS rank, investor_id, purchase_inr FROM r WHERE rank <= 3
"""


def sip_below_minimum(txns: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """SIP instalments below the scheme's minimum SIP amount (smallest stated minimum)."""
    minimum = (dim_fund.where(F.col("min_sip_amount").isNotNull()).groupBy("amfi_code")
               .agg(F.min("min_sip_amount").alias("min_sip_amount")))
    sips = txns.where(F.col("transaction_type") == "SIP").select("investor_id", "amfi_code", "transaction_date",
                                                                  "amount_inr")
    return sips.join(minimum, "amfi_code").where(F.col("amount_inr") < F.col("min_sip_amount")).select(
        "investor_id", "amfi_code", "transaction_date", "amount_inr", "min_sip_amount")


SIP_BELOW_MINIMUM_SQL = f"""
SELECT t.investor_id, t.amfi_code, t.transaction_date, t.amount_inr, m.min_sip_amount
FROM {TXN} JOIN (SELECT amfi_code, min(min_sip_amount) AS min_sip_amount FROM ({CLEAN_FUND_MASTER_SQL}) f
                 WHERE min_sip_amount IS NOT NULL GROUP BY 1) m ON t.amfi_code = m.amfi_code
WHERE t.transaction_type = 'SIP' AND t.amount_inr < m.min_sip_amount
"""


def sip_lapse_detection(txns: DataFrame, min_months: int = 6, quiet_months: int = 3) -> DataFrame:
    """Investor-scheme SIPs that ran ``min_months`` or more months and then stopped.

    The data's last month is one scalar computed first; a pair lapses when its
    last SIP month is at least ``quiet_months`` months before it.
    """
    sips = (txns.where((F.col("transaction_type") == "SIP") & F.col("investor_id").isNotNull()
                       & F.col("amfi_code").isNotNull() & F.col("transaction_date").isNotNull())
            .select("investor_id", "amfi_code", month_start("transaction_date").alias("month")))
    last_month = sips.agg(F.max("month")).first()[0]
    if last_month is None:
        return txns.sparkSession.createDataFrame(
            [], "investor_id string, amfi_code bigint, first_sip_month date, last_sip_month date, sip_months bigint")
    per_pair = (sips.groupBy("investor_id", "amfi_code")
                .agg(F.min("month").alias("first_sip_month"), F.max("month").alias("last_sip_month"),
                     F.countDistinct("month").alias("sip_months")))
    cutoff = F.add_months(F.lit(last_month), -quiet_months)
    return per_pair.where((F.col("sip_months") >= min_months) & (F.col("last_sip_month") <= cutoff))


SIP_LAPSE_DETECTION_SQL = f"""
WITH s AS (SELECT investor_id, amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM {TXN}
           WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL AND amfi_code IS NOT NULL
             AND transaction_date IS NOT NULL),
p AS (SELECT investor_id, amfi_code, min(month) AS first_sip_month, max(month) AS last_sip_month,
             count(DISTINCT month) AS sip_months FROM s GROUP BY 1, 2)
SELECT * FROM p WHERE sip_months >= 6 AND last_sip_month <= (SELECT max(month) FROM s) - INTERVAL 3 MONTH
"""


def investor_cohort_retention(txns: DataFrame) -> DataFrame:
    """Active investors per (first-transaction-month cohort, months since).

    Transactions are first reduced to distinct (investor, month) pairs, so
    each investor's rows are bounded by the number of months before the
    window that finds the cohort.
    """
    active = (txns.where(F.col("investor_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("investor_id", month_start("transaction_date").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("investor_id"))
    with_cohort = active.withColumn("cohort_month", cohort)
    months_since = F.months_between("month", "cohort_month").cast("int")
    counts = (with_cohort.groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_investors")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_investors"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_investors", size.alias("cohort_size"))


INVESTOR_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT investor_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM {TXN}
           WHERE investor_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY investor_id) AS cohort_month FROM a),
g AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             count(*) AS active_investors FROM c GROUP BY 1, 2)
SELECT g.*, max(CASE WHEN months_since = 0 THEN active_investors END) OVER (PARTITION BY cohort_month) AS cohort_size
FROM g
"""


def redemption_ratio_by_scheme(txns: DataFrame) -> DataFrame:
    """Redemptions as a share of purchases per scheme."""
    per = txns.groupBy("amfi_code").agg(sum_where(is_purchase()).alias("purchases_inr"),
                                        sum_where(is_redemption()).alias("redemptions_inr"))
    return per.withColumn("redemption_ratio", F.when(F.col("purchases_inr") != 0,
                                                     F.col("redemptions_inr") / F.col("purchases_inr")))


REDEMPTION_RATIO_BY_SCHEME_SQL = f"""
WITH p AS (SELECT amfi_code, {_sum_where_sql(PURCHASE_SQL)} AS purchases_inr,
                  {_sum_where_sql(REDEMPTION_SQL)} AS redemptions_inr FROM {TXN} GROUP BY 1)
SELECT *, CASE WHEN purchases_inr <> 0 THEN redemptions_inr / purchases_inr END AS redemption_ratio FROM p
"""


def payment_mode_monthly(txns: DataFrame) -> DataFrame:
    """Monthly transaction count and amount per payment mode."""
    return (txns.groupBy(month_start("transaction_date").alias("month"), "payment_mode")
            .agg(F.count(F.lit(1)).alias("n_transactions"), exact_sum("amount_inr").alias("total_amount")))


PAYMENT_MODE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, payment_mode, count(*) AS n_transactions,
       {q.exact_sum('amount_inr')} AS total_amount FROM {TXN} GROUP BY 1, 2
"""


def kyc_pending_exposure(txns: DataFrame) -> DataFrame:
    """Money moved by investors with a pending identity check, per state, beside verified money."""
    per = txns.groupBy("state").agg(
        F.count_if(F.col("kyc_status") == "Pending").alias("pending_transactions"),
        sum_where(F.col("kyc_status") == "Pending").alias("pending_amount"),
        sum_where(F.col("kyc_status") == "Verified").alias("verified_amount"))
    total = F.col("pending_amount") + F.col("verified_amount")
    return per.withColumn("pending_share_pct", F.when(total != 0, F.col("pending_amount") / total * 100))


KYC_PENDING_EXPOSURE_SQL = f"""
WITH p AS (SELECT state, count(*) FILTER (WHERE kyc_status = 'Pending') AS pending_transactions,
                  {_sum_where_sql("kyc_status = 'Pending'")} AS pending_amount,
                  {_sum_where_sql("kyc_status = 'Verified'")} AS verified_amount FROM {TXN} GROUP BY 1)
SELECT *, CASE WHEN pending_amount + verified_amount <> 0
               THEN pending_amount / (pending_amount + verified_amount) * 100 END AS pending_share_pct FROM p
"""


def exact_distinct_investors_by_scheme(txns: DataFrame) -> DataFrame:
    """Exact number of distinct investors per scheme."""
    return txns.groupBy("amfi_code").agg(F.countDistinct("investor_id").alias("n_investors"))


EXACT_DISTINCT_INVESTORS_BY_SCHEME_SQL = f"""
SELECT amfi_code, count(DISTINCT investor_id) AS n_investors FROM {TXN} GROUP BY 1
"""


def approx_distinct_investors_by_scheme(txns: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct investors per scheme from a HyperLogLog++ sketch.

    The sketch is a fixed-size buffer per group (8192 registers at the default
    relative error of about 1.2%) that merges across tasks, so the cost does
    not grow with the number of investors; 5% is more than four standard
    errors away.
    """
    return txns.groupBy("amfi_code").agg(F.approx_count_distinct("investor_id", rsd).alias("n_investors_approx"))


def investor_activity_span(txns: DataFrame) -> DataFrame:
    """Each investor's first and last transaction dates, count and distinct schemes."""
    return (txns.where(F.col("investor_id").isNotNull()).groupBy("investor_id")
            .agg(F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_transactions"), F.countDistinct("amfi_code").alias("n_schemes")))


INVESTOR_ACTIVITY_SPAN_SQL = f"""
SELECT investor_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) AS n_transactions, count(DISTINCT amfi_code) AS n_schemes
FROM {TXN} WHERE investor_id IS NOT NULL GROUP BY 1
"""


def approx_amount_quantiles_by_type(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per transaction type.

    Each value returned is an amount that occurs in the group; the rank error
    is at most about 1 / ``accuracy`` of the group's size.
    """
    qs = F.percentile_approx("amount_inr", [0.5, 0.9, 0.99], accuracy)
    return (txns.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("transaction_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
