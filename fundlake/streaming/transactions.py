"""Streaming transaction jobs: ingest into the fact, running daily inflows, redemption alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import SUM_DECIMAL
from fundlake.plans import sqltext as q
from fundlake.plans.cleaning import CLEAN_INVESTOR_TRANSACTIONS_SQL, TRANSACTION_COLUMNS, valid_transactions
from fundlake.plans.flows import PURCHASE_SQL, REDEMPTION_SQL, is_purchase, is_redemption
from fundlake.plans.quality import quarantine_bad_transactions
from fundlake.streaming.common import start_file_sink, start_update_log


def clean_transaction_stream(raw: DataFrame) -> DataFrame:
    """Stream of cleaned transactions, each distinct cleaned row once.

    The same coercion, normalisation and filters as the batch cleaning; the
    removal of repeats keeps every distinct cleaned row in the state store,
    so a copy is dropped however late it arrives.
    """
    return valid_transactions(raw).dropDuplicates(list(TRANSACTION_COLUMNS))


def start_transaction_ingest(raw: DataFrame, fact_path: str, quarantine_path: str, checkpoint_dir: str,
                             available_now: bool = True) -> list:
    """Append cleaned rows to the stored fact and rejected rows to the quarantine table."""
    return [
        start_file_sink(clean_transaction_stream(raw), fact_path, f"{checkpoint_dir}/fact",
                        available_now=available_now),
        start_file_sink(quarantine_bad_transactions(raw), quarantine_path, f"{checkpoint_dir}/quarantine",
                        available_now=available_now),
    ]


def _sum_where(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("amount_inr").cast(SUM_DECIMAL))), F.lit(0).cast(SUM_DECIMAL))


def daily_inflow_updates(raw: DataFrame) -> DataFrame:
    """Running purchases, redemptions and net flow per (scheme, transaction date).

    Late rows update the totals of their own date; the aggregate's state holds
    one row per scheme and day.
    """
    clean = clean_transaction_stream(raw).where(F.col("transaction_date").isNotNull())
    agg = clean.groupBy("amfi_code", "transaction_date").agg(
        _sum_where(is_purchase()).alias("_gross"), _sum_where(is_redemption()).alias("_red"),
        F.count(F.lit(1)).alias("n_transactions"))
    return agg.select("amfi_code", "transaction_date", F.col("_gross").cast("double").alias("gross_inflow_inr"),
                      F.col("_red").cast("double").alias("redemptions_inr"),
                      (F.col("_gross") - F.col("_red")).cast("double").alias("net_flow_inr"), "n_transactions")


DAILY_INFLOW_KEYS = ("amfi_code", "transaction_date")
DAILY_INFLOW_VALUES = ("gross_inflow_inr", "redemptions_inr", "net_flow_inr", "n_transactions")


def start_daily_inflows(raw: DataFrame, store_path: str, checkpoint: str, available_now: bool = True):
    return start_update_log(daily_inflow_updates(raw), store_path, checkpoint, available_now)


def large_redemption_alerts(raw: DataFrame, threshold_inr: float = 1_000_000) -> DataFrame:
    """Cleaned redemptions of at least ``threshold_inr``, each distinct cleaned row once.

    The threshold filter runs before the de-duplication, so the state only
    holds the large redemptions.
    """
    big = valid_transactions(raw).where(is_redemption() & (F.col("amount_inr") >= threshold_inr))
    return (big.dropDuplicates(list(TRANSACTION_COLUMNS))
            .select("investor_id", "amfi_code", "transaction_date", "amount_inr", "state"))


def start_redemption_alerts(raw: DataFrame, alerts_path: str, checkpoint: str, threshold_inr: float = 1_000_000,
                            available_now: bool = True):
    return start_file_sink(large_redemption_alerts(raw, threshold_inr), alerts_path, checkpoint,
                           available_now=available_now)


DAILY_SCHEME_INFLOWS_SQL = f"""
SELECT amfi_code, transaction_date,
       coalesce({q.exact_sum(f'CASE WHEN {PURCHASE_SQL} THEN amount_inr END')}, 0) AS gross_inflow_inr,
       coalesce({q.exact_sum(f'CASE WHEN {REDEMPTION_SQL} THEN amount_inr END')}, 0) AS redemptions_inr,
       coalesce({q.exact_sum(f'CASE WHEN {PURCHASE_SQL} THEN amount_inr END')}, 0)
         - coalesce({q.exact_sum(f'CASE WHEN {REDEMPTION_SQL} THEN amount_inr END')}, 0) AS net_flow_inr,
       count(*) AS n_transactions
FROM ({CLEAN_INVESTOR_TRANSACTIONS_SQL}) t WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

LARGE_REDEMPTION_ALERTS_SQL = f"""
SELECT investor_id, amfi_code, transaction_date, amount_inr, state FROM ({CLEAN_INVESTOR_TRANSACTIONS_SQL}) t
WHERE transaction_type = 'Redemption' AND amount_inr >= 1000000
"""
