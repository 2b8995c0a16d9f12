"""Streaming NAV payloads: latest known NAV per scheme and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import coerce_date, coerce_number
from fundlake.plans.payloads import flatten_nav_payloads, unusable_payloads
from fundlake.streaming.common import start_file_sink, start_update_log

PAYLOAD_NAV_KEYS = ("amfi_code", "date")
PAYLOAD_NAV_VALUES = ("nav", "fetched_at")


def payload_nav_updates(payloads: DataFrame) -> DataFrame:
    """Per (scheme, date), the record of the latest fetch; among records of one
    fetch, the largest parsed NAV, a NAV that does not parse losing."""
    records = flatten_nav_payloads(payloads)
    usable = (records.select("amfi_code", coerce_date("date").alias("date"), coerce_number("nav").alias("nav"),
                             "fetched_at")
              .where(F.col("date").isNotNull()))
    best = F.max(F.struct("fetched_at", F.col("nav").isNotNull().alias("_has"), "nav"))
    return (usable.groupBy("amfi_code", "date").agg(best.alias("_b"))
            .select("amfi_code", "date", F.col("_b.nav").alias("nav"), F.col("_b.fetched_at").alias("fetched_at")))


def start_payload_navs(payloads: DataFrame, store_path: str, unusable_path: str, checkpoint_dir: str,
                       available_now: bool = True) -> list:
    """Keep the latest NAVs in a keyed update log and report unusable payloads."""
    return [
        start_update_log(payload_nav_updates(payloads), store_path, f"{checkpoint_dir}/navs", available_now),
        start_file_sink(unusable_payloads(payloads), unusable_path, f"{checkpoint_dir}/unusable",
                        available_now=available_now),
    ]
