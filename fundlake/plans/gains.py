"""Realised gains: redemptions matched first-in-first-out to the purchases that they sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.plans.flows import is_purchase, is_redemption

UNITS = "decimal(38,3)"


def realised_gains_fifo(priced: DataFrame) -> DataFrame:
    """Gain of every redemption per purchase day that it sells units of.

    ``priced`` are transactions with the NAV of their date (see ``transaction_nav_asof``).  Units are rounded half
    up to three decimals.  On a line of all units that an investor ever bought in a scheme, each purchase day and
    each redemption day takes up one stretch, in order of date; where two stretches overlap, the redemption
    sells those units.  Purchases of a day come before its redemptions.

    A holding never falls below zero: units sold beyond those held have no purchase, and later purchases don't
    pay for them.  The units sold in excess so far are the deepest shortfall of the running balance, which makes the
    matched part of every redemption a difference of running totals.

    A series is first summed per day, so it has one row per day at most, however active the investor.
    """
    units = F.round(F.col("amount_inr") / F.col("nav"), 3).cast(UNITS)
    series = ["investor_id", "amfi_code"]
    daily = (priced.where(F.col("investor_id").isNotNull() & F.col("nav").isNotNull())
             .groupBy(*series, F.col("transaction_date").alias("day"))
             .agg(F.max("nav").alias("nav"), F.coalesce(F.sum(F.when(is_purchase(), units)), F.lit(0)).cast(UNITS).alias("bought"),
                  F.coalesce(F.sum(F.when(is_redemption(), units)), F.lit(0)).cast(UNITS).alias("sold")))
    by_day = Window.partitionBy(*series).orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (daily.withColumn("bought_to", F.sum("bought").over(running).cast(UNITS))
              .withColumn("balance", (F.col("bought_to") - F.sum("sold").over(running)).cast(UNITS))
              .withColumn("excess_to", F.greatest(-F.min("balance").over(running), F.lit(0)).cast(UNITS))
              .withColumn("sold_to", (F.col("bought_to") - F.col("balance") - F.col("excess_to")).cast(UNITS))
              .withColumn("excess", (F.col("excess_to") - F.coalesce(F.lag("excess_to").over(by_day), F.lit(0))).cast(UNITS)))

    # Where each stretch ends.  The next end of either kind tells what a place on the line belongs to.
    nothing = F.lit(None).cast("struct<day:date,nav:double>")
    own = F.struct("day", "nav")
    ends = totals.select(*series, F.explode(F.array(
        F.struct((F.col("bought") > 0).alias("used"), F.col("bought_to").alias("at"), own.alias("purchase"), nothing.alias("redemption")),
        F.struct((F.col("sold") > F.col("excess")).alias("used"), F.col("sold_to").alias("at"), nothing.alias("purchase"), own.alias("redemption")),
    )).alias("end")).select(*series, "end.*").where("used")
    along = Window.partitionBy(*series).orderBy("at", F.col("purchase").isNull())
    onward = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    matched = ends.select(
        *series, (F.col("at") - F.coalesce(F.lag("at").over(along), F.lit(0))).alias("units"),
        F.first("purchase", ignorenulls=True).over(onward).alias("purchase"),
        F.first("redemption", ignorenulls=True).over(onward).alias("redemption")).where("units > 0 and purchase is not null and redemption is not null")
    unmatched = totals.where("excess > 0").select(*series, F.col("excess").alias("units"), nothing.alias("purchase"), own.alias("redemption"))
    number = F.col("units").cast("double")
    proceeds, cost = number * F.col("redemption.nav"), number * F.col("purchase.nav")
    return matched.select(*series, F.col("units").cast(UNITS).alias("units"), "purchase", "redemption").unionByName(unmatched).select(
        *series, F.col("redemption.day").alias("redemption_date"), F.col("purchase.day").alias("purchase_date"), number.alias("units"),
        proceeds.alias("proceeds_inr"), cost.alias("cost_inr"), (proceeds - cost).alias("gain_inr"),
        F.datediff("redemption.day", "purchase.day").alias("holding_days"))
