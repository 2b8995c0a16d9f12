"""What schemes and their investors did and earned: portfolio changes, peers, plans and exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import coerce_date, exact_sum, month_start
from fundlake.functions.xirr import xirr_udf
from fundlake.plans.flows import is_purchase, is_redemption
from fundlake.plans.holdings import holdings_sector_exposure
from fundlake.plans.investors import UNIT_SCALE, latest_nav
from fundlake.plans.navstats import daily_nav, month_end_nav


def _dated_holdings(holdings: DataFrame) -> DataFrame:
    day = coerce_date(F.col("portfolio_date").cast("string"))
    return holdings.withColumn("portfolio_date", day).where(F.col("portfolio_date").isNotNull())


def portfolio_changes(holdings: DataFrame) -> DataFrame:
    """What each scheme bought, sold, raised and cut from one reported portfolio to the next.

    A stock counts once per date, with its largest known weight.  Every holding is looked at
    from its own date and from the scheme's next one, so no self-join is needed.  A scheme's
    first date has nothing to compare with and gives no rows.
    """
    keys = ["amfi_code", "portfolio_date"]
    held = _dated_holdings(holdings).groupBy(*keys, "stock_symbol").agg(F.max("weight_pct").alias("weight"))
    order = Window.partitionBy("amfi_code").orderBy("portfolio_date")
    dates = held.select(*keys).distinct().withColumns(
        {"earlier": F.lag("portfolio_date").over(order), "later": F.lead("portfolio_date").over(order)})
    unknown = F.lit(None).cast("double")
    views = F.array(
        F.struct(F.col("portfolio_date").alias("day"), F.col("earlier").alias("previous_date"),
                 unknown.alias("before"), F.col("weight").alias("after"), F.lit(False).alias("was"), F.lit(True).alias("now")),
        F.struct(F.col("later").alias("day"), F.col("portfolio_date").alias("previous_date"),
                 F.col("weight").alias("before"), unknown.alias("after"), F.lit(True).alias("was"), F.lit(False).alias("now")))
    both = (held.join(dates, keys).select("amfi_code", "stock_symbol", F.inline(views))
            .where("day is not null and previous_date is not null")
            .groupBy("amfi_code", F.col("day").alias("portfolio_date"), "stock_symbol", "previous_date")
            .agg(F.max("before").alias("weight_before"), F.max("after").alias("weight_after"),
                 F.max("was").alias("was"), F.max("now").alias("now")))
    before, after = F.col("weight_before"), F.col("weight_after")
    change = (F.when(~F.col("was"), "NEW").when(~F.col("now"), "EXITED")
              .when(before.isNull() | after.isNull(), "UNKNOWN")
              .when(after > before, "INCREASED").when(after < before, "REDUCED").otherwise("UNCHANGED"))
    return both.withColumn("change", change).drop("was", "now")


def fund_consistency_scorecard(fact_nav: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Share of months in which a scheme's twelve-month return lies above its peers' median.

    Peers share style category and plan; the median includes the scheme itself.
    """
    navs = month_end_nav(fact_nav).select("amfi_code", "month", "nav")
    year_ago = navs.select("amfi_code", F.add_months("month", 12).alias("month"), F.col("nav").alias("base"))
    returns = navs.join(year_ago, ["amfi_code", "month"]).select(
        "amfi_code", "month", (F.col("nav") / F.col("base") - 1).alias("r"))
    peers = ["sub_category", "plan"]
    ranked = returns.join(dim_fund.select("amfi_code", *peers).distinct(), "amfi_code")
    medians = ranked.groupBy(*peers, "month").agg(F.median("r").alias("median"))
    ahead = F.count_if(F.col("r") > F.col("median"))
    return (ranked.join(medians, [*peers, "month"]).groupBy("amfi_code", *peers)
            .agg(F.count("*").alias("months_ranked"), ahead.alias("months_ahead"))
            .withColumn("ahead_pct", F.col("months_ahead") / F.col("months_ranked") * 100))


def sip_plan_outcomes(fact_nav: DataFrame, instalment_inr: float = 5000.0) -> DataFrame:
    """Worth today of a fixed monthly instalment into each scheme over its whole NAV history.

    Every calendar month with a NAV buys units on its first NAV date.  A scheme's flows are one
    per month, so its series is short however long the feed is.
    """
    daily = daily_nav(fact_nav)
    bought = daily.groupBy("amfi_code", month_start("date").alias("month")).agg(
        F.min("date").alias("day"), F.min_by("nav", "date").alias("nav"))
    plans = bought.groupBy("amfi_code").agg(
        F.count("*").alias("n_instalments"), F.sum(instalment_inr / F.col("nav")).alias("units"),
        F.min("day").alias("start"), F.collect_list("day").alias("paid"))
    last = daily.groupBy("amfi_code").agg(F.max("date").alias("as_of_date"), F.max_by("nav", "date").alias("nav"))
    # A scheme code can be missing; its rows form one series of their own.
    plans = plans.join(last.withColumnRenamed("amfi_code", "code"), F.col("amfi_code").eqNullSafe(F.col("code")))
    plans = plans.withColumn("value_inr", F.col("units") * F.col("nav"))
    days = F.transform(F.array_append("paid", F.col("as_of_date")), lambda day: F.datediff(day, F.col("start")).cast("double"))
    flows = F.array_append(F.transform("paid", lambda _: F.lit(-float(instalment_inr))), F.col("value_inr"))
    return plans.select(
        "amfi_code", "as_of_date", "n_instalments", (F.col("n_instalments") * float(instalment_inr)).alias("invested_inr"),
        "value_inr", F.when(F.col("as_of_date") > F.col("start"), xirr_udf(days, flows)).alias("xirr"))


def investor_sector_lookthrough(units: DataFrame, fact_nav: DataFrame, holdings: DataFrame,
                                min_units: float = 0.001) -> DataFrame:
    """Each investor's holdings looked through the schemes to the sectors of their stocks.

    ``units`` holds one row per investor and scheme.  Stocks without a sector, and schemes that
    report no weights, such as debt schemes, count under the sector NULL.
    """
    positions = (units.where(F.col("investor_id").isNotNull() & (F.col("units") > min_units))
                 .join(latest_nav(fact_nav), "amfi_code")
                 .select("investor_id", "amfi_code", (F.col("units") * F.col("latest_nav")).alias("value")))
    dated = _dated_holdings(holdings)
    latest = dated.groupBy("amfi_code").agg(F.max("portfolio_date").alias("portfolio_date"))
    weights = (holdings_sector_exposure(dated.join(latest, ["amfi_code", "portfolio_date"]))
               .where("weight_pct is not null").select("amfi_code", "sector", "weight_pct"))
    exposure = F.col("value") * F.coalesce("weight_pct", F.lit(100.0)) / 100
    # Every position becomes a row per sector.  Positions are spread by investor before that, while
    # they are few, and with an explicit count, as their small size would merge them into a few tasks.
    # The weights, a few sectors per scheme, come to them, so that the sums need no further shuffle.
    spark = units.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = (positions.repartition(tasks, "investor_id").join(F.broadcast(weights), "amfi_code", "left").groupBy("investor_id", "sector")
             .agg(exact_sum(exposure, UNIT_SCALE).alias("exposure_inr"), F.count("*").alias("n_schemes")))
    total = F.sum("exposure_inr").over(Window.partitionBy("investor_id"))
    return found.withColumn("share_pct", F.when(total != 0, F.col("exposure_inr") / total * 100)).select(
        "investor_id", "sector", "exposure_inr", "share_pct", "n_schemes")


def scheme_asset_bridge(priced: DataFrame, fact_nav: DataFrame) -> DataFrame:
    """Monthly change of the assets that investors hold in a scheme: flows and market gain.

    ``priced`` holds transactions with their units.  Both sides are reduced to scheme and month
    first, so the running totals pass over a short series.  Months without a NAV have no row;
    their flows count in the next month that has one.
    """
    def net(value: str, scale: int) -> F.Column:
        signed = F.when(is_purchase(), F.col(value)).when(is_redemption(), -F.col(value))
        return F.coalesce(exact_sum(signed, scale), F.lit(0.0))

    flows = (priced.where("units is not null").groupBy("amfi_code", month_start("transaction_date").alias("month"))
             .agg(net("units", UNIT_SCALE).alias("units"), net("amount_inr", 6).alias("flow")))
    months = month_end_nav(fact_nav).select("amfi_code", "month", "nav").join(flows, ["amfi_code", "month"], "full_outer")
    order = Window.partitionBy("amfi_code").orderBy("month")

    def running(value: str) -> F.Column:
        return F.sum(F.coalesce(value, F.lit(0.0))).over(order)

    held = (months.withColumns({"units_held": running("units"), "flows": running("flow")}).where("nav is not null")
            .withColumn("closing_inr", F.col("units_held") * F.col("nav")))
    held = held.withColumns({"opening_inr": F.lag("closing_inr", 1, 0.0).over(order),
                             "net_flow_inr": F.col("flows") - F.lag("flows", 1, 0.0).over(order)})
    gain = F.round(F.col("closing_inr") - F.col("opening_inr") - F.col("net_flow_inr"), 2)
    return held.select("amfi_code", "month", "opening_inr", "net_flow_inr", gain.alias("market_gain_inr"),
                       "closing_inr", "units_held")
