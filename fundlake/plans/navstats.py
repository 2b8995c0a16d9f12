"""NAV and benchmark analytics: month-end prices, returns, risk and relative performance.

A scheme's NAV on a date is the mean of its cleaned rows on that date (a
late correction leaves two rows).  Series windows are keyed by scheme; after
the cleaning has removed repeats a scheme holds at most one row per calendar
day and correction, so a window partition stays bounded by the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import coerce_date, mean_value, month_start
from fundlake.operators.dates import weekdays_before
from fundlake.operators.timeseries import period_return, running_max
from fundlake.plans import sqltext as q
from fundlake.plans.cleaning import CLEAN_BENCHMARK_INDICES_SQL, CLEAN_FUND_MASTER_SQL, CLEAN_NAV_HISTORY_SQL

NAV = f"({CLEAN_NAV_HISTORY_SQL}) n"
DAILY_NAV_SQL = (f"SELECT amfi_code, date, {q.mean_value('nav')} AS nav FROM {NAV} "
                 f"WHERE date IS NOT NULL GROUP BY 1, 2")


def daily_nav(fact_nav: DataFrame) -> DataFrame:
    """One NAV per (scheme, date): the mean of that date's cleaned rows; undated rows ignored."""
    return (fact_nav.where(F.col("date").isNotNull()).groupBy("amfi_code", "date")
            .agg(mean_value("nav").alias("nav")))


def month_end_nav(fact_nav: DataFrame) -> DataFrame:
    """Each scheme's NAV on the last date with a NAV in every calendar month."""
    # One NAV per scheme and date, so the latest date names exactly one NAV.
    return (daily_nav(fact_nav).groupBy("amfi_code", month_start("date").alias("month"))
            .agg(F.max("date").alias("month_end_date"), F.max_by("nav", "date").alias("nav")))


MONTH_END_NAV_SQL = f"""
SELECT amfi_code, CAST(date_trunc('month', date) AS DATE) AS month, max(date) AS month_end_date,
       arg_max(nav, date) AS nav
FROM ({DAILY_NAV_SQL}) d GROUP BY 1, 2
"""


def monthly_scheme_returns(month_end: DataFrame) -> DataFrame:
    """Month-on-month return from month-end NAVs; NULL when the previous month has no NAV."""
    w = Window.partitionBy("amfi_code").orderBy("month")
    prev_month, prev_nav = F.lag("month").over(w), F.lag("nav").over(w)
    ret = F.when(prev_month == F.add_months("month", -1), F.try_divide(F.col("nav"), prev_nav) - 1)
    return month_end.select("amfi_code", "month", "nav", ret.alias("monthly_return"))


MONTHLY_SCHEME_RETURNS_SQL = f"""
WITH m AS ({MONTH_END_NAV_SQL}),
l AS (SELECT *, lag(month) OVER w AS pm, lag(nav) OVER w AS pn FROM m
      WINDOW w AS (PARTITION BY amfi_code ORDER BY month))
SELECT amfi_code, month, nav, CASE WHEN pm = month - INTERVAL 1 MONTH THEN nav / pn - 1 END AS monthly_return FROM l
"""


def trailing_point_returns(fact_nav: DataFrame) -> DataFrame:
    """One-year and annualised three-year point-to-point returns as of each scheme's latest NAV.

    The base of a horizon of h days is the NAV on the latest date on or
    before the as-of date minus h days.
    """
    d = daily_nav(fact_nav)
    latest = d.groupBy("amfi_code").agg(F.max("date").alias("as_of_date"), F.max_by("nav", "date").alias("nav_as_of"))

    def base(days: int):
        # Rows after the horizon get no ordering value, and max_by skips them.
        cond = F.col("date") <= F.date_sub(F.col("as_of_date"), days)
        return F.max_by(F.when(cond, F.col("nav")), F.when(cond, F.col("date")))

    bases = (d.join(latest, "amfi_code").groupBy("amfi_code", "as_of_date", "nav_as_of")
             .agg(base(365).alias("_b1"), base(1095).alias("_b3")))
    return bases.select(
        "amfi_code", "as_of_date", "nav_as_of",
        ((F.col("nav_as_of") / F.col("_b1") - 1) * 100).alias("return_1yr_pct"),
        ((F.pow(F.col("nav_as_of") / F.col("_b3"), F.lit(1.0 / 3.0)) - 1) * 100).alias("return_3yr_pct"))


TRAILING_POINT_RETURNS_SQL = f"""
WITH d AS ({DAILY_NAV_SQL}),
l AS (SELECT amfi_code, max(date) AS as_of_date, arg_max(nav, date) AS nav_as_of FROM d GROUP BY 1),
b AS (SELECT l.amfi_code, l.as_of_date, l.nav_as_of,
             arg_max(d.nav, d.date) FILTER (WHERE d.date <= l.as_of_date - INTERVAL 365 DAY) AS b1,
             arg_max(d.nav, d.date) FILTER (WHERE d.date <= l.as_of_date - INTERVAL 1095 DAY) AS b3
      FROM l JOIN d ON d.amfi_code = l.amfi_code GROUP BY 1, 2, 3)
SELECT amfi_code, as_of_date, nav_as_of, (nav_as_of / b1 - 1) * 100 AS return_1yr_pct,
       (pow(nav_as_of / b3, 1.0 / 3) - 1) * 100 AS return_3yr_pct FROM b
"""


def _returns(fact_nav: DataFrame) -> DataFrame:
    return fact_nav.where(F.col("date").isNotNull() & F.col("daily_return").isNotNull())


def annualized_volatility(fact_nav: DataFrame, periods_per_year: int = 250) -> DataFrame:
    """Sample standard deviation of daily returns, annualised, in percent."""
    return _returns(fact_nav).groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("n_returns"),
        (F.stddev_samp("daily_return") * math.sqrt(periods_per_year) * 100).alias("std_dev_ann_pct"))


ANNUALIZED_VOLATILITY_SQL = f"""
SELECT amfi_code, count(*) AS n_returns, stddev_samp(daily_return) * sqrt(250) * 100 AS std_dev_ann_pct
FROM {NAV} WHERE date IS NOT NULL AND daily_return IS NOT NULL GROUP BY 1
"""


def max_drawdown_from_nav(fact_nav: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each scheme's NAV, in percent (0 if it never falls)."""
    w = Window.partitionBy("amfi_code").orderBy("date")
    drawdown = F.col("nav") / running_max("nav", w) - 1
    return (daily_nav(fact_nav).withColumn("_dd", drawdown).groupBy("amfi_code")
            .agg((F.min("_dd") * 100).alias("max_drawdown_pct")))


MAX_DRAWDOWN_FROM_NAV_SQL = f"""
WITH d AS ({DAILY_NAV_SQL}),
r AS (SELECT amfi_code, nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM d)
SELECT amfi_code, min(dd) * 100 AS max_drawdown_pct FROM r GROUP BY 1
"""


def sharpe_from_nav(fact_nav: DataFrame, rf_pct: float, periods_per_year: int = 250) -> DataFrame:
    """Sharpe ratio from daily returns: (annualised mean return - rf) / annualised deviation."""
    stats = _returns(fact_nav).groupBy("amfi_code").agg(
        (F.avg("daily_return") * periods_per_year * 100).alias("ann_return_pct"),
        (F.stddev_samp("daily_return") * math.sqrt(periods_per_year) * 100).alias("std_dev_ann_pct"))
    sharpe = F.when(F.col("std_dev_ann_pct") != 0,
                    (F.col("ann_return_pct") - F.lit(rf_pct)) / F.col("std_dev_ann_pct"))
    return stats.withColumn("sharpe_ratio", sharpe)


def sharpe_from_nav_sql(rf_pct: float) -> str:
    return f"""
WITH s AS (SELECT amfi_code, avg(daily_return) * 250 * 100 AS ann_return_pct,
                  stddev_samp(daily_return) * sqrt(250) * 100 AS std_dev_ann_pct
           FROM {NAV} WHERE date IS NOT NULL AND daily_return IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN std_dev_ann_pct <> 0 THEN (ann_return_pct - {rf_pct}) / std_dev_ann_pct END AS sharpe_ratio FROM s
"""


SHARPE_FROM_NAV_SQL = sharpe_from_nav_sql(0.0)


def benchmark_daily_returns(fact_benchmark_indices: DataFrame) -> DataFrame:
    """Daily return of every index over its usable dated closes."""
    usable = (fact_benchmark_indices.select("index_name", coerce_date("date").alias("date"), "close_value")
              .where(F.col("date").isNotNull() & F.col("close_value").isNotNull()))
    w = Window.partitionBy("index_name").orderBy("date")
    return usable.select("index_name", "date", "close_value", period_return("close_value", w).alias("daily_return"))


BENCHMARK_DAILY_RETURNS_SQL = f"""
WITH u AS (SELECT index_name, {q.date('date')} AS date, close_value FROM ({CLEAN_BENCHMARK_INDICES_SQL}) b
           WHERE {q.date('date')} IS NOT NULL AND close_value IS NOT NULL)
SELECT index_name, date, close_value,
       close_value / lag(close_value) OVER (PARTITION BY index_name ORDER BY date) - 1 AS daily_return FROM u
"""


def scheme_benchmark_pairs(fact_nav: DataFrame, dim_fund: DataFrame, index_returns: DataFrame) -> DataFrame:
    """Scheme and index daily returns on common dates, for each (scheme, declared benchmark).

    Index returns come from a fixed-size industry table, so they are
    broadcast; scheme returns stay partitioned.
    """
    scheme = (_returns(fact_nav).groupBy("amfi_code", "date").agg(F.avg("daily_return").alias("_s")))
    pairs = (dim_fund.where(F.col("benchmark").isNotNull())
             .select("amfi_code", F.col("benchmark").alias("index_name")).distinct())
    index = index_returns.where(F.col("daily_return").isNotNull()).select(
        "index_name", "date", F.col("daily_return").alias("_i"))
    return scheme.join(pairs, "amfi_code").join(F.broadcast(index), ["index_name", "date"])


def beta_alpha_vs_benchmark(pairs: DataFrame) -> DataFrame:
    """Beta of scheme returns against the index and annualised alpha, in percent."""
    stats = pairs.groupBy("amfi_code", "index_name").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_samp("_s", "_i").alias("_cov"),
        F.var_samp("_i").alias("_var"), F.avg("_s").alias("_ms"), F.avg("_i").alias("_mi"))
    beta = F.when((F.col("n_days") >= 2) & (F.col("_var") != 0), F.col("_cov") / F.col("_var"))
    return stats.withColumn("beta", beta).select(
        "amfi_code", "index_name", "n_days", "beta",
        ((F.col("_ms") - F.col("beta") * F.col("_mi")) * 250 * 100).alias("alpha_ann_pct"))


def tracking_error_vs_benchmark(pairs: DataFrame) -> DataFrame:
    """Annualised tracking error and mean excess return against the index, in percent."""
    diff = F.col("_s") - F.col("_i")
    return pairs.groupBy("amfi_code", "index_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.stddev_samp(diff) * math.sqrt(250) * 100).alias("tracking_error_ann_pct"),
        (F.avg(diff) * 250 * 100).alias("mean_excess_ann_pct"))


_PAIRS_SQL = f"""
  SELECT s.amfi_code, p.index_name, s.s, i.daily_return AS i
  FROM (SELECT amfi_code, date, avg(daily_return) AS s FROM {NAV}
        WHERE date IS NOT NULL AND daily_return IS NOT NULL GROUP BY 1, 2) s
  JOIN (SELECT DISTINCT amfi_code, benchmark AS index_name FROM ({CLEAN_FUND_MASTER_SQL}) f
        WHERE benchmark IS NOT NULL) p ON s.amfi_code = p.amfi_code
  JOIN ({BENCHMARK_DAILY_RETURNS_SQL}) i ON i.index_name = p.index_name AND i.date = s.date
  WHERE i.daily_return IS NOT NULL"""

BETA_ALPHA_VS_BENCHMARK_SQL = f"""
WITH x AS ({_PAIRS_SQL}),
g AS (SELECT amfi_code, index_name, count(*) AS n_days, covar_samp(s, i) AS c, var_samp(i) AS v,
             avg(s) AS ms, avg(i) AS mi FROM x GROUP BY 1, 2),
b AS (SELECT *, CASE WHEN n_days >= 2 AND v <> 0 THEN c / v END AS beta FROM g)
SELECT amfi_code, index_name, n_days, beta, (ms - beta * mi) * 250 * 100 AS alpha_ann_pct FROM b
"""

TRACKING_ERROR_VS_BENCHMARK_SQL = f"""
WITH x AS ({_PAIRS_SQL})
SELECT amfi_code, index_name, count(*) AS n_days, stddev_samp(s - i) * sqrt(250) * 100 AS tracking_error_ann_pct,
       avg(s - i) * 250 * 100 AS mean_excess_ann_pct FROM x GROUP BY 1, 2
"""


def nav_gap_days(fact_nav: DataFrame) -> DataFrame:
    """Weekdays between a scheme's first and last NAV date on which it has no NAV.

    The weekdays in the span come from a closed form, so no calendar is
    generated per scheme; the reported weekdays are counted from the data.
    """
    dated = fact_nav.where(F.col("date").isNotNull())
    per = dated.groupBy("amfi_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.countDistinct(F.when(F.weekday("date") < 5, F.col("date"))).alias("_reported"))
    span = weekdays_before(F.date_add("last_date", 1)) - weekdays_before(F.col("first_date"))
    return per.select("amfi_code", "first_date", "last_date",
                      (span - F.col("_reported")).cast("bigint").alias("missing_weekdays"))


NAV_GAP_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT amfi_code, date FROM {NAV} WHERE date IS NOT NULL),
s AS (SELECT amfi_code, min(date) AS first_date, max(date) AS last_date,
             count(*) FILTER (WHERE isodow(date) <= 5) AS reported FROM d GROUP BY 1)
SELECT amfi_code, first_date, last_date,
       (SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) g(x) WHERE isodow(x) <= 5)
         - reported AS missing_weekdays
FROM s
"""


def nav_return_outliers(fact_nav: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Cleaned NAV rows whose daily return exceeds ``threshold`` in size."""
    return (fact_nav.where(F.col("daily_return").isNotNull() & (F.abs("daily_return") > threshold))
            .select("amfi_code", "date", "nav", "daily_return"))


NAV_RETURN_OUTLIERS_SQL = f"""
SELECT amfi_code, date, nav, daily_return FROM {NAV}
WHERE daily_return IS NOT NULL AND abs(daily_return) > 0.10
"""


def rolling_one_year_returns(fact_nav: DataFrame) -> DataFrame:
    """One-year point-to-point return of each scheme at every month end.

    The base is the scheme's NAV on the latest date on or before the month-end
    date minus 365 days, found with the as-of join; NULL when the history is
    shorter than a year.
    """
    from fundlake.operators.asof import asof_join

    ends = month_end_nav(fact_nav).withColumn("_probe", F.date_sub("month_end_date", 365))
    points = daily_nav(fact_nav).select("amfi_code", F.col("date").alias("base_date"), F.col("nav").alias("base_nav"))
    joined = asof_join(ends, points, "amfi_code", "_probe", "base_date")
    return joined.select("amfi_code", "month", "month_end_date", "nav", "base_date", "base_nav",
                         ((F.col("nav") / F.col("base_nav") - 1) * 100).alias("return_1yr_pct"))


ROLLING_ONE_YEAR_RETURNS_SQL = f"""
WITH m AS ({MONTH_END_NAV_SQL}), d AS ({DAILY_NAV_SQL})
SELECT m.amfi_code, m.month, m.month_end_date, m.nav, d.date AS base_date, d.nav AS base_nav,
       (m.nav / d.nav - 1) * 100 AS return_1yr_pct
FROM m ASOF LEFT JOIN d ON m.amfi_code = d.amfi_code AND m.month_end_date - INTERVAL 365 DAY >= d.date
"""
