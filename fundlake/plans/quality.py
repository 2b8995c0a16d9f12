"""Profiling and data-quality checks over the raw feeds and cleaned tables.

Checks only report: nothing here removes or changes a row of the tables it
inspects.  Each check is a small number of aggregates or joins, so it runs at
the same scale as the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fundlake.functions.columns import (
    NUMBER_PATTERN,
    coerce_date,
    coerce_month,
    coerce_number,
    is_missing_text,
    strip_unicode_space,
)
from fundlake.operators.dedup import bring_equal_rows_together
from fundlake.plans import sqltext as q
from fundlake.plans.cleaning import (
    BUILD_DIM_DATE_SQL,
    CLEAN_AUM_BY_FUND_HOUSE_SQL,
    CLEAN_BENCHMARK_INDICES_SQL,
    CLEAN_CATEGORY_INFLOWS_SQL,
    CLEAN_FUND_MASTER_SQL,
    CLEAN_PORTFOLIO_HOLDINGS_SQL,
    CLEAN_INDUSTRY_FOLIO_COUNT_SQL,
    CLEAN_INVESTOR_TRANSACTIONS_SQL,
    CLEAN_MONTHLY_SIP_INFLOWS_SQL,
    CLEAN_NAV_HISTORY_SQL,
    CLEAN_SCHEME_PERFORMANCE_SQL,
    TRANSACTION_COLUMNS,
    VALID_TRANSACTIONS_SQL,
    nav_fill_states,
    normalize_transactions,
    transaction_reject_reason,
    valid_transactions,
)

# ------------------------------------------------------------ profiling


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: stored type, table size and count of missing values.

    A string value is missing when NULL or exactly one of the common
    missing-value texts; other types only when NULL.  All counts come from a
    single aggregate over the table, then are unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        missing = is_missing_text(c) if isinstance(f.dataType, StringType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                        F.col(f"_m{i}").alias("missing_count")) for i, f in enumerate(fields)]
    return counts.select(
        F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"),
        F.inline(F.array(*entries))).select(
        "table_name", "column_name", "column_type", "row_count",
        F.lit(len(fields)).cast("int").alias("column_count"), "missing_count")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_table`` for several tables, as one result."""
    return union_all([profile_table(df, name) for name, df in tables.items()])


_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_SPECIAL_FLOAT_TEXT = r"^[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])\z"
_BOOLEAN_TEXTS = ("True", "False")


def _stored_type_name(dtype) -> str:
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        return "integer"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "float"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, BooleanType):
        return "boolean"
    return "text"


def infer_column_types(df: DataFrame, table_name: str) -> DataFrame:
    """The type each column's values support: integer, float, boolean or text.

    Non-string columns report their storage.  For text columns missing values
    are ignored; with none left the column is float (a column of only missing
    values reads as float).  Dates count as text, and surrounding blanks make a
    value text.  One aggregate over the table decides every column.
    """
    fields = df.schema.fields
    string_fields = [(i, f) for i, f in enumerate(fields) if isinstance(f.dataType, StringType)]
    aggs = [F.lit(1).alias("_one")]
    for i, f in string_fields:
        c = F.col(f"`{f.name}`")
        present = ~is_missing_text(c)
        aggs += [
            F.count_if(present).alias(f"_n{i}"),
            F.count_if(present & ~c.rlike(_INTEGER_TEXT)).alias(f"_i{i}"),
            F.count_if(present & ~(c.rlike(NUMBER_PATTERN) | c.rlike(_SPECIAL_FLOAT_TEXT))).alias(f"_f{i}"),
            F.count_if(present & ~c.isin(*_BOOLEAN_TEXTS)).alias(f"_b{i}"),
        ]
    counts = df.agg(*aggs[1:]) if string_fields else df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    entries = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, StringType):
            kind = (F.when(F.col(f"_n{i}") == 0, F.lit("float"))
                    .when(F.col(f"_i{i}") == 0, F.lit("integer"))
                    .when(F.col(f"_f{i}") == 0, F.lit("float"))
                    .when(F.col(f"_b{i}") == 0, F.lit("boolean"))
                    .otherwise(F.lit("text")))
        else:
            kind = F.lit(_stored_type_name(f.dataType))
        entries.append(F.struct(F.lit(f.name).alias("column_name"), kind.alias("inferred_type")))
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def infer_table_types(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([infer_column_types(df, name) for name, df in tables.items()])


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (each key ascending, NULLs last)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


PREVIEW_TABLE_SQL = """
SELECT * FROM nav_history ORDER BY amfi_code ASC NULLS LAST, date ASC NULLS LAST, nav ASC NULLS LAST LIMIT 5
"""

# ------------------------------------------------------------ keys


def primary_key_violations(df: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col(key).isNull() | (F.col("row_count") > 1)))


PRIMARY_KEY_VIOLATIONS_SQL = f"""
SELECT amfi_code, count(*) AS row_count FROM ({CLEAN_FUND_MASTER_SQL}) f
GROUP BY 1 HAVING amfi_code IS NULL OR count(*) > 1
"""


def foreign_key_violations(facts: dict[str, DataFrame], dim: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Non-NULL key values of each fact that ``dim`` does not hold, with row counts.

    Each fact is first reduced to one row per key (a partial aggregate before
    the shuffle), so the anti-join compares key lists, not fact rows.
    """
    known = dim.select(key).where(F.col(key).isNotNull()).distinct()
    frames = []
    for name, fact in facts.items():
        per_key = (fact.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("row_count")))
        frames.append(per_key.join(known, key, "left_anti")
                      .select(F.lit(name).alias("table_name"), key, "row_count"))
    return union_all(frames)


FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH dim AS (SELECT DISTINCT amfi_code FROM ({CLEAN_FUND_MASTER_SQL}) f),
facts AS (
  SELECT 'fact_nav' AS table_name, amfi_code FROM ({CLEAN_NAV_HISTORY_SQL}) n
  UNION ALL SELECT 'fact_transactions', amfi_code FROM ({CLEAN_INVESTOR_TRANSACTIONS_SQL}) t
  UNION ALL SELECT 'fact_performance', amfi_code FROM ({CLEAN_SCHEME_PERFORMANCE_SQL}) p)
SELECT table_name, amfi_code, count(*) AS row_count FROM facts
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM dim WHERE amfi_code IS NOT NULL)
GROUP BY 1, 2
"""

# ------------------------------------------------------------ quarantines


def quarantine_bad_transactions(raw: DataFrame) -> DataFrame:
    """Raw transactions that a cleaning rule rejects, unchanged, with the first rule failed.

    Together with the rows that pass (before repeats are removed) this
    accounts for every raw row exactly once.
    """
    norm = normalize_transactions(raw.select(*raw.columns, *[F.col(c).alias(f"_raw_{c}") for c in raw.columns]))
    reason = transaction_reject_reason(F.col("transaction_type"), F.col("amount_inr"), F.col("kyc_status"))
    rejected = norm.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
    return rejected.select(*[F.col(f"_raw_{c}").alias(c) for c in raw.columns], "reject_reason")


QUARANTINE_BAD_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT *, {q.number('amount_inr')} AS a,
                  CASE WHEN {q.label('transaction_type')} = 'Sip' THEN 'SIP' ELSE {q.label('transaction_type')} END AS t,
                  {q.label('kyc_status')} AS k
           FROM investor_transactions)
SELECT investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city, city_tier,
       age_group, gender, annual_income_lakh, payment_mode, kyc_status,
       CASE WHEN t IS NULL OR t NOT IN ('SIP', 'Lumpsum', 'Redemption') THEN 'type'
            WHEN a IS NULL OR a <= 0 THEN 'amount' ELSE 'kyc' END AS reject_reason
FROM r
WHERE t IS NULL OR t NOT IN ('SIP', 'Lumpsum', 'Redemption') OR a IS NULL OR a <= 0
   OR k IS NULL OR k NOT IN ('Verified', 'Pending')
"""


def quarantine_bad_nav(raw: DataFrame) -> DataFrame:
    """Raw NAV rows that leave no row in the cleaned NAV fact, with the reason.

    ``no_code``: the scheme code is NULL.  ``not_positive``: the coerced row
    the raw row maps to (same code, date and NAV after coercion) ends with a
    missing or non-positive NAV after the forward fill.  Raw copies of a kept
    row are not listed.
    """
    states = (nav_fill_states(raw)
              .select(F.col("amfi_code").alias("_code"), F.col("date").alias("_date"),
                      F.col("_nav_reported").alias("_nav"), F.col("nav").alias("_filled")))
    coerced = raw.withColumns({"_d": coerce_date("date"), "_n": coerce_number("nav")})
    no_code = raw.where(F.col("amfi_code").isNull()).withColumn("reject_reason", F.lit("no_code"))
    with_code = coerced.where(F.col("amfi_code").isNotNull())
    cond = ((with_code["amfi_code"] == states["_code"]) & with_code["_d"].eqNullSafe(states["_date"])
            & with_code["_n"].eqNullSafe(states["_nav"]))
    dropped = (with_code.join(states, cond, "inner")
               .where(~F.coalesce(F.col("_filled") > 0, F.lit(False)))
               .select(*raw.columns, F.lit("not_positive").alias("reject_reason")))
    return no_code.unionByName(dropped)


QUARANTINE_BAD_NAV_SQL = f"""
WITH coerced AS (SELECT amfi_code, {q.date('date')} AS d, {q.number('nav')} AS n FROM nav_history
                 WHERE amfi_code IS NOT NULL),
dedup AS (SELECT DISTINCT * FROM coerced),
filled AS (SELECT amfi_code, d, n, last_value(n IGNORE NULLS) OVER (PARTITION BY amfi_code
             ORDER BY d ASC NULLS LAST, n ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
           FROM dedup)
SELECT amfi_code, date, nav, 'no_code' AS reject_reason FROM nav_history WHERE amfi_code IS NULL
UNION ALL
SELECT r.amfi_code, r.date, r.nav, 'not_positive' FROM nav_history r JOIN filled s
  ON r.amfi_code = s.amfi_code AND {q.date('r.date')} IS NOT DISTINCT FROM s.d
 AND {q.number('r.nav')} IS NOT DISTINCT FROM s.n
WHERE s.f IS NULL OR s.f <= 0
"""


def duplicate_transaction_groups(raw: DataFrame) -> DataFrame:
    """Groups of normalised, valid transactions equal in all thirteen columns
    that occur more than once, with the number of copies."""
    valid = bring_equal_rows_together(valid_transactions(raw).select(*TRANSACTION_COLUMNS))
    return (valid.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_TRANSACTION_GROUPS_SQL = f"""
SELECT *, count(*) AS copies FROM ({VALID_TRANSACTIONS_SQL}) v GROUP BY ALL HAVING count(*) > 1
"""

# ------------------------------------------------------------ coverage and consistency


def calendar_coverage(dim_date: DataFrame, facts: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Dated fact rows before, inside or after the calendar, or without a usable date.

    ``facts`` lists (table_name, cleaned fact, date column).  A value counts
    as a date when it is a DATE or yyyy-MM-dd text.  The calendar's first and
    last day come back to the driver as one row; each fact is then one
    aggregate.  With an empty calendar every dated row is after it.
    """
    bounds = dim_date.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    frames = []
    for name, fact, col in facts:
        d = coerce_date(F.col(col).cast("string"))
        if lo is None:
            before, inside, after = F.lit(False), F.lit(False), d.isNotNull()
        else:
            before = d < F.lit(lo)
            inside = d.between(F.lit(lo), F.lit(hi))
            after = d > F.lit(hi)
        frames.append(fact.agg(
            F.count_if(d.isNull()).alias("null_dates"), F.count_if(before).alias("before_range"),
            F.count_if(inside).alias("in_range"), F.count_if(after).alias("after_range"))
            .select(F.lit(name).alias("table_name"), "null_dates", "before_range", "in_range", "after_range"))
    return union_all(frames)


def _coverage_sql(name: str, source: str, col: str) -> str:
    d = q.date(f"CAST({col} AS VARCHAR)")
    return f"""
  SELECT '{name}' AS table_name, count(*) FILTER (WHERE {d} IS NULL) AS null_dates,
         count(*) FILTER (WHERE {d} < b.lo) AS before_range,
         count(*) FILTER (WHERE {d} BETWEEN b.lo AND b.hi) AS in_range,
         count(*) FILTER (WHERE {d} > b.hi OR (b.lo IS NULL AND {d} IS NOT NULL)) AS after_range
  FROM ({source}) f, b"""


CALENDAR_COVERAGE_SQL = (
    f"WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM ({BUILD_DIM_DATE_SQL}) c)"
    + " UNION ALL ".join([
        _coverage_sql("fact_nav", CLEAN_NAV_HISTORY_SQL, "date"),
        _coverage_sql("fact_transactions", CLEAN_INVESTOR_TRANSACTIONS_SQL, "transaction_date"),
        _coverage_sql("fact_portfolio", CLEAN_PORTFOLIO_HOLDINGS_SQL, "portfolio_date"),
        _coverage_sql("fact_aum", CLEAN_AUM_BY_FUND_HOUSE_SQL, "date"),
        _coverage_sql("fact_sip_industry", CLEAN_MONTHLY_SIP_INFLOWS_SQL, "month"),
        _coverage_sql("fact_category_inflows", CLEAN_CATEGORY_INFLOWS_SQL, "month"),
        _coverage_sql("fact_folio_count", CLEAN_INDUSTRY_FOLIO_COUNT_SQL, "month"),
        _coverage_sql("fact_benchmark_indices", CLEAN_BENCHMARK_INDICES_SQL, "date"),
    ]))


def expense_ratio_mismatch(dim_fund: DataFrame, fact_performance: DataFrame, limit: float = 0.05) -> DataFrame:
    """Schemes whose master and stated expense ratios differ by more than ``limit`` points.

    Ratios are compared as exact decimals, so ratios exactly ``limit`` apart
    (1.00 and 1.05) are not reported, as they would be by a binary
    floating-point difference (0.0500000000000000444).
    """
    m = dim_fund.select("amfi_code", F.col("expense_ratio_pct").alias("master_expense_ratio_pct"))
    p = fact_performance.select("amfi_code", F.col("expense_ratio_pct").alias("performance_expense_ratio_pct"))
    diff = _decimal(F.col("performance_expense_ratio_pct")) - _decimal(F.col("master_expense_ratio_pct"))
    return (m.join(p, "amfi_code")
            .where(F.col("master_expense_ratio_pct").isNotNull() & F.col("performance_expense_ratio_pct").isNotNull()
                   & (F.abs(diff) > _decimal(F.lit(limit))))
            .select("amfi_code", "master_expense_ratio_pct", "performance_expense_ratio_pct",
                    diff.cast("double").alias("diff"))
            .distinct())


EXPENSE_RATIO_MISMATCH_SQL = f"""
SELECT DISTINCT f.amfi_code, f.expense_ratio_pct AS master_expense_ratio_pct,
       p.expense_ratio_pct AS performance_expense_ratio_pct,
       CAST(CAST(p.expense_ratio_pct AS DECIMAL(30,10)) - CAST(f.expense_ratio_pct AS DECIMAL(30,10)) AS DOUBLE) AS diff
FROM ({CLEAN_FUND_MASTER_SQL}) f JOIN ({CLEAN_SCHEME_PERFORMANCE_SQL}) p ON f.amfi_code = p.amfi_code
WHERE f.expense_ratio_pct IS NOT NULL AND p.expense_ratio_pct IS NOT NULL
  AND abs(CAST(p.expense_ratio_pct AS DECIMAL(30,10)) - CAST(f.expense_ratio_pct AS DECIMAL(30,10))) > 0.05
"""


def scheme_name_mismatch(dim_fund: DataFrame, fact_performance: DataFrame) -> DataFrame:
    """Schemes whose master name and performance name differ after trimming edge
    white space; NULL names never match.  Names are returned as stored."""
    m = dim_fund.select("amfi_code", F.col("scheme_name").alias("master_name"))
    p = fact_performance.select("amfi_code", F.col("scheme_name").alias("performance_name"))
    same = strip_unicode_space("master_name") == strip_unicode_space("performance_name")
    return (m.join(p, "amfi_code").where(~F.coalesce(same, F.lit(False)))
            .select("amfi_code", "master_name", "performance_name").distinct())


SCHEME_NAME_MISMATCH_SQL = f"""
SELECT DISTINCT f.amfi_code, f.scheme_name AS master_name, p.scheme_name AS performance_name
FROM ({CLEAN_FUND_MASTER_SQL}) f JOIN ({CLEAN_SCHEME_PERFORMANCE_SQL}) p ON f.amfi_code = p.amfi_code
WHERE NOT coalesce(regexp_replace(f.scheme_name, '{q.EDGE_SPACE_RE}', '', 'g')
                   = regexp_replace(p.scheme_name, '{q.EDGE_SPACE_RE}', '', 'g'), false)
"""


def _decimal(c: Column) -> Column:
    return c.cast("decimal(30,10)")


def sip_yoy_check(fact_sip_industry: DataFrame) -> DataFrame:
    """Recomputed year-on-year SIP growth beside the published figure.

    computed = (inflow / inflow twelve months earlier - 1) * 100, rounded half
    away from zero to 2 places; NULL without a usable base.  ``mismatch`` when
    both are present and differ by more than 0.01 (compared as decimals).
    """
    s = fact_sip_industry.select(coerce_month("month").alias("month"), "sip_inflow_crore",
                                 F.col("yoy_growth_pct").alias("stated_yoy_pct")).where(F.col("month").isNotNull())
    base = s.select(F.add_months("month", 12).alias("month"), F.col("sip_inflow_crore").alias("_base"))
    computed = F.when(F.col("_base") != 0, F.round(
        (F.col("sip_inflow_crore").cast("double") / F.col("_base").cast("double") - 1) * 100, 2))
    out = s.join(base, "month", "left").withColumn("computed_yoy_pct", computed)
    mismatch = F.coalesce(F.abs(_decimal(F.col("stated_yoy_pct")) - _decimal(F.col("computed_yoy_pct")))
                          > F.lit(0.01).cast("decimal(30,10)"), F.lit(False))
    return out.select("month", "sip_inflow_crore", "stated_yoy_pct", "computed_yoy_pct", mismatch.alias("mismatch"))


SIP_YOY_CHECK_SQL = f"""
WITH s AS (SELECT {q.month('month')} AS month, sip_inflow_crore, yoy_growth_pct AS stated_yoy_pct
           FROM ({CLEAN_MONTHLY_SIP_INFLOWS_SQL}) c WHERE {q.month('month')} IS NOT NULL),
j AS (SELECT s.*, CASE WHEN b.sip_inflow_crore <> 0 THEN
        round((CAST(s.sip_inflow_crore AS DOUBLE) / b.sip_inflow_crore - 1) * 100, 2) END AS computed_yoy_pct
      FROM s LEFT JOIN s b ON b.month + INTERVAL 12 MONTH = s.month)
SELECT month, sip_inflow_crore, stated_yoy_pct, computed_yoy_pct,
       coalesce(abs(CAST(stated_yoy_pct AS DECIMAL(30,10)) - CAST(computed_yoy_pct AS DECIMAL(30,10))) > 0.01, false)
         AS mismatch
FROM j
"""


def folio_mix_check(fact_folio_count: DataFrame) -> DataFrame:
    """Folio parts against the industry total, and the equity share of the total."""
    total = F.col("total_folios_crore")
    parts = (F.col("equity_folios_crore") + F.col("debt_folios_crore") + F.col("hybrid_folios_crore")
             + F.col("others_folios_crore"))
    return (fact_folio_count.select(coerce_month("month").alias("month"), total, parts.alias("parts_sum"),
                                    F.col("equity_folios_crore"))
            .where(F.col("month").isNotNull())
            .select("month", "total_folios_crore", "parts_sum", (total - F.col("parts_sum")).alias("gap"),
                    F.when(total != 0, F.col("equity_folios_crore") / total * 100).alias("equity_share_pct")))


FOLIO_MIX_CHECK_SQL = f"""
SELECT {q.month('month')} AS month, total_folios_crore,
       equity_folios_crore + debt_folios_crore + hybrid_folios_crore + others_folios_crore AS parts_sum,
       total_folios_crore - (equity_folios_crore + debt_folios_crore + hybrid_folios_crore + others_folios_crore) AS gap,
       CASE WHEN total_folios_crore <> 0 THEN equity_folios_crore / total_folios_crore * 100 END AS equity_share_pct
FROM ({CLEAN_INDUSTRY_FOLIO_COUNT_SQL}) c WHERE {q.month('month')} IS NOT NULL
"""

