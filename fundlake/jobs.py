"""Entry points: one function per report or job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw feeds (``<name>.parquet``).  Each
job reads the feeds it needs, runs the cleaning they require and returns the
result as a DataFrame; nothing is collected.  Jobs that store tables or files
write them under the session's shared work folder (see ``fundlake.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans import (
    cleaning,
    flows,
    gains,
    holdings,
    insights,
    investors,
    models,
    navstats,
    payloads,
    performance,
    publishing,
    quality,
    reports,
    warehouse,
)
from fundlake.schemas import RAW_FEEDS
from fundlake.session import job_dir, work_root
from fundlake.sources.csv_io import read_exported_csv, write_csv
from fundlake.sources.tables import read_table
from fundlake.streaming import payloads as stream_pay
from fundlake.streaming import transactions as stream_txn
from fundlake.streaming.common import await_all, read_feed_stream, read_update_log


def store_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a frame reading it back.

    Reading the stored copy cuts the lineage, so later steps and retries start
    from the files rather than recomputing the job.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


# Cleaned tables ------------------------------------------------------------

def clean_nav_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned NAV history (the ``fact_nav`` table)."""
    return cleaning.clean_nav_history(_raw(spark, source_dir, "nav_history"))


def clean_investor_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned investor transactions (the ``fact_transactions`` table)."""
    return cleaning.clean_investor_transactions(_raw(spark, source_dir, "investor_transactions"))


def clean_scheme_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned stated scheme metrics with flags (the ``fact_performance`` table)."""
    return cleaning.clean_scheme_performance(_raw(spark, source_dir, "scheme_performance"))


def clean_fund_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheme dimension (the ``dim_fund`` table)."""
    return cleaning.clean_fund_master(_raw(spark, source_dir, "fund_master"))


def clean_aum_by_fund_house(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund-house assets with repeats removed and dates converted when all parse."""
    return cleaning.clean_aum_by_fund_house(_raw(spark, source_dir, "aum_by_fund_house"))


def clean_monthly_sip_inflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry SIP series with repeats removed and months converted when all parse."""
    return cleaning.clean_monthly_sip_inflows(_raw(spark, source_dir, "monthly_sip_inflows"))


def clean_category_inflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category net inflows with repeats removed and months converted when all parse."""
    return cleaning.clean_category_inflows(_raw(spark, source_dir, "category_inflows"))


def clean_industry_folio_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry folio counts with repeats removed and months converted when all parse."""
    return cleaning.clean_industry_folio_count(_raw(spark, source_dir, "industry_folio_count"))


def clean_portfolio_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheme holdings with repeats removed and portfolio dates converted when all parse."""
    return cleaning.clean_portfolio_holdings(_raw(spark, source_dir, "portfolio_holdings"))


def clean_benchmark_indices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark index closes with repeats removed and dates converted when all parse."""
    return cleaning.clean_benchmark_indices(_raw(spark, source_dir, "benchmark_indices"))


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension spanning the cleaned NAV dates."""
    return cleaning.build_dim_date(clean_nav_history(spark, source_dir))


# Standing reports ----------------------------------------------------------

def top_fund_houses_by_aum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five fund houses with the highest peak AUM."""
    return reports.top_fund_houses_by_aum(clean_aum_by_fund_house(spark, source_dir))


def monthly_average_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average cleaned NAV per scheme and month."""
    return reports.monthly_average_nav(clean_nav_history(spark, source_dir))


def sip_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry SIP inflows with their published growth, in month order."""
    return reports.sip_growth(clean_monthly_sip_inflows(spark, source_dir))


def transactions_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and amounts per investor state."""
    return reports.transactions_by_state(clean_investor_transactions(spark, source_dir))


def low_expense_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schemes with an expense ratio below one percent."""
    return reports.low_expense_funds(clean_fund_master(spark, source_dir))


def top_funds_by_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five schemes with the highest stated three-year return."""
    return reports.top_funds_by_return(clean_scheme_performance(spark, source_dir), clean_fund_master(spark, source_dir))


def negative_sharpe_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schemes with a negative stated Sharpe ratio."""
    return reports.negative_sharpe_funds(clean_scheme_performance(spark, source_dir), clean_fund_master(spark, source_dir))


def amount_by_transaction_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total cleaned amount per transaction type."""
    return reports.amount_by_transaction_type(clean_investor_transactions(spark, source_dir))


def funds_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheme rows per asset category."""
    return reports.funds_per_category(clean_fund_master(spark, source_dir))


def average_nav_by_fund(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average cleaned NAV per scheme, highest first."""
    return reports.average_nav_by_fund(clean_nav_history(spark, source_dir))


# Profiling and data quality -------------------------------------------------

def _raw_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: _raw(spark, source_dir, name) for name in RAW_FEEDS}


def profile_raw_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, stored type and missing values of every column of the ten raw feeds."""
    return quality.profile_tables(_raw_feeds(spark, source_dir))


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type each raw column's values support, before schemas are declared."""
    return quality.infer_table_types(_raw_feeds(spark, source_dir))


def preview_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five raw NAV rows in a repeatable order."""
    return quality.preview(_raw(spark, source_dir, "nav_history"), ["amfi_code", "date", "nav"], 5)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheme codes that are NULL or repeated in the scheme dimension."""
    return quality.primary_key_violations(clean_fund_master(spark, source_dir), "amfi_code")


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheme codes in the NAV, transaction and performance facts unknown to the dimension."""
    facts = {"fact_nav": clean_nav_history(spark, source_dir),
             "fact_transactions": clean_investor_transactions(spark, source_dir),
             "fact_performance": clean_scheme_performance(spark, source_dir)}
    return quality.foreign_key_violations(facts, clean_fund_master(spark, source_dir), "amfi_code")


def quarantine_bad_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transactions the cleaning rejects, with the first rule each fails.

    The rejected rows are also stored as a quarantine table beside the cleaned
    fact, and the returned frame reads that table.
    """
    rejected = quality.quarantine_bad_transactions(_raw(spark, source_dir, "investor_transactions"))
    return store_and_reload(rejected, job_dir(spark, "quarantine_transactions", source_dir))


def quarantine_bad_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw NAV rows the NAV cleaning drops, with the reason; stored as a quarantine table."""
    dropped = quality.quarantine_bad_nav(_raw(spark, source_dir, "nav_history"))
    return store_and_reload(dropped, job_dir(spark, "quarantine_nav", source_dir))


def duplicate_transaction_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised transactions that occur more than once, with their copies."""
    return quality.duplicate_transaction_groups(_raw(spark, source_dir, "investor_transactions"))


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated fact rows before, inside and after the calendar dimension."""
    facts = [
        ("fact_nav", clean_nav_history(spark, source_dir), "date"),
        ("fact_transactions", clean_investor_transactions(spark, source_dir), "transaction_date"),
        ("fact_portfolio", clean_portfolio_holdings(spark, source_dir), "portfolio_date"),
        ("fact_aum", clean_aum_by_fund_house(spark, source_dir), "date"),
        ("fact_sip_industry", clean_monthly_sip_inflows(spark, source_dir), "month"),
        ("fact_category_inflows", clean_category_inflows(spark, source_dir), "month"),
        ("fact_folio_count", clean_industry_folio_count(spark, source_dir), "month"),
        ("fact_benchmark_indices", clean_benchmark_indices(spark, source_dir), "date"),
    ]
    return quality.calendar_coverage(build_dim_date(spark, source_dir), facts)


def expense_ratio_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schemes whose master and stated expense ratios disagree by more than 0.05 points."""
    return quality.expense_ratio_mismatch(clean_fund_master(spark, source_dir), clean_scheme_performance(spark, source_dir), 0.05)


def scheme_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schemes whose master name differs from the name carried with their metrics."""
    return quality.scheme_name_mismatch(clean_fund_master(spark, source_dir), clean_scheme_performance(spark, source_dir))


def sip_yoy_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed industry SIP growth against the published figure."""
    return quality.sip_yoy_check(clean_monthly_sip_inflows(spark, source_dir))


def folio_mix_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folio parts against the industry total, with the equity share."""
    return quality.folio_mix_check(clean_industry_folio_count(spark, source_dir))


# Investor flows ---------------------------------------------------------------

def net_flows_by_scheme_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross purchases, redemptions and net flow per scheme and month."""
    return flows.net_flows_by_scheme_month(clean_investor_transactions(spark, source_dir))


def fund_house_inflow_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fund house's share of monthly gross purchases."""
    return flows.fund_house_inflow_share(clean_investor_transactions(spark, source_dir), clean_fund_master(spark, source_dir))


def state_tier_type_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction counts and amounts rolled up over state, city tier and type."""
    return flows.state_tier_type_rollup(clean_investor_transactions(spark, source_dir))


def demographic_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, amounts and investors by age group, gender and type."""
    return flows.demographic_mix(clean_investor_transactions(spark, source_dir))


def top_investors_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three largest purchasers in each state."""
    return flows.top_investors_per_state(clean_investor_transactions(spark, source_dir), 3)


def sip_below_minimum(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIP instalments below the scheme's minimum SIP amount."""
    return flows.sip_below_minimum(clean_investor_transactions(spark, source_dir), clean_fund_master(spark, source_dir))


def sip_lapse_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIPs that ran six months or more and then stopped for three."""
    return flows.sip_lapse_detection(clean_investor_transactions(spark, source_dir), 6, 3)


def investor_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active investors per starting cohort and months since."""
    return flows.investor_cohort_retention(clean_investor_transactions(spark, source_dir))


def redemption_ratio_by_scheme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemptions as a share of purchases per scheme."""
    return flows.redemption_ratio_by_scheme(clean_investor_transactions(spark, source_dir))


def payment_mode_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count and amount per payment mode."""
    return flows.payment_mode_monthly(clean_investor_transactions(spark, source_dir))


def kyc_pending_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending-KYC money per state beside verified money."""
    return flows.kyc_pending_exposure(clean_investor_transactions(spark, source_dir))


def exact_distinct_investors_by_scheme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct investors per scheme."""
    return flows.exact_distinct_investors_by_scheme(clean_investor_transactions(spark, source_dir))


def approx_distinct_investors_by_scheme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct investors per scheme from a mergeable sketch."""
    return flows.approx_distinct_investors_by_scheme(clean_investor_transactions(spark, source_dir))


def investor_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last transaction, count and schemes per investor."""
    return flows.investor_activity_span(clean_investor_transactions(spark, source_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per type."""
    return flows.approx_amount_quantiles_by_type(clean_investor_transactions(spark, source_dir))


# Investor holdings -------------------------------------------------------------

def transaction_nav_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned transaction priced at the latest NAV on or before its date."""
    return investors.transaction_nav_asof(clean_investor_transactions(spark, source_dir), clean_nav_history(spark, source_dir))


def investor_scheme_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units held and money invested and redeemed per investor and scheme."""
    return investors.investor_scheme_units(transaction_nav_asof(spark, source_dir))


def realised_gains_fifo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised gain of every redemption, matched first-in-first-out to purchases."""
    return gains.realised_gains_fifo(transaction_nav_asof(spark, source_dir))


def investor_portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current value of each investor's holdings against net money put in."""
    return investors.investor_portfolio_value(investor_scheme_units(spark, source_dir), clean_nav_history(spark, source_dir))


def investor_xirr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised money-weighted return per investor."""
    nav = clean_nav_history(spark, source_dir)
    work_root(spark)
    # The priced transactions feed both the holdings value and the flows.
    priced = transaction_nav_asof(spark, source_dir).checkpoint()
    units = investors.investor_scheme_units(priced)
    value = investors.investor_portfolio_value(units, nav)
    valuation_date = nav.agg(F.max("date")).first()[0]
    return investors.investor_xirr(priced, value, valuation_date)


def scheme_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly line per scheme joining month-end NAV, return and flows."""
    returns = navstats.monthly_scheme_returns(navstats.month_end_nav(clean_nav_history(spark, source_dir)))
    return investors.scheme_month_summary(returns, clean_investor_transactions(spark, source_dir))


# NAV and benchmark analytics ---------------------------------------------------

def month_end_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scheme's last NAV in every month."""
    return navstats.month_end_nav(clean_nav_history(spark, source_dir))


def monthly_scheme_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-on-month NAV return per scheme."""
    return navstats.monthly_scheme_returns(month_end_nav(spark, source_dir))


def trailing_point_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """One- and three-year point-to-point returns as of the latest NAV."""
    return navstats.trailing_point_returns(clean_nav_history(spark, source_dir))


def annualized_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised volatility of daily NAV returns (250 periods a year)."""
    return navstats.annualized_volatility(clean_nav_history(spark, source_dir), 250)


def max_drawdown_from_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest peak-to-trough NAV fall per scheme."""
    return navstats.max_drawdown_from_nav(clean_nav_history(spark, source_dir))


def sharpe_from_nav(spark: SparkSession, source_dir: str, rf_pct: float = 0.0) -> DataFrame:
    """Sharpe ratio from daily NAV returns against an annual risk-free rate (default 0%)."""
    return navstats.sharpe_from_nav(clean_nav_history(spark, source_dir), rf_pct, 250)


def benchmark_daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily return of every benchmark index."""
    return navstats.benchmark_daily_returns(clean_benchmark_indices(spark, source_dir))


def _benchmark_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return navstats.scheme_benchmark_pairs(clean_nav_history(spark, source_dir), clean_fund_master(spark, source_dir),
                                           benchmark_daily_returns(spark, source_dir))


def beta_alpha_vs_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beta and annualised alpha of each scheme against its declared benchmark."""
    return navstats.beta_alpha_vs_benchmark(_benchmark_pairs(spark, source_dir))


def tracking_error_vs_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised tracking error of each scheme against its declared benchmark."""
    return navstats.tracking_error_vs_benchmark(_benchmark_pairs(spark, source_dir))


def nav_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekdays without a NAV inside each scheme's history."""
    return navstats.nav_gap_days(clean_nav_history(spark, source_dir))


def nav_return_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned NAV rows with a daily return above 10% in size."""
    return navstats.nav_return_outliers(clean_nav_history(spark, source_dir), 0.10)


# Holdings ----------------------------------------------------------------------

def holdings_sector_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio weight per sector for each scheme and date."""
    return holdings.holdings_sector_exposure(clean_portfolio_holdings(spark, source_dir))


def holdings_top10_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each portfolio in its ten largest positions."""
    return holdings.holdings_top10_concentration(clean_portfolio_holdings(spark, source_dir))


def holdings_weight_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolios with implausible weight totals or missing weights."""
    return holdings.holdings_weight_check(clean_portfolio_holdings(spark, source_dir))


def scheme_holdings_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio overlap between schemes reporting on the same date."""
    return holdings.scheme_holdings_overlap(clean_portfolio_holdings(spark, source_dir))


def stock_exposure_by_fund_house(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market value each fund house holds per stock and date."""
    return holdings.stock_exposure_by_fund_house(clean_portfolio_holdings(spark, source_dir), clean_fund_master(spark, source_dir))


# Stated performance ------------------------------------------------------------

def performance_excess_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stated three-year return over the stated benchmark return."""
    return performance.performance_excess_return(clean_scheme_performance(spark, source_dir))


def aum_quarterly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth of each fund house's assets between reported dates."""
    return performance.aum_quarterly_growth(_raw(spark, source_dir, "aum_by_fund_house"))


def category_inflow_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each style category by net inflow within every month."""
    return performance.category_inflow_ranking(clean_category_inflows(spark, source_dir))


# Warehouse, exports and payloads -------------------------------------------------

WAREHOUSE_DATABASE = "fund_warehouse"


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the eleven-table warehouse from the ten raw feeds and report row counts."""
    return warehouse.build_warehouse(spark, source_dir, job_dir(spark, "warehouse", source_dir), WAREHOUSE_DATABASE)


def warehouse_row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then list every table in its database with its row count."""
    warehouse.build_warehouse(spark, source_dir, job_dir(spark, "warehouse", source_dir), WAREHOUSE_DATABASE)
    return warehouse.warehouse_row_count_audit(spark, WAREHOUSE_DATABASE)


def warehouse_report_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and give its ten standing reports, read from the stored tables, as one book."""
    build_warehouse(spark, source_dir)
    return publishing.report_book(spark, WAREHOUSE_DATABASE)


def warehouse_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and list what each stored table and column holds."""
    build_warehouse(spark, source_dir)
    return publishing.data_dictionary(spark, WAREHOUSE_DATABASE)


def conform_declared_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and description of every column of the eleven cleaned tables, once cast to what is declared for them."""
    return warehouse.conformed_columns(spark, source_dir)


def export_clean_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the cleaned transaction fact as headed CSV and read the export back."""
    table = warehouse.conform_table(clean_investor_transactions(spark, source_dir), "fact_transactions")
    path = job_dir(spark, "export_clean_investor_transactions", source_dir)
    write_csv(table, path)
    return read_exported_csv(spark, path, table.schema)


def land_nav_payloads_by_scheme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten landed NAV payloads into records and store one CSV output per scheme."""
    return payloads.land_nav_payloads_by_scheme(_raw(spark, source_dir, "nav_payloads"),
                                                job_dir(spark, "nav_payloads", source_dir))


def nav_upsert_from_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge downloaded NAV records into the stored NAV fact, newest fetch winning."""
    path = job_dir(spark, "fact_nav_merged", source_dir)
    payloads.store_nav_fact(clean_nav_history(spark, source_dir), path)
    records = payloads.flatten_nav_payloads(_raw(spark, source_dir, "nav_payloads"))
    return payloads.upsert_stored_nav(records, path)


# Streaming jobs ------------------------------------------------------------------
#
# Each job streams one feed from ``source_dir`` until the backlog is processed.  Its
# checkpoints and outputs stay in one folder per source, so a restarted job resumes
# and files that arrived since are added to what it stored.

def _stream_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    # A feed is one file beside others in the folder, or a folder of part files.
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if all(file.endswith(f"/{name}.parquet") for file in spark.read.parquet(path).inputFiles()):
        return read_feed_stream(spark, source_dir, name, file_glob=f"{name}.parquet")
    return read_feed_stream(spark, path, name)


def transactions_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw transactions into the cleaned fact (and quarantine) and return the fact."""
    base = job_dir(spark, "transactions_stream_ingest", source_dir)
    raw = _stream_source(spark, source_dir, "investor_transactions")
    await_all(stream_txn.start_transaction_ingest(raw, f"{base}/fact", f"{base}/quarantine", f"{base}/checkpoints"))
    return spark.read.parquet(f"{base}/fact")


def daily_scheme_inflows_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running daily purchases, redemptions and net flow per scheme, kept by a stream."""
    base = job_dir(spark, "daily_scheme_inflows_stream", source_dir)
    raw = _stream_source(spark, source_dir, "investor_transactions")
    await_all([stream_txn.start_daily_inflows(raw, f"{base}/totals", f"{base}/checkpoint")])
    return read_update_log(spark, f"{base}/totals", stream_txn.DAILY_INFLOW_KEYS, stream_txn.DAILY_INFLOW_VALUES)


def large_redemption_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemptions of ten lakh rupees or more, flagged once each as they arrive."""
    base = job_dir(spark, "large_redemption_alerts_stream", source_dir)
    raw = _stream_source(spark, source_dir, "investor_transactions")
    await_all([stream_txn.start_redemption_alerts(raw, f"{base}/alerts", f"{base}/checkpoint", 1_000_000)])
    return spark.read.parquet(f"{base}/alerts")


def nav_payload_stream_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest known NAV per scheme and date from a stream of landed payloads."""
    base = job_dir(spark, "nav_payload_stream_flatten", source_dir)
    raw = _stream_source(spark, source_dir, "nav_payloads")
    await_all(stream_pay.start_payload_navs(raw, f"{base}/navs", f"{base}/unusable", f"{base}/checkpoints"))
    return read_update_log(spark, f"{base}/navs", stream_pay.PAYLOAD_NAV_KEYS, stream_pay.PAYLOAD_NAV_VALUES)


# Learned models ------------------------------------------------------------------

def risk_grade_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted risk grade for every scheme, learned from stated metrics."""
    return models.risk_grade_classifier(clean_scheme_performance(spark, source_dir))


def scheme_metric_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schemes grouped into clusters of similar return, risk and cost."""
    return models.scheme_metric_clusters(clean_scheme_performance(spark, source_dir))


def investor_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investors segmented by behaviour and demographics."""
    return models.investor_segments(clean_investor_transactions(spark, source_dir))


def nav_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scheme's NAV forecast for the coming month from its history and benchmark."""
    return models.nav_forecast(clean_nav_history(spark, source_dir), clean_fund_master(spark, source_dir),
                               benchmark_daily_returns(spark, source_dir))


# Further analytics -----------------------------------------------------------------

def rolling_one_year_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-year point-to-point return of every scheme at every month end."""
    return navstats.rolling_one_year_returns(clean_nav_history(spark, source_dir))


def aum_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fund house's share of industry AUM on every reporting date."""
    return performance.aum_market_share(_raw(spark, source_dir, "aum_by_fund_house"))


def nav_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scheme's last month forecast from earlier months, against the actual NAV."""
    return models.nav_forecast_backtest(clean_nav_history(spark, source_dir), clean_fund_master(spark, source_dir),
                                        benchmark_daily_returns(spark, source_dir))


def portfolio_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every scheme bought, sold, raised and cut between its reported portfolios."""
    return insights.portfolio_changes(clean_portfolio_holdings(spark, source_dir))


def fund_consistency_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each scheme's twelve-month return beats its peers' median."""
    return insights.fund_consistency_scorecard(clean_nav_history(spark, source_dir), clean_fund_master(spark, source_dir))


def sip_plan_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worth today of a fixed monthly instalment into each scheme."""
    return insights.sip_plan_outcomes(clean_nav_history(spark, source_dir))


def investor_sector_lookthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sectors that each investor owns through the schemes held."""
    return insights.investor_sector_lookthrough(investor_scheme_units(spark, source_dir), clean_nav_history(spark, source_dir),
                                                clean_portfolio_holdings(spark, source_dir))


def scheme_asset_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly change of investors' assets in each scheme, split into flows and market gain."""
    return insights.scheme_asset_bridge(transaction_nav_asof(spark, source_dir), clean_nav_history(spark, source_dir))
