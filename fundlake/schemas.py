"""Declared schemas of the raw feeds and of the warehouse tables.

Raw schemas keep as text every column that the cleaning jobs coerce (dates,
NAVs, amounts, stated metrics), so nothing is lost before the cleaners decide
what a value means.  Warehouse schemas give the stored type of every column and
a short description that is attached to the column when the table is written.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "fund_master": (
        "amfi_code bigint, fund_house string, scheme_name string, category string, "
        "sub_category string, plan string, launch_date string, benchmark string, "
        "expense_ratio_pct double, exit_load_pct double, min_sip_amount bigint, "
        "min_lumpsum_amount bigint, fund_manager string, risk_category string, "
        "sebi_category_code string"),
    "nav_history": "amfi_code bigint, date string, nav string",
    "investor_transactions": (
        "investor_id string, transaction_date string, amfi_code bigint, transaction_type string, "
        "amount_inr string, state string, city string, city_tier string, age_group string, "
        "gender string, annual_income_lakh double, payment_mode string, kyc_status string"),
    "scheme_performance": (
        "amfi_code bigint, scheme_name string, fund_house string, category string, plan string, "
        "return_1yr_pct string, return_3yr_pct string, return_5yr_pct string, "
        "benchmark_3yr_pct string, alpha string, beta string, sharpe_ratio string, "
        "sortino_ratio string, std_dev_ann_pct string, max_drawdown_pct string, "
        "aum_crore bigint, expense_ratio_pct string, morningstar_rating bigint, risk_grade string"),
    "portfolio_holdings": (
        "amfi_code bigint, stock_symbol string, stock_name string, sector string, "
        "weight_pct double, market_value_cr double, current_price_inr double, portfolio_date string"),
    "aum_by_fund_house": (
        "date string, fund_house string, aum_lakh_crore double, aum_crore bigint, num_schemes bigint"),
    "monthly_sip_inflows": (
        "month string, sip_inflow_crore bigint, active_sip_accounts_crore double, "
        "new_sip_accounts_lakh double, sip_aum_lakh_crore double, yoy_growth_pct double"),
    "category_inflows": "month string, category string, net_inflow_crore double",
    "industry_folio_count": (
        "month string, total_folios_crore double, equity_folios_crore double, "
        "debt_folios_crore double, hybrid_folios_crore double, others_folios_crore double"),
    "benchmark_indices": "date string, index_name string, close_value double",
    "nav_payloads": "scheme string, amfi_code bigint, fetched_at timestamp, payload string",
}

# The ten feeds the warehouse is built from, in load order.
RAW_FEEDS = (
    "fund_master", "nav_history", "aum_by_fund_house", "monthly_sip_inflows",
    "category_inflows", "industry_folio_count", "scheme_performance",
    "investor_transactions", "portfolio_holdings", "benchmark_indices",
)

# Warehouse table built from each raw feed.
WAREHOUSE_TABLE_OF_FEED = {
    "fund_master": "dim_fund",
    "nav_history": "fact_nav",
    "investor_transactions": "fact_transactions",
    "scheme_performance": "fact_performance",
    "aum_by_fund_house": "fact_aum",
    "monthly_sip_inflows": "fact_sip_industry",
    "category_inflows": "fact_category_inflows",
    "industry_folio_count": "fact_folio_count",
    "portfolio_holdings": "fact_portfolio",
    "benchmark_indices": "fact_benchmark_indices",
}

# The eleven warehouse tables in the order they are loaded and audited.
WAREHOUSE_TABLES = (
    "dim_fund", "dim_date", "fact_nav", "fact_transactions", "fact_performance",
    "fact_aum", "fact_sip_industry", "fact_category_inflows", "fact_folio_count",
    "fact_portfolio", "fact_benchmark_indices",
)

WAREHOUSE_TABLE_DESCRIPTIONS = {
    "dim_fund": "Mutual fund schemes with their house, category, costs and minimum amounts",
    "dim_date": "Calendar days from the first to the last NAV date",
    "fact_nav": "Daily net asset value and return of every scheme",
    "fact_transactions": "Valid purchases and redemptions of investors",
    "fact_performance": "Stated returns, risk metrics and ratings of every scheme",
    "fact_aum": "Assets under management of every fund house by reporting date",
    "fact_sip_industry": "Monthly instalment plan inflows of the whole industry",
    "fact_category_inflows": "Monthly net inflow of every style category",
    "fact_folio_count": "Monthly number of investor accounts by asset class",
    "fact_portfolio": "Stocks that schemes held on their disclosure dates",
    "fact_benchmark_indices": "Daily closing levels of the benchmark indices",
}

# Declared column types and descriptions of the warehouse tables:
# table -> [(column, type, description)].
WAREHOUSE_COLUMNS: dict[str, list[tuple[str, str, str]]] = {
    "dim_fund": [
        ("amfi_code", "bigint", "Scheme code assigned by the industry association"),
        ("fund_house", "string", "Asset management company running the scheme"),
        ("scheme_name", "string", "Full scheme name"),
        ("category", "string", "Asset category: Equity, Debt or Hybrid"),
        ("sub_category", "string", "Style within the category, such as Large Cap or Liquid"),
        ("plan", "string", "Direct or Regular plan"),
        ("launch_date", "date", "Date the scheme was launched"),
        ("benchmark", "string", "Name of the benchmark index the scheme tracks"),
        ("expense_ratio_pct", "double", "Total expense ratio in percent per year"),
        ("exit_load_pct", "double", "Exit load in percent"),
        ("min_sip_amount", "bigint", "Smallest SIP instalment in rupees"),
        ("min_lumpsum_amount", "bigint", "Smallest lump-sum purchase in rupees"),
        ("fund_manager", "string", "Manager or managers of the scheme"),
        ("risk_category", "string", "Riskometer level"),
        ("sebi_category_code", "string", "Regulator's category code"),
    ],
    "dim_date": [
        ("date", "date", "Calendar day"),
        ("date_id", "int", "The day as the integer yyyymmdd"),
        ("year", "int", "Calendar year"),
        ("month", "int", "Calendar month, 1 to 12"),
        ("month_name", "string", "Full English month name"),
        ("quarter", "int", "Calendar quarter, 1 to 4"),
        ("is_weekday", "boolean", "True Monday to Friday"),
    ],
    "fact_nav": [
        ("amfi_code", "bigint", "Scheme code"),
        ("date", "date", "NAV date"),
        ("nav", "double", "Net asset value per unit in rupees, gaps filled forward"),
        ("daily_return", "double", "NAV over the previous kept NAV minus 1, as a fraction"),
    ],
    "fact_transactions": [
        ("investor_id", "string", "Investor identifier"),
        ("transaction_date", "date", "Date of the transaction"),
        ("amfi_code", "bigint", "Scheme code"),
        ("transaction_type", "string", "SIP, Lumpsum or Redemption"),
        ("amount_inr", "double", "Amount in rupees, positive"),
        ("state", "string", "Investor's state"),
        ("city", "string", "Investor's city"),
        ("city_tier", "string", "City tier, Tier 1 to Tier 3"),
        ("age_group", "string", "Investor's age band"),
        ("gender", "string", "Investor's gender"),
        ("annual_income_lakh", "double", "Annual income in lakh rupees"),
        ("payment_mode", "string", "Payment channel"),
        ("kyc_status", "string", "Identity check status: Verified or Pending"),
    ],
    "fact_performance": [
        ("amfi_code", "bigint", "Scheme code"),
        ("scheme_name", "string", "Scheme name as carried with the metrics"),
        ("fund_house", "string", "Fund house"),
        ("category", "string", "Style category such as Large Cap"),
        ("plan", "string", "Direct or Regular"),
        ("return_1yr_pct", "double", "Stated one-year return in percent"),
        ("return_3yr_pct", "double", "Stated three-year annualised return in percent"),
        ("return_5yr_pct", "double", "Stated five-year annualised return in percent"),
        ("benchmark_3yr_pct", "double", "Benchmark three-year annualised return in percent"),
        ("alpha", "double", "Stated alpha"),
        ("beta", "double", "Stated beta"),
        ("sharpe_ratio", "double", "Stated Sharpe ratio"),
        ("sortino_ratio", "double", "Stated Sortino ratio"),
        ("std_dev_ann_pct", "double", "Annualised standard deviation of returns in percent"),
        ("max_drawdown_pct", "double", "Largest peak-to-trough fall in percent"),
        ("aum_crore", "bigint", "Assets under management in crore rupees"),
        ("expense_ratio_pct", "double", "Expense ratio in percent"),
        ("morningstar_rating", "bigint", "Star rating"),
        ("risk_grade", "string", "Risk grade from Low to Very High"),
        ("expense_ratio_flag", "string", "OK when the expense ratio is within 0.1-2.5, else CHECK"),
        ("sharpe_flag", "string", "NEGATIVE when the Sharpe ratio is below 0, else OK"),
    ],
    "fact_aum": [
        ("date", "date", "Reporting date"),
        ("fund_house", "string", "Fund house"),
        ("aum_lakh_crore", "double", "Assets in lakh crore rupees"),
        ("aum_crore", "bigint", "Assets in crore rupees"),
        ("num_schemes", "bigint", "Number of schemes"),
    ],
    "fact_sip_industry": [
        ("month", "date", "First day of the month"),
        ("sip_inflow_crore", "bigint", "Industry SIP inflow in crore rupees"),
        ("active_sip_accounts_crore", "double", "Active SIP accounts in crore"),
        ("new_sip_accounts_lakh", "double", "New SIP accounts in lakh"),
        ("sip_aum_lakh_crore", "double", "SIP assets in lakh crore rupees"),
        ("yoy_growth_pct", "double", "Published year-on-year growth in percent"),
    ],
    "fact_category_inflows": [
        ("month", "date", "First day of the month"),
        ("category", "string", "Style category"),
        ("net_inflow_crore", "double", "Net inflow in crore rupees"),
    ],
    "fact_folio_count": [
        ("month", "date", "First day of the month"),
        ("total_folios_crore", "double", "All investor accounts in crore"),
        ("equity_folios_crore", "double", "Equity accounts in crore"),
        ("debt_folios_crore", "double", "Debt accounts in crore"),
        ("hybrid_folios_crore", "double", "Hybrid accounts in crore"),
        ("others_folios_crore", "double", "Other accounts in crore"),
    ],
    "fact_portfolio": [
        ("amfi_code", "bigint", "Scheme code"),
        ("stock_symbol", "string", "Exchange symbol of the stock"),
        ("stock_name", "string", "Company name"),
        ("sector", "string", "Sector of the company"),
        ("weight_pct", "double", "Share of the scheme's assets in percent"),
        ("market_value_cr", "double", "Market value in crore rupees"),
        ("current_price_inr", "double", "Share price in rupees"),
        ("portfolio_date", "date", "Portfolio disclosure date"),
    ],
    "fact_benchmark_indices": [
        ("date", "date", "Trading day"),
        ("index_name", "string", "Benchmark index"),
        ("close_value", "double", "Closing level"),
    ],
}


def raw_schema(name: str) -> StructType:
    """The declared raw schema of a feed as a ``StructType``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
