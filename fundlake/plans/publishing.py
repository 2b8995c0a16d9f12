"""What readers of the stored warehouse get: its standing reports as one book, and its data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from fundlake.plans import reports
from fundlake.plans.quality import union_all
from fundlake.schemas import WAREHOUSE_TABLES


def stored_reports(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The ten standing reports by name, read from the tables stored in ``database``.

    The stored tables are clean already, so no report repeats the cleaning.
    """
    def table(name: str) -> DataFrame:
        return spark.table(f"`{database}`.`{name}`")

    return {
        "top_fund_houses_by_aum": reports.top_fund_houses_by_aum(table("fact_aum")),
        "monthly_average_nav": reports.monthly_average_nav(table("fact_nav")),
        "sip_growth": reports.sip_growth(table("fact_sip_industry")),
        "transactions_by_state": reports.transactions_by_state(table("fact_transactions")),
        "low_expense_funds": reports.low_expense_funds(table("dim_fund")),
        "top_funds_by_return": reports.top_funds_by_return(table("fact_performance"), table("dim_fund")),
        "negative_sharpe_funds": reports.negative_sharpe_funds(table("fact_performance"), table("dim_fund")),
        "amount_by_transaction_type": reports.amount_by_transaction_type(table("fact_transactions")),
        "funds_per_category": reports.funds_per_category(table("dim_fund")),
        "average_nav_by_fund": reports.average_nav_by_fund(table("fact_nav")),
    }


def _page(name: str, report: DataFrame) -> DataFrame:
    """A report's first two descriptive columns as text and its first two other columns as numbers."""
    descriptive = [f.name for f in report.schema.fields
                   if isinstance(f.dataType, (StringType, DateType)) or f.name == "amfi_code"]
    numbers = [c for c in report.columns if c not in descriptive]

    def pick(columns: list[str], at: int, kind: str) -> F.Column:
        return (F.col(columns[at]) if at < len(columns) else F.lit(None)).cast(kind)

    return report.select(
        F.lit(name).alias("report"), pick(descriptive, 0, "string").alias("label"), pick(descriptive, 1, "string").alias("detail"),
        pick(numbers, 0, "double").alias("value"), pick(numbers, 1, "double").alias("second_value"))


def report_book(spark: SparkSession, database: str) -> DataFrame:
    """All standing reports of the stored warehouse in one table of labels and values."""
    return union_all([_page(name, report) for name, report in stored_reports(spark, database).items()])


def data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """Description of every stored table and column, as kept with the tables themselves."""
    rows = []
    for name in WAREHOUSE_TABLES:
        about = spark.catalog.getTable(f"`{database}`.`{name}`").description
        for position, field in enumerate(spark.table(f"`{database}`.`{name}`").schema.fields, 1):
            rows.append((name, position, field.name, field.dataType.simpleString(), about, field.metadata.get("comment")))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string, "
                                       "table_description string, column_description string")
