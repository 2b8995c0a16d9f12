"""Physical-plan properties: pushdown, partial aggregation, shuffle counts, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from fundlake import jobs
from fundlake.plans import cleaning
from fundlake.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import row_multiset


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_nav_cleaning_runs_in_the_jvm_with_two_exchanges(spark):
    # A feed read with enough partitions is not spread, so only the cleaning's own exchanges remain.
    raw = read_table(spark, data_dir("sf0.001"), "nav_history")
    plan = plan_text(cleaning.clean_nav_history(raw))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # One exchange after the map-side de-duplication, one by scheme for both windows.
    assert plan.count("Exchange (") == 2 or plan.count("+- Exchange") == 2
    assert "PushedFilters: [IsNotNull(amfi_code)]" in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(jobs.low_expense_funds(spark, data_dir("sf0.001")))
    assert "LessThan(expense_ratio_pct,1.0)" in plan
    plan = plan_text(jobs.average_nav_by_fund(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<amfi_code:bigint,date:string,nav:string>" in plan


def test_aggregates_combine_before_the_shuffle(spark):
    plan = plan_text(jobs.transactions_by_state(spark, data_dir("sf0.001")))
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_transactions_are_not_grouped_by_all_columns_before_the_shuffle(spark):
    # They hardly repeat, so each reading task would hold nearly all of its rows.
    for query in (jobs.clean_investor_transactions, jobs.duplicate_transaction_groups, jobs.amount_by_transaction_type):
        tree = plan_text(query(spark, data_dir("sf0.001"))).split("\n\n")[0]
        reading = tree.rsplit("Exchange", 1)[1]
        assert "Scan parquet" in reading and "Aggregate" not in reading


def test_overlap_does_not_broadcast_the_repeated_side(spark):
    assert "Broadcast" not in plan_text(jobs.scheme_holdings_overlap(spark, data_dir("sf0.001")))


def test_lookthrough_spreads_investors_before_adding_sectors(spark):
    tree = plan_text(jobs.investor_sector_lookthrough(spark, data_dir("sf0.001"))).split("\n\n")[0]
    # The sums and the investor's total use the partitions that the positions already have.
    after = tree.split("Exchange", 1)[0]
    assert "Window" in after and after.count("HashAggregate") == 2 and "BroadcastHashJoin LeftOuter" in after


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_text(jobs.top_investors_per_state(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "TakeOrderedAndProject" in plan_text(jobs.top_funds_by_return(spark, data_dir("sf0.001")))


def test_fixed_size_index_returns_are_broadcast(spark):
    assert "BroadcastHashJoin" in plan_text(jobs.beta_alpha_vs_benchmark(spark, data_dir("sf0.001")))


def test_results_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/nav_history.parquet")
    one = cleaning.clean_nav_history(raw.coalesce(1)).toPandas()
    many = cleaning.clean_nav_history(raw.repartition(7, F.rand(seed=1))).toPandas()
    assert row_multiset(one) == row_multiset(many)
    txns = spark.read.parquet(f"{data_dir('odd')}/investor_transactions.parquet")
    from fundlake.plans.reports import transactions_by_state
    a = transactions_by_state(cleaning.clean_investor_transactions(txns.coalesce(1))).toPandas()
    b = transactions_by_state(cleaning.clean_investor_transactions(txns.repartition(5, F.rand(seed=2)))).toPandas()
    assert row_multiset(a, places=10) == row_multiset(b, places=10)


def test_cleaned_nav_is_positive_and_calendar_has_no_gaps(spark):
    nav = jobs.clean_nav_history(spark, data_dir("odd"))
    assert nav.where(~(F.col("nav") > 0)).count() == 0
    dim = jobs.build_dim_date(spark, data_dir("odd")).orderBy("date").toPandas()
    gaps = dim["date"].diff().dropna().map(lambda d: d.days)
    assert (gaps == 1).all()
