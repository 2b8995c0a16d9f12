"""Refreshing stored tables against full rebuilds, and realised gains against plain queues.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fundlake.plans import cleaning, gains, refresh

TRANSACTIONS = ("investor_id string, transaction_date string, amfi_code long, transaction_type string, amount_inr string, state string, city string, "
                "city_tier string, age_group string, gender string, annual_income_lakh double, payment_mode string, kyc_status string")


def nav_row(rng):
    day = dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(300))
    date = rng.choice([str(day)] * 9 + [None, "31/12/2024"])
    return rng.choice([1, 1, 1, 2, 3, None]), date, rng.choice([f"{rng.uniform(5, 50):.2f}"] * 5 + [None, "N.A.", "0", "-1", "7.5"])


def transaction(rng):
    return (f"I{rng.randrange(3)}", rng.choice(["2024-01-05", "2024-03-09", None, "bad"]), rng.choice([1, None]), rng.choice(["SIP", " sip ", "Switch"]),
            rng.choice(["5000", "5000.0", "0", "12"]), *[None] * 5, 1.5, rng.choice(["UPI", None]), "Verified")


def rows_of(df):
    return Counter(tuple(row) for row in df.collect())


@pytest.mark.parametrize("seed", range(2))
def test_refresh_ends_where_a_rebuild_ends(spark, scratch, seed):
    rng = random.Random(seed)
    deliveries = []
    for size in (120, 30, 12):
        nav, made = [nav_row(rng) for _ in range(size)], [transaction(rng) for _ in range(size // 3)]
        if deliveries:  # repeats of earlier rows, and a correction far back
            nav += deliveries[0][0][:10] + [(2, "2023-12-01", "0")]
            made += deliveries[0][1][:5]
        deliveries.append((nav, made))

    def frames(parts):
        nav, made = ([row for part in parts for row in part[k]] for k in (0, 1))
        return spark.createDataFrame(nav, "amfi_code long, date string, nav string"), spark.createDataFrame(made, TRANSACTIONS)

    refresh.load(spark, scratch, *frames(deliveries[:1]))
    for n in (2, 3):
        before = {table: rows_of(refresh.read_stored(spark, scratch, table)) for table in refresh.TABLES}
        report = {row.table_name: row for row in refresh.refresh(spark, scratch, *frames(deliveries[n - 1:n])).collect()}
        nav, made = frames(deliveries[:n])
        fact = cleaning.clean_nav_history(nav)
        rebuilt = {"fact_nav": fact, "fact_transactions": cleaning.clean_investor_transactions(made), "dim_date": cleaning.build_dim_date(fact)}
        for table, want in rebuilt.items():
            want = rows_of(want)
            assert rows_of(refresh.read_stored(spark, scratch, table)) == want, table
            assert tuple(report[table])[1:] == (before[table].total(), want.total(), (before[table] - want).total(), (want - before[table]).total())
    again = refresh.refresh(spark, scratch, *frames(deliveries[1:])).collect()
    assert all(row.rows_before == row.rows_after and row.rows_removed == row.rows_added == 0 for row in again)


def test_a_stopped_refresh_can_be_run_again(spark, scratch, monkeypatch):
    schema = "amfi_code long, date string, nav string"
    old = [(1, "2024-01-01", "10"), (1, "2024-01-02", None), (1, "2024-02-01", "12")]
    new = [(1, "2023-12-31", "5"), (1, "2024-01-01", "0")]
    none = spark.createDataFrame([], TRANSACTIONS)
    refresh.load(spark, scratch, spark.createDataFrame(old, schema), none)
    write = refresh._write

    def stop(df, folder, table, *args, **kwargs):
        if table == "nav_rows":
            raise KeyboardInterrupt
        write(df, folder, table, *args, **kwargs)

    monkeypatch.setattr(refresh, "_write", stop)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh(spark, scratch, spark.createDataFrame(new, schema), none)
    monkeypatch.setattr(refresh, "_write", write)
    refresh.refresh(spark, scratch, spark.createDataFrame(new, schema), none)
    assert rows_of(refresh.read_stored(spark, scratch, "fact_nav")) == rows_of(
        cleaning.clean_nav_history(spark.createDataFrame(old + new, schema)))


def fifo(rows):
    """Gains by plain queues of purchases, day by day."""
    days = defaultdict(lambda: [Decimal(0), Decimal(0), None])
    for investor, code, day, kind, amount, nav in rows:
        if investor is None or nav is None:
            continue
        units = Decimal(repr(amount / nav)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        days[investor, code, day][kind == "Redemption"] += units
        days[investor, code, day][2] = nav
    held, out = defaultdict(list), {}
    for (investor, code, day), (bought, sold, nav) in sorted(days.items()):
        queue = held[investor, code]
        if bought:
            queue.append([day, nav, bought])
        while sold and queue:
            taken = min(sold, queue[0][2])
            out[investor, code, day, queue[0][0]] = (taken, nav, queue[0][1])
            sold -= taken
            queue[0][2] -= taken
            if not queue[0][2]:
                queue.pop(0)
        if sold:
            out[investor, code, day, None] = (sold, nav, None)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_gains_match_plain_queues(spark, seed):
    rng = random.Random(seed)
    navs = {(code, day): rng.choice([10.0, 12.5, 7.3333, 0.0007]) for code in (1, 2) for day in range(40)}
    rows = []
    for _ in range(900):
        code, day = rng.choice([1, 1, 2]), rng.randrange(40)
        kind = rng.choice(["SIP", "Lumpsum", "Redemption", "Redemption"])
        rows.append((rng.choice(["a", "a", "a", "b", "c", None]), code, dt.date(2024, 1, 1) + dt.timedelta(day), kind,
                     rng.choice([0.001, 100.0, 1000.0, 2500.0, 33.33]), None if day == 7 else navs[code, day]))
    frame = spark.createDataFrame(rows, "investor_id string, amfi_code long, transaction_date date, transaction_type string, amount_inr double, nav double")
    found = gains.realised_gains_fifo(frame.repartition(5)).collect()
    want = fifo(rows)
    assert len(found) == len(want) > 50 and any(row.purchase_date is None for row in found)
    for row in found:
        units, sold_at, bought_at = want[row.investor_id, row.amfi_code, row.redemption_date, row.purchase_date]
        assert row.units == float(units) and row.proceeds_inr == pytest.approx(float(units) * sold_at)
        if bought_at is None:
            assert row.cost_inr is row.gain_inr is row.holding_days is None
        else:
            assert row.cost_inr == pytest.approx(float(units) * bought_at)
            assert row.gain_inr == pytest.approx(float(units) * (sold_at - bought_at), abs=1e-9)
            assert row.holding_days == (row.redemption_date - row.purchase_date).days
