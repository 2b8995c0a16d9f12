"""Comparison helpers: run DuckDB statements over the raw tables and compare row multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

RAW_TABLES = ("fund_master", "nav_history", "investor_transactions", "scheme_performance", "portfolio_holdings",
              "nav_payloads", "aum_by_fund_house", "monthly_sip_inflows", "category_inflows",
              "industry_folio_count", "benchmark_indices")


def duckdb_rows(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if hasattr(v, "isoformat"):
        text = str(v)
        return text[:10] if text[10:].strip(" :0") == "" else text
    return v


def row_multiset(df: pd.DataFrame, places: int = 6) -> Counter:
    rows = []
    for r in df.itertuples(index=False):
        rows.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x, places) for x in r))
    return Counter(rows)


def ordered_rows(df: pd.DataFrame, places: int = 6) -> list:
    return [tuple(_norm(None if pd.isna(x) else x, places) for x in r) for r in df.itertuples(index=False)]


def _sort_key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) else (2, str(v)) for v in row)


def _plain(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.itertuples(index=False):
        row = []
        for x in r:
            if not isinstance(x, (list, tuple)) and pd.isna(x):
                row.append(None)
            elif isinstance(x, float):
                row.append(float(x))
            elif hasattr(x, "isoformat"):
                text = str(x)
                row.append(text[:10] if text[10:].strip(" :0") == "" else text)
            elif hasattr(x, "item"):
                row.append(x.item())
            else:
                row.append(x)
        out.append(tuple(row))
    return sorted(out, key=_sort_key)


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal as multisets of rows, floats compared with a relative tolerance.

    Two engines may round a decimal-to-double conversion one unit in the last
    place apart, so exact or fixed-place comparison of floats is too strict.
    """
    a, b = _plain(got), _plain(want)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, (int, float)):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif x != y:
                return False
    return True
