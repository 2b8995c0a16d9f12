"""Money-weighted return (XIRR) of a dated cash-flow series.

The solver is a small numpy kernel run inside Arrow-batched pandas UDFs.  The
module is registered for pickling by value, so executors run it even when
the package is not installed on them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Rates are searched strictly inside (-0.99, 10).
RATE_LOW, RATE_HIGH = -0.99, 10.0


def _npv(rates, years, flows):
    return (flows[None, :] * np.power(1.0 + rates[:, None], -years[None, :])).sum(axis=1)


def _search_grid():
    # Dense near 0 (where roots usually are), coarser towards the ends.
    above = np.geomspace(1e-6, RATE_HIGH - 1e-9, 160)
    below = -np.geomspace(1e-6, -RATE_LOW - 1e-9, 160)
    return np.unique(np.concatenate([below, [0.0], above]))


_GRID = _search_grid()


def solve_xirr(days, flows):
    """Rate r in (-0.99, 10) with sum(flow * (1 + r) ** (-days / 365)) = 0.

    ``days`` counts from the first flow.  A dense grid locates sign changes;
    each bracket is bisected and the root nearest 0 is returned.  None when no
    root lies in the range.
    """
    days = np.asarray(days, dtype=float)
    flows = np.asarray(flows, dtype=float)
    if flows.size == 0:
        return None
    years = days / 365.0
    grid = _GRID
    with np.errstate(over="ignore", invalid="ignore"):
        values = _npv(grid, years, flows)
    finite = np.isfinite(values)
    grid, values = grid[finite], values[finite]
    roots = list(grid[values == 0])
    for i in np.nonzero(np.sign(values[:-1]) * np.sign(values[1:]) < 0)[0]:
        roots.append(_refine(grid[i], grid[i + 1], values[i], years, flows))
    if not roots:
        return None
    return float(min(roots, key=abs))


def _refine(lo, hi, f_lo, years, flows):
    """Root inside a sign-changing bracket: Newton steps, falling back to bisection
    whenever a step would leave the bracket."""
    x = 0.5 * (lo + hi)
    for _ in range(100):
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            discount = np.power(1.0 + x, -years)
            f = float((flows * discount).sum())
            df = float((-years * flows * discount / (1.0 + x)).sum())
        if f == 0.0:
            return x
        if np.sign(f) == np.sign(f_lo):
            lo, f_lo = x, f
        else:
            hi = x
        step = x - f / df if df != 0.0 and np.isfinite(df) else None
        x_next = step if step is not None and lo < step < hi else 0.5 * (lo + hi)
        if abs(x_next - x) <= 1e-14 * max(1.0, abs(x)) or hi - lo <= 1e-15 * max(1.0, abs(x)):
            return x_next
        x = x_next
    return x


def xirr_series(days: pd.Series, flows: pd.Series) -> pd.Series:
    """Vectorised entry point: one XIRR per pair of day and flow arrays."""
    return pd.Series([solve_xirr(d, f) for d, f in zip(days, flows)], dtype="float64")


xirr_udf = F.pandas_udf(xirr_series, DoubleType())

cloudpickle.register_pickle_by_value(sys.modules[__name__])
