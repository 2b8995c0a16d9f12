"""Column coercions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundlake.functions.columns import coerce_date, coerce_month, coerce_number, normalize_label

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
EDGE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

number_text = st.text(alphabet="0123456789+-.eE, aNIf", max_size=8)
label_text = st.text(alphabet="sipSIPlumRED \t\xa0\u3000\u2028\u1680\x85\x1f-", max_size=10)
date_text = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)).map(lambda d: d.isoformat()),
    st.from_regex(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,3}", fullmatch=True),
    st.text(alphabet="0123456789-/ ", max_size=11))

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_number(text):
    if not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def _python_label(text):
    stripped = text.strip(EDGE_SPACE)
    return " ".join(w[:1].upper() + w[1:].lower() for w in stripped.split(" "))


def _python_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _python_month(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}", text):
        return _python_date(text + "-01")
    return _python_date(text)


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=200))
def test_coerce_number(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", coerce_number("t").alias("v")).collect()
    for r in rows:
        assert r.v == _python_number(r.t), r.t


@SETTINGS
@given(st.lists(label_text, min_size=1, max_size=200))
def test_normalize_label(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalize_label("t").alias("v")).collect()
    for r in rows:
        assert r.v == _python_label(r.t), repr(r.t)


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=200))
def test_coerce_dates(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", coerce_date("t").alias("d"), coerce_month("t").alias("m")).collect()
    for r in rows:
        assert r.d == _python_date(r.t), r.t
        assert r.m == _python_month(r.t), r.t
