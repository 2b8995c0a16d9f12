"""Snippets for the DuckDB statements that restate each job's rules in SQL.

Tests run those statements over the same raw tables and compare them with the
DataFrame jobs; the snippets spell the shared coercion rules once.
"""

from __future__ import annotations

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
MONTH_RE = r"[0-9]{4}-[0-9]{2}"
EDGE_SPACE_RE = r"^[\s\x0B\p{Z}\x{85}]+|[\s\x0B\p{Z}\x{85}]+$"
MISSING_TEXTS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                     "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
                     "'nan', 'null'")


def number(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') AND NOT isinf(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{DATE_RE}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def month(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{MONTH_RE}') THEN CAST(try_strptime({x} || '-01', '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '{DATE_RE}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def label(x: str) -> str:
    stripped = f"regexp_replace({x}, '{EDGE_SPACE_RE}', '', 'g')"
    return (f"array_to_string(list_transform(string_split({stripped}, ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


def exact_sum(x: str, scale: int = 6) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,{scale}))) AS DOUBLE)"


def mean_value(x: str) -> str:
    return f"avg(CAST({x} AS DOUBLE))"


def convert_when_all_parse(table: str, col: str) -> str:
    """Expression rewriting ``col`` as yyyy-MM-dd text when every value of ``table`` parses."""
    return (f"(CASE WHEN (SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {month(col)} IS NULL) = 0 "
            f"THEN strftime({month(col)}, '%Y-%m-%d') ELSE {col} END)")
