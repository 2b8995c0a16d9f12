"""Column-level coercions, labels and flags.

Every function here returns a ``Column`` built from built-in expressions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  Anything else (NaN, inf, 1,024.50,
# N.A., hexadecimal floats, padded text) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Dates are written yyyy-MM-dd; months yyyy-MM.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"

# Texts a CSV reader treats as missing values (the pandas defaults), compared
# exactly: case-sensitive and untrimmed.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Unicode white space stripped from either end of a label: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, the spaces U+2000 to U+200A, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic
# space.
UNICODE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                 + "\u2028\u2029\u202f\u205f\u3000")

# Decimal type used for money and NAV totals.  Summing exact decimals makes a
# total independent of how rows are split across tasks.
SUM_DECIMAL = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(c: Column | str) -> Column:
    """Parse text as a double; anything that is not plain decimal notation is NULL.

    Infinite results (an exponent too large for a double) are NULL as well.
    """
    c = _col(c)
    value = c.cast("string").try_cast("double")
    return F.when(c.cast("string").rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def coerce_date(c: Column | str) -> Column:
    """Parse a yyyy-MM-dd calendar date; malformed or impossible dates are NULL."""
    c = _col(c).cast("string")
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def coerce_month(c: Column | str) -> Column:
    """Parse yyyy-MM (first of the month) or yyyy-MM-dd into a DATE, else NULL."""
    c = _col(c).cast("string")
    return (F.when(c.rlike(MONTH_PATTERN), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))
            .when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, ...) at both ends."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACE))


def normalize_label(c: Column | str) -> Column:
    """Strip Unicode white space and title-case each space-separated word.

    NULL stays NULL.
    """
    return F.initcap(strip_unicode_space(_col(c).cast("string")))


def map_labels(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    c = _col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == source, F.lit(target)) if out is None
               else out.when(c == source, F.lit(target)))
    return c if out is None else out.otherwise(c)


def range_flag(c: Column | str, lo: float = 0.1, hi: float = 2.5,
               inside: str = "OK", outside: str = "CHECK") -> Column:
    """``inside`` when lo <= value <= hi, else ``outside``; a missing value is outside."""
    c = _col(c)
    return F.when(c.between(F.lit(lo), F.lit(hi)), F.lit(inside)).otherwise(F.lit(outside))


def negative_flag(c: Column | str, negative: str = "NEGATIVE", other: str = "OK") -> Column:
    """``negative`` below 0, else ``other``; a missing value counts as ``other``."""
    c = _col(c)
    return F.when(c < 0, F.lit(negative)).otherwise(F.lit(other))


def month_key(c: Column | str) -> Column:
    """yyyy-MM text of a date; NULL for a NULL date."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c: Column | str) -> Column:
    """First day of the date's month as a DATE."""
    return F.trunc(_col(c), "month")


def is_missing_text(c: Column | str) -> Column:
    """True when the value is NULL or exactly one of ``MISSING_TEXTS``."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TEXTS)


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Sum as an exact decimal, returned as a double, so that it doesn't depend on the order of rows.

    Values are rounded to ``scale`` places, but tiny ones to 30.  Values too large for such a decimal are
    added in double precision.  NULL when there are no values.
    """
    value = _col(c)
    size = F.abs(value.cast("double"))
    tiny, huge = (size > 0) & (size < 10.0 ** (3 - scale)), size >= 10.0 ** (30 - scale)
    usual = F.sum(F.when(~tiny & ~huge, value).cast(f"decimal(38,{scale})")).cast("double")
    others = (F.sum(F.when(tiny, value).cast("decimal(38,30)")).cast("double"), F.sum(F.when(huge, value.cast("double"))))
    known = F.coalesce(usual, *others)
    return F.when(known.isNotNull(), sum((F.coalesce(part, F.lit(0.0)) for part in others), F.coalesce(usual, F.lit(0.0))))


def mean_value(c: Column | str) -> Column:
    """Mean of all values in double precision, however small they are."""
    return F.avg(_col(c).cast("double"))
