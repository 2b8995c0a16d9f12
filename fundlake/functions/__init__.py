"""Column expressions shared by the cleaning jobs and reports."""

from fundlake.functions.columns import (
    DATE_PATTERN,
    MISSING_TEXTS,
    MONTH_PATTERN,
    NUMBER_PATTERN,
    SUM_DECIMAL,
    coerce_date,
    coerce_month,
    coerce_number,
    mean_value,
    exact_sum,
    is_missing_text,
    map_labels,
    month_key,
    month_start,
    negative_flag,
    normalize_label,
    range_flag,
    strip_unicode_space,
)
