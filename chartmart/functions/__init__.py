"""Column expressions shared by every layer: text clean-up, lenient dates,
rounding and NULL-aware arg-min/arg-max."""

from chartmart.functions.exprs import (
    iso_monday,
    lenient_date,
    lower_text,
    min_by_present,
    max_by_present,
    most_common,
    null_if_empty,
    round_half_away,
    round_ratio,
    trim_text,
    yyyymmdd,
)

__all__ = [
    "iso_monday",
    "lenient_date",
    "lower_text",
    "min_by_present",
    "max_by_present",
    "most_common",
    "null_if_empty",
    "round_half_away",
    "round_ratio",
    "trim_text",
    "yyyymmdd",
]
