"""Column helpers that pin down the warehouse's value rules.

Every rule here exists because the plain Spark expression gives a different
answer from the one the warehouse promises:

* text is trimmed of all Unicode white space (U+00A0 included), not only ASCII;
* lower-casing maps the dotted capital I to a single ``i``;
* lenient dates need year, month and day, accept ``/`` as well as ``-`` and
  reject year 0000, where Spark alone would read ``2020`` as 2020-01-01;
* rounding is half away from zero on the decimal shift of the double;
* arg-min/arg-max skip rows whose value is NULL instead of returning it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for Unicode white space (includes U+00A0 and U+3000).
_WS = r"[\p{IsWhite_Space}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def null_if_empty(c: Column | str) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def lower_text(c: Column | str) -> Column:
    """Lower-case text, mapping the dotted capital I to a plain ``i``."""
    return F.lower(F.replace(_col(c), F.lit("İ"), F.lit("i")))


def lenient_date(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY/MM/DD``; anything else (``2020``,
    ``2020-05``, ``0000``, impossible days) becomes NULL."""
    c = _col(c)
    well_formed = c.rlike(r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}$") & ~c.startswith("0000")
    return F.when(well_formed, F.try_to_date(F.regexp_replace(c, "/", "-"), "yyyy-M-d"))


def iso_monday(c: Column | str) -> Column:
    """Monday of the ISO week of a date, as a date."""
    return F.trunc(_col(c), "week")


def yyyymmdd(c: Column | str) -> Column:
    """Integer date key such as 20250106."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    The value is shifted by ``10**digits``, rounded to a whole number and
    shifted back, so that a negative zero never appears.  A ratio such as 201/200
    is no longer exact as a double; ``round_ratio`` rounds it from its two parts.
    """
    scale = float(10**digits)
    shifted = F.round(_col(c).cast("double") * F.lit(scale), 0)
    return shifted / F.lit(scale) + F.lit(0.0)


def round_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Round a ratio of whole numbers half away from zero, so that 201/200 at two
    places gives 1.01; NULL if the denominator is 0."""
    scale = float(10**digits)
    return F.round(F.try_divide(numerator * F.lit(scale), denominator), 0) / F.lit(scale) + F.lit(0.0)


def sort_key(*cols: Column | str) -> Column:
    """A struct that orders like ``cols`` ascending with NULLs last in every
    field (Spark's own struct order puts a NULL field first)."""
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields += [c.isNull().alias(f"_null{i}"), c.alias(f"_value{i}")]
    return F.struct(*fields)


def sort_key_value(key: Column, index: int) -> Column:
    """Field ``index`` of a ``sort_key`` struct."""
    return key.getField(f"_value{index}")


def min_by_present(value: Column | str, *order: Column | str) -> Column:
    """``value`` from the row with the smallest ``order`` (NULLs last) among
    rows whose value is not NULL; the value itself breaks remaining ties."""
    value = _col(value)
    return F.min_by(value, F.when(value.isNotNull(), sort_key(*order, value)))


def max_by_present(value: Column | str, *order: Column | str) -> Column:
    """``value`` from the row with the greatest ``order`` among rows whose
    value is not NULL; the greater value breaks remaining ties."""
    value = _col(value)
    key = F.struct(*[_col(o) for o in order], value)
    return F.max_by(value, F.when(value.isNotNull(), key))


def most_common(c: Column | str) -> Column:
    """Most frequent non-NULL value; ties go to the smallest string."""
    return F.mode(_col(c), deterministic=True)
