"""Dates stored as ``yyyymmdd`` integers, and day counts against a reference date.

All functions build JVM-side column expressions (no Python UDF), so they stay
inside whole-stage code generation. They never raise on bad input: a value
that is not a real Gregorian date decodes to the fallback date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab import AS_OF

# Smallest and largest values that can spell a date: 0001-01-01 and 9999-12-31.
MIN_YYYYMMDD = 10101
MAX_YYYYMMDD = 99991231


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def _parts(v: Column):
    year = F.floor(v / 10000)
    month = F.floor(v / 100) % 100
    day = v % 100
    return year, month, day


def is_valid_yyyymmdd(c) -> Column:
    """True when the integer spells a real Gregorian date, NULL for NULL."""
    v = _col(c).cast("long")
    year, month, day = _parts(v)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (F.when(month == 2, F.when(leap, 29).otherwise(28))
                  .when(month.isin(4, 6, 9, 11), 30)
                  .otherwise(31))
    return (v.between(MIN_YYYYMMDD, MAX_YYYYMMDD)
            & month.between(1, 12)
            & (day >= 1) & (day <= month_days))


def decode_yyyymmdd(c, fallback: str | _dt.date | None = AS_OF) -> Column:
    """The date spelled by a ``yyyymmdd`` integer; ``fallback`` when missing or invalid.

    With ``fallback=None`` the result is NULL for such values.
    """
    v = _col(c).cast("long")
    year, month, day = _parts(v)
    # Arguments are clamped into range so that make_date never raises; the
    # validity test picks the rows where the clamped value is the real one.
    safe = F.date_add(
        F.make_date(F.least(F.greatest(year, F.lit(1)), F.lit(9999)).cast("int"),
                    F.least(F.greatest(month, F.lit(1)), F.lit(12)).cast("int"),
                    F.lit(1)),
        F.least(F.greatest(day - 1, F.lit(0)), F.lit(30)).cast("int"))
    decoded = F.when(is_valid_yyyymmdd(v), safe)
    if fallback is None:
        return decoded
    return F.coalesce(decoded, date_lit(fallback))


def days_since(d, as_of: str | _dt.date = AS_OF, missing: int = -1) -> Column:
    """``as_of - d`` in days; ``missing`` when ``d`` is NULL."""
    return F.coalesce(F.datediff(date_lit(as_of), _col(d)), F.lit(missing)).cast("int")


def days_until(d, as_of: str | _dt.date = AS_OF, missing: int = -1) -> Column:
    """``d - as_of`` in days; ``missing`` when ``d`` is NULL."""
    return F.coalesce(F.datediff(_col(d), date_lit(as_of)), F.lit(missing)).cast("int")


def months_since(d, as_of: str | _dt.date = AS_OF, missing: int = -1) -> Column:
    """Whole 30-day months before ``as_of``, rounding toward minus infinity.

    Calendar months play no part: 30 days before is 1, one day after is -1.
    """
    days = F.datediff(date_lit(as_of), _col(d))
    return F.coalesce(F.floor(days / 30), F.lit(missing)).cast("int")
