"""Decimal-year dates.

Effort rows carry ``dec_date``: the year plus the fraction of the year elapsed
at the start of the day, ``year + (day of year - 1) / days in year``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of


def days_in_year(year) -> Column:
    return F.dayofyear(F.make_date(col_of(year), F.lit(12), F.lit(31)))


def decimal_date(date) -> Column:
    """Start-of-day decimal year of a DATE column, as double."""
    d = col_of(date)
    return F.year(d).cast("double") + (F.dayofyear(d) - 1).cast("double") / days_in_year(F.year(d)).cast("double")


def nearest_day(dec) -> Column:
    """Calendar day whose start-of-day decimal year lies nearest ``dec`` (ties to the later day).

    NULL, NaN and values outside years 1..9998 give NULL.
    """
    x = col_of(dec)
    ok = x.isNotNull() & ~F.isnan(x) & (x >= 1.0) & (x < 9999.0)
    year = F.floor(x).cast("int")
    n = days_in_year(year).cast("double")
    offset = F.floor((x - year.cast("double")) * n + F.lit(0.5)).cast("int")
    return F.when(ok, F.date_add(F.make_date(year, F.lit(1), F.lit(1)), offset))


def utc_date(ts="ts"):
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
