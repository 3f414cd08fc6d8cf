"""Calendar expressions on epoch seconds that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of epoch seconds, computed without any time zone setting."""
    return F.date_from_unix_date(F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year of epoch seconds, as a long; any 64-bit time has one.

    The Gregorian calendar repeats every 400 years. Times are moved by whole
    cycles into the years that dates can express, and their year moved back.
    """
    cycle = F.lit(146_097 * SECONDS_PER_DAY)
    place = F.pmod(ts, cycle)
    # the quotient is whole, and small enough for a double to hold it exactly
    cycles = F.round(ts.cast("double") / cycle - place / cycle).cast("long")
    return F.year(utc_date(place)).cast("long") + cycles * 400


def period_start(ts: Column, period_years: int = 5) -> Column:
    """UTC calendar year of ``ts`` rounded down to a multiple of ``period_years``; null if no INT can hold it."""
    year = utc_year(ts)
    start = year - F.pmod(year, F.lit(period_years))
    return F.when(start.between(-(2**31), 2**31 - 1), start).cast("int")
