"""Lenient parsers: bad text becomes null instead of failing the job.

Spark runs with ANSI semantics, where a plain cast of ``''`` raises; every parser here uses the
``try_`` forms and never raises on data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss', two digits for every field but the year.
_ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
# 'MM/dd/yyyy'
_US_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
# 'HH:mm:ss'
_TIME = r"^(\d{2}):(\d{2}):(\d{2})$"


def null_if_empty(c: Column) -> Column:
    """Empty text becomes null."""
    return F.when(c != F.lit(""), c)


def lenient_double(c: Column) -> Column:
    """Text to double; empty, unparsable and NaN give null."""
    d = c.try_cast("double")
    return F.when(~F.isnan(d), d)


def lenient_int(c: Column) -> Column:
    """Text to int; empty and unparsable give null."""
    return c.try_cast("int")


def cap_passengers(n: Column, limit: int = 9) -> Column:
    """Passenger counts above ``limit`` become null; zero is kept."""
    return F.when(n <= F.lit(limit), n)


def _sub(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def parse_datetime(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to ``timestamp_ntz``; anything else (or an invalid date) is null."""
    ok = c.rlike(_ISO_DATETIME)
    ts = F.try_make_timestamp_ntz(
        _sub(c, 1, 4), _sub(c, 6, 2), _sub(c, 9, 2), _sub(c, 12, 2), _sub(c, 15, 2), _sub(c, 18, 2))
    return F.when(ok, ts)


def parse_us_date(c: Column) -> Column:
    """'MM/dd/yyyy' text to a date; anything else (or an impossible date) is null."""
    ok = c.rlike(_US_DATE)
    d = F.try_make_timestamp_ntz(
        _part(c, _US_DATE, 3), _part(c, _US_DATE, 1), _part(c, _US_DATE, 2),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(ok, F.to_date(d))


def repaired_year(date_text: Column, pivot: int = 17) -> Column:
    """Year of a 'MM/dd/yyyy' text with the century repair applied.

    A year whose first two digits are at most 10 and last two at most ``pivot`` is read as 20yy
    (typing slips such as 1016 for 2016); other years are kept.
    """
    century = F.substring(date_text, 7, 2).try_cast("int")
    yy = F.substring(date_text, 9, 2).try_cast("int")
    year = F.substring(date_text, 7, 4).try_cast("int")
    return F.when((century <= 10) & (yy <= pivot), F.lit(2000) + yy).otherwise(year)


def repair_datetime(date_text: Column, time_text: Column, pivot: int = 17,
                    midnight_next_day: bool = False) -> Column:
    """Join a 'MM/dd/yyyy' date and a 'HH:mm:ss' time into one ``timestamp_ntz``.

    ``24:00:00`` means the start of the same day (or of the next day with
    ``midnight_next_day=True``). The century repair of :func:`repaired_year` applies. An empty or
    invalid date or time gives null.
    """
    date_ok = date_text.rlike(_US_DATE)
    time_ok = time_text.rlike(_TIME)
    hour = _part(time_text, _TIME, 1)
    minute = _part(time_text, _TIME, 2)
    second = _part(time_text, _TIME, 3)
    is_24 = time_text == F.lit("24:00:00")
    ts = F.try_make_timestamp_ntz(
        repaired_year(date_text, pivot), _part(date_text, _US_DATE, 1), _part(date_text, _US_DATE, 2),
        F.when(is_24, F.lit(0)).otherwise(hour), minute, second,
    )
    if midnight_next_day:
        ts = F.when(is_24, ts + F.expr("INTERVAL 1 DAY")).otherwise(ts)
    return F.when(date_ok & time_ok, ts)
