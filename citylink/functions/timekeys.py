"""Time keys: hour buckets and epoch text, all on wall-clock ``timestamp_ntz`` values.

Both keys are computed from the wall-clock fields, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_hour(ts: Column) -> Column:
    """Round a ``timestamp_ntz`` down to the hour, keeping the NTZ type.

    The hour is put together from the date and the hour of the wall clock. Differences between
    times would pass through the session time zone, where some hours don't exist.
    """
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def local_time(utc: Column, zone: str) -> Column:
    """A UTC ``timestamp_ntz`` on the clock of ``zone`` (``America/New_York``), daylight saving included.

    Clocks that go back show an hour twice, so two times may become one; the hour they skip in
    spring never comes out.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time."""
    return (F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def epoch_seconds_text(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time, as text."""
    return epoch_seconds(ts).cast("string")
