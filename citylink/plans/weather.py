"""Weather cleaning: fixed-width hourly station readings to one row per station and hour.

The station comes from the file name (``USAF-WBAN-YEAR``), never from the rows. Readings are
scaled to units (degrees Celsius, hPa, km/h, mm) and repeated station-hours are resolved by a
fixed priority, so the table has one reading per station and hour and joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.functions.codes import station_alias
from citylink.functions.timekeys import local_time

MISSING = -9999
# (column, offset, width, scale): the eight value fields after the timestamp.
READINGS = [
    ("air_temp_celsius", 13, 6, 0.1),
    ("dew_point_temp_celsius", 19, 6, 0.1),
    ("sea_level_pressure", 25, 6, 0.1),
    ("wind_direction", 31, 6, None),
    ("wind_speed_km_hr", 37, 6, 0.36),
    ("sky_condition_total_coverage_code", 43, 6, "text"),
    ("liquid_precipitation_mm_one_hour", 49, 6, "rain"),
    ("liquid_precipitation_mm_six_hours", 55, 6, "rain"),
]
WEATHER_COLUMNS = [
    "station", "time", "sky_condition_total_coverage_code", "air_temp_celsius",
    "dew_point_temp_celsius", "sea_level_pressure", "wind_direction", "wind_speed_km_hr",
    "liquid_precipitation_mm_one_hour", "liquid_precipitation_mm_six_hours",
]
# When two station ids report the same hour for one station, the first id here wins.
STATION_PRIORITY = ["725053", "725033"]
_FILE_ID = r"([0-9]+)-([0-9]+)-([0-9]+)[^/]*$"


def _cut(offset: int, width: int) -> Column:
    return F.trim(F.substring(F.col("line"), offset + 1, width))


def _number(text: Column) -> Column:
    v = text.try_cast("double")
    return F.when(~F.isnan(v) & (v != F.lit(MISSING)), v)


def cut_fields(lines: DataFrame) -> DataFrame:
    """Station, usaf id, hourly time and the scaled readings of every line of a study station."""
    usaf = F.regexp_extract("source_file", _FILE_ID, 1)
    time = F.try_make_timestamp_ntz(_cut(0, 4).try_cast("int"), _cut(5, 2).try_cast("int"),
                                    _cut(8, 2).try_cast("int"), _cut(11, 2).try_cast("int"),
                                    F.lit(0), F.lit(0))
    values = []
    for name, offset, width, scale in READINGS:
        raw = _number(_cut(offset, width))
        if scale == "text":
            value = F.when(raw.isNotNull(), _cut(offset, width))
        elif scale == "rain":
            value = F.when(raw == -1, F.lit(0.0)).otherwise(raw / 10)
        elif scale is None:
            value = raw
        elif scale == 0.1:
            value = raw / 10
        else:
            value = raw * scale
        values.append(value.alias(name))
    return (lines.withColumn("usaf", usaf)
            .withColumn("station", station_alias(F.col("usaf")))
            .where(F.col("station").isNotNull())
            .select("station", time.alias("time"), "usaf", "line", *values))


def one_reading_per_hour(readings: DataFrame) -> DataFrame:
    """Keep one row per (station, time): the preferred station id first, then the smallest line."""
    prio = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in STATION_PRIORITY]),
                                       F.col("usaf")), F.lit(len(STATION_PRIORITY) + 1))
    values = [c for c in readings.columns if c not in ("station", "time", "usaf", "line")]
    best = F.min_by(F.struct(*values), F.struct(prio.alias("p"), F.col("line").alias("l")))
    return (readings.where(F.col("time").isNotNull())
            .groupBy("station", "time").agg(best.alias("r"))
            .select("station", "time", *[F.col(f"r.{c}").alias(c) for c in values]))


def clean_weather(lines: DataFrame, zone: str | None = None) -> DataFrame:
    """Hourly weather per study station, one row per station and hour.

    Readings are recorded in UTC and keep that time by default. With a ``zone`` such as
    ``America/New_York``, ``time`` is the hour on the clocks there, as for trips and complaints, and ``utc_time``
    the recorded one. Of two readings in the hour that autumn repeats, the earlier stays.
    """
    readings = cut_fields(lines)
    if zone is None:
        return one_reading_per_hour(readings).select(*WEATHER_COLUMNS)
    local = readings.withColumns({"utc_time": F.col("time"), "time": local_time(F.col("time"), zone)})
    return one_reading_per_hour(local).select("station", "time", "utc_time", *WEATHER_COLUMNS[2:])
