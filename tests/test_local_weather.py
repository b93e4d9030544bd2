import datetime as dt

import pytest

from citylink.plans import queries as q
from citylink.plans.study import Study
from citylink.plans.weather import clean_weather


def line(time, celsius):
    return f"{time:%Y %m %d %H} {celsius * 10:5d}" + " -9999" * 7


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_both_clock_changes_of_2014(spark, session_zone):
    start = {dt.datetime(2014, 3, 9, 5): 0, dt.datetime(2014, 11, 2, 4): 10, dt.datetime(2014, 1, 1, 3): 20}
    lines = [("isd_lite/744860-94789-2014.gz", line(at + dt.timedelta(hours=h), c + h)) for at, c in start.items() for h in range(4)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = clean_weather(spark.createDataFrame(lines, "source_file string, line string"), "America/New_York").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    found = {r.time: (r.utc_time.hour, r.air_temp_celsius) for r in rows}
    at = lambda month, day, hour: dt.datetime(2014, month, day, hour)
    assert found == {
        at(3, 9, 0): (5, 0), at(3, 9, 1): (6, 1), at(3, 9, 3): (7, 2), at(3, 9, 4): (8, 3),
        # One o'clock comes twice; the earlier reading stays.
        at(11, 2, 0): (4, 10), at(11, 2, 1): (5, 11), at(11, 2, 2): (7, 13),
        dt.datetime(2013, 12, 31, 22): (3, 20), dt.datetime(2013, 12, 31, 23): (4, 21), at(1, 1, 0): (5, 22), at(1, 1, 1): (6, 23)}


def test_complaints_meet_the_weather_of_their_own_hour(spark, small_dir):
    zone = "America/New_York"
    weather = {(r.station, r.time): r.air_temp_celsius for r in Study(spark, small_dir, zone).weather.collect()}
    rows = q.complaints_with_weather(spark, small_dir, weather_zone=zone).collect()
    hour = lambda t: t and t.replace(minute=0, second=0)
    assert rows and all(r.air_temp_celsius == weather.get((r.station, hour(r.start_datetime))) for r in rows)
    assert sum(r.air_temp_celsius is not None for r in rows)
