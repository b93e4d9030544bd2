import datetime as dt

from pyspark.sql import functions as F

from citylink.functions import (cap_passengers, decode_payment, decode_rate, decode_store_flag,
                                decode_vendor, floor_hour, lenient_double, parse_datetime,
                                repair_datetime)
from citylink.plans.complaints import date_screen


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decoders(spark):
    assert one_col(spark, ["1", "VTS", "4", "vts", None], decode_vendor) == ["CMT", "VTS", None, None, None]
    assert one_col(spark, ["2", "99", "", " 1"], decode_rate) == ["JFK", None, None, "Standard rate"]
    assert one_col(spark, ["Y", "0", "*", ""], decode_store_flag) == ["Stored", "Not a stored", None, None]
    assert one_col(spark, ["Cre", "No ", "NA ", "6", "VOID", " cash "], decode_payment) == [
        "Credit card", "No charge", "Unknown", "Voided trip", None, "Cash"]


def test_numbers(spark):
    assert one_col(spark, [0, 9, 10, None], cap_passengers, "int") == [0, 9, None, None]
    assert one_col(spark, ["", "nan", "abc", "2.5"], lenient_double) == [None, None, None, 2.5]


def test_datetimes(spark):
    got = one_col(spark, ["2014-03-04 08:15:00", "2014-02-30 01:00:00", "2014-1-05 01:02:03",
                          "pickup_time"], parse_datetime)
    assert got == [dt.datetime(2014, 3, 4, 8, 15), None, None, None]
    df = spark.createDataFrame([("03/04/1016", "24:00:00"), ("03/04/2016", ""),
                                ("12/31/1116", "10:00:00"), ("02/30/2015", "01:00:00")], "d string, t string")
    got = [r[0] for r in df.select(repair_datetime(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2016, 3, 4), None, dt.datetime(1116, 12, 31, 10), None]
    nxt = df.select(repair_datetime(F.col("d"), F.col("t"), midnight_next_day=True)).first()[0]
    assert nxt == dt.datetime(2016, 3, 5)


def test_floor_hour(spark):
    got = one_col(spark, [dt.datetime(2014, 3, 9, 2, 30, 5), dt.datetime(1969, 12, 31, 23, 59, 59)],
                  floor_hour, "timestamp_ntz")
    assert got == [dt.datetime(2014, 3, 9, 2), dt.datetime(1969, 12, 31, 23)]


def test_complaint_date_screen(spark):
    rows = [["x", "03/04/1026", "", "03/04/2016", "", "03/04/2016"],
            ["x", "03/04/1926", "", "03/04/2016", "", "03/04/2016"],
            ["x", "03/04/1116", "", "03/04/2016", "", "03/04/2016"],
            ["x", "03/04/2016", "", "", "", "03/04/2016"]]
    df = spark.createDataFrame([(r,) for r in rows], "fields array<string>")
    assert [r[0] for r in df.select(date_screen()).collect()] == [True, False, False, True]
