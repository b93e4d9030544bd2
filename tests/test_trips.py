import datetime as dt
import re

from pyspark.sql import functions as F

from citylink.plans import trips


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line string")


Y2009 = "landing/yellow/yellow_tripdata_2009-03/chunk-000.csv"
Y2016 = "landing/yellow/yellow_tripdata_2016-09/chunk-000.csv"
Y2017 = "landing/yellow/yellow_tripdata_2017-03/chunk-000.csv"
Y2015 = "landing/yellow/yellow_tripdata_2015-03/chunk-000.csv"
ROW_2009 = "VTS,2009-03-04 08:15:00,2009-03-04 08:27:00,1,2.4,-73.98,40.75,,,-73.96,40.78,CASH,9.0,0.5,,0,0,9.5"
ROW_2015 = "2,2015-03-04 08:15:00,2015-03-04 08:27:00,2,2.0,-73.98,40.75,1,N,-73.96,40.78,1,9.0,0.5,0.5,2.0,0,0.3,12.3"
ROW_2016 = "1,2016-09-04 08:15:00,2016-09-04 08:27:00,1,1.1,1,N,170,48,2,6.0,0,0.5,0,0,0.3,6.8,,"
ROW_2017 = "1,2017-03-04 08:15:00,2017-03-04 08:57:00,1,17.0,2,Y,132,170,1,52.0,0,0.5,10.0,5.5,0.3,68.3"


def test_layouts_and_widths(spark):
    df = lines_df(spark, [
        (Y2009, ROW_2009), (Y2015, ROW_2015), (Y2016, ROW_2016), (Y2017, ROW_2017),
        (Y2016, ROW_2017),  # 17 fields inside a late-2016 file
        (Y2009, "vendor_name,pickup"), (Y2009, ""), (Y2009, ROW_2009 + ",extra"),
        ("landing/green/green_tripdata_2015-01/chunk-000.csv", ROW_2015),
    ])
    out = trips.harmonize_trip_lines(df).orderBy("year", "month").collect()
    assert [(r.year, r.month) for r in out] == [(2009, 3), (2015, 3), (2016, 9), (2017, 3)]
    r09, r15, r16, r17 = out
    assert r09.mta_tax is None and r09.improvement_surcharge == 0.0 and r09.payment_type == "Cash"
    assert r09.pickup_datetime == dt.datetime(2009, 3, 4, 8, 15) and r09.pickup_location_id is None
    assert r15.improvement_surcharge == 0.3 and r15.total_amount == 12.3 and r15.vendor_name == "VTS"
    assert r16.pickup_location_id == 170 and r16.dropoff_location_id == 48 and r16.pickup_longitude is None
    assert r17.store_and_fwd_flag == "Stored" and r17.rate_code == "JFK" and r17.total_amount == 68.3


def test_dropoffs_are_not_looked_up_when_unread(spark, small_dir):
    clean = trips.clean_trips(lines_df(spark, [(Y2009, ROW_2009)]), spark.read.parquet(f"{small_dir}/zone_grid.parquet"))

    def lookups(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter")

    assert lookups(clean) == 2
    assert lookups(clean.select("pickup_location_id")) == 1


def test_reasons_and_law(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/trip_lines.parquet")
    grid = spark.read.parquet(f"{small_dir}/zone_grid.parquet")
    smap = spark.read.parquet(f"{small_dir}/zone_station_map.parquet")
    yellow = lines.where(F.col("source_file").contains("yellow_tripdata_")).count()
    kept = trips.screen_trips(lines, grid, smap).count()
    rejected = trips.rejected_trip_lines(lines, grid, smap)
    assert kept + rejected.count() == yellow
    reasons = {r[0] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"blank", "header", "width", "box", "range", "station"}


def test_screen_rules(spark):
    cols = trips.TRIP_COLUMNS
    base = dict(vendor_name="VTS", pickup_datetime=dt.datetime(2014, 12, 31, 23, 59, 59),
                dropoff_datetime=None, passenger_count=1, trip_distance=1.0,
                pickup_longitude=-73.98, pickup_latitude=40.75, rate_code=None,
                store_and_fwd_flag=None, dropoff_longitude=None, dropoff_latitude=None,
                payment_type=None, fare_amount=-5.0, extra=0.0, mta_tax=0.5, tip_amount=0.0,
                tolls_amount=0.0, improvement_surcharge=None, total_amount=5.5,
                pickup_location_id=5, dropoff_location_id=6, year=2014, month=12)
    variants = [
        base,
        dict(base, pickup_datetime=dt.datetime(2015, 1, 1)),          # surcharge 0.3
        dict(base, pickup_longitude=-74.3),                           # box edge: dropped
        dict(base, pickup_longitude=None, pickup_latitude=None),      # nulls pass the box
        dict(base, trip_distance=0.0),                                # range
        dict(base, fare_amount=500.0),                                # range
        dict(base, mta_tax=None),                                     # null fails
        dict(base, year=2016, month=1, pickup_location_id=999),       # no station for zone
        dict(base, year=2016, month=1, pickup_location_id=7),         # repeated id in the map
    ]
    schema = ("vendor_name string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
              "passenger_count int, trip_distance double, pickup_longitude double, "
              "pickup_latitude double, rate_code string, store_and_fwd_flag string, "
              "dropoff_longitude double, dropoff_latitude double, payment_type string, "
              "fare_amount double, extra double, mta_tax double, tip_amount double, "
              "tolls_amount double, improvement_surcharge double, total_amount double, "
              "pickup_location_id int, dropoff_location_id int, year int, month int")
    df = spark.createDataFrame([tuple(v[c] for c in cols) for v in variants], schema)
    smap = spark.createDataFrame([(7, "La Guardia"), (7, "JFK"), (5, "JFK")], "zone_id int, station string")
    got = trips.screen(df, smap).collect()
    assert [r.reject for r in got] == [None, None, "box", None, "range", "range", "range", "station", None]
    assert got[0].improvement_surcharge == 0.0 and got[1].improvement_surcharge == 0.3
    assert got[0].fare_amount == 5.0 and got[0].station == "Central Park"
    assert got[3].station is None
    assert got[8].station == "JFK"


def test_repair_signs(spark):
    schema = ("fare_amount double, extra double, mta_tax double, tip_amount double, "
              "tolls_amount double, improvement_surcharge double, total_amount double")
    df = spark.createDataFrame([(-5.0, 0.0, -0.5, -1.0, None, 0.0, -6.5),
                                (-5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 9.0),
                                (-0.1, -0.2, None, None, None, None, -0.3)], schema)
    got = trips.repair_consistent_signs(df).collect()
    assert [r.sign_repaired for r in got] == [True, False, True]
    assert got[0].fare_amount == 5.0 and got[0].total_amount == 6.5 and got[0].tolls_amount is None
    assert got[1].fare_amount == -5.0


def test_header_drift(spark):
    df = lines_df(spark, [
        ("landing/yellow/yellow_tripdata_2014-01/chunk-000.csv", "vendor_id, pickup_datetime ,rate_code\r"),
        ("landing/fhv/fhv_tripdata_2015-01/chunk-000.csv", "Dispatching_base_num,Pickup_date,locationID"),
        ("landing/yellow/yellow_tripdata_2014-01/chunk-000.csv", ROW_2009),
    ])
    got = trips.header_drift(df).orderBy("fleet", "position").collect()
    assert [(r.fleet, r.period, r.position, r.column_name, r.n_fields) for r in got] == [
        ("fhv", "2015-01", 0, "Dispatching_base_num", 3), ("fhv", "2015-01", 1, "Pickup_date", 3),
        ("fhv", "2015-01", 2, "locationID", 3), ("yellow", "2014-01", 0, "vendor_id", 3),
        ("yellow", "2014-01", 1, "pickup_datetime", 3), ("yellow", "2014-01", 2, "rate_code", 3)]


def test_numbers_are_parsed_once_though_filters_read_them(spark):
    lines = spark.createDataFrame([], "source_file string, line string")
    short = trips.harmonize_trip_lines(lines).where("trip_distance < 2 and fare_amount < 9 and total_amount < 9")
    assert short._jdf.queryExecution().optimizedPlan().toString().count(" as double)") == 1


def test_arranged_fields_give_the_same_trips(spark):
    rows = [(Y2009, ROW_2009), (Y2015, ROW_2015), (Y2016, ROW_2016), (Y2017, ROW_2017), (Y2016, ROW_2017), (Y2009, "VTS,2009-03-04 08:15:00"),
            (Y2009, ""), (Y2009, None), ("yellow_tripdata_2031-01.csv", ROW_2015), (Y2015, ROW_2015), (Y2015, ROW_2015.replace("12.3", "NaN"))]
    split = trips.split_fields(trips.tag_yellow_period(lines_df(spark, rows)))
    read = [trips.harmonize(fields, keep=("line", "status")).collect() for fields in (split, trips.arrange_fields(split))]
    assert len(read[0]) == len(rows) and sorted(read[0], key=repr) == sorted(read[1], key=repr)


def test_generated_code_of_judging_lines_is_short_enough_to_compile(spark, small_dir):
    grid, station_map = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("zone_grid", "zone_station_map"))
    judged = trips.judge_trip_lines(lines_df(spark, [(Y2009, ROW_2009)]), grid, station_map)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", judged._jdf.queryExecution().explainString(mode))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(map(int, sizes)) <= 8000
