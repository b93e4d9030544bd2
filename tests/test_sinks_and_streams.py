import os
import re
import tempfile

from pyspark.sql import functions as F

from citylink.plans import trips
from citylink.sources.sinks import export_csv, register_table, write_new_partitions
from citylink.streaming import ingest


def test_write_new_partitions_resumes(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="citylink-s7-"), "t")
    jan = spark.createDataFrame([(1, 2014, 1), (2, 2014, 1)], "v int, year int, month int")
    write_new_partitions(jan, root, ["year", "month"])
    jan_files = sorted(os.listdir(os.path.join(root, "year=2014", "month=1")))
    both = spark.createDataFrame([(9, 2014, 1), (3, 2014, 2)], "v int, year int, month int")
    written = write_new_partitions(both, root, ["year", "month"])
    assert written.count() == 1
    assert sorted(os.listdir(os.path.join(root, "year=2014", "month=1"))) == jan_files
    got = sorted((r.v, r.month) for r in spark.read.parquet(root).collect())
    assert got == [(1, 1), (2, 1), (3, 2)]
    write_new_partitions(both, root, ["year", "month"])
    assert spark.read.parquet(root).count() == 3
    register_table(spark, "citylink_test_table", root)
    assert spark.sql("SELECT count(*) FROM citylink_test_table").first()[0] == 3


def test_export_csv_writes_header_and_empty_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="citylink-csv-"), "x")
    export_csv(spark.createDataFrame([(1, None)], "a int, b string").coalesce(1), out)
    part = [f for f in os.listdir(out) if f.endswith(".csv")][0]
    with open(os.path.join(out, part)) as fh:
        assert fh.read().splitlines() == ["a,b", "1,"]


def test_stream_ingest_with_restart_equals_batch(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/trip_lines.parquet")
    grid = spark.read.parquet(f"{small_dir}/zone_grid.parquet")
    smap = spark.read.parquet(f"{small_dir}/zone_station_map.parquet")
    work = tempfile.mkdtemp(prefix="citylink-stream-")
    landing = os.path.join(work, "landing")
    # Lines land as several files, a file's lines spread over files and batches.
    for i in range(4):
        lines.where(F.abs(F.hash("line", "source_file")) % 4 == i).write.parquet(
            os.path.join(landing, f"drop-{i}"))
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")]
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    for n, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"part-{n:04d}.parquet"))
    out, state = os.path.join(work, "out"), os.path.join(work, "state")
    stream = ingest.trip_line_stream(spark, flat, "*.parquet", max_files_per_trigger=1)
    first = ingest.start_trip_ingest(stream, grid, smap, out, state, trigger={"processingTime": "1 second"})
    first.processAllAvailable()
    first.stop()
    again = ingest.trip_line_stream(spark, flat, "*.parquet", max_files_per_trigger=2)
    ingest.start_trip_ingest(again, grid, smap, out, state).awaitTermination()
    batch = trips.screen_trips(lines, grid, smap)
    streamed = spark.read.parquet(os.path.join(out, "screened")).select(*trips.SCREENED_COLUMNS)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.count() == trips.rejected_trip_lines(lines, grid, smap).count()
    clean = ingest.read_table(spark, os.path.join(out, "clean"))
    assert set(clean.columns) == set(trips.TRIP_COLUMNS) and clean.count() == trips.clean_trips(lines, grid).count()


def test_zone_hour_counts_stream_equals_batch(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/trip_lines.parquet")
    grid = spark.read.parquet(f"{small_dir}/zone_grid.parquet")
    smap = spark.read.parquet(f"{small_dir}/zone_station_map.parquet")
    work = tempfile.mkdtemp(prefix="citylink-zh-")
    landing = os.path.join(work, "landing")
    lines.repartition(5).write.parquet(landing)
    stream = ingest.trip_line_stream(spark, landing, "*.parquet", max_files_per_trigger=2)
    ingest.start_zone_hour_pickups(stream, grid, smap, os.path.join(work, "out"),
                                   os.path.join(work, "state")).awaitTermination()
    got = ingest.read_zone_hour_pickups(spark, os.path.join(work, "out"))
    want = ingest.zone_hour_counts(trips.screen_trips(lines, grid, smap))
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_ingest_writes_months_without_sorting(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="citylink-months-")
    months = [(2014, 3), (2014, 1), (2014, 2), (2014, 1)]
    line = "1,{0}-{1:02d}-05 10:00:00,{0}-{1:02d}-05 10:10:00,1,1.5,-73.97,40.75,1,N,-73.98,40.76,CSH,8,0.5,0.5,0,0,9"
    spark.createDataFrame([(f"yellow_tripdata_{y}-{m:02d}.csv", line.format(y, m)) for y, m in months],
                          ingest.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(work, "landing"))
    grid = spark.createDataFrame([(0, -73.97, 40.76, 1), (1, -73.98, 40.75, 2)], "ordinal long, lon double, lat double, zone_id int")
    station_map = spark.createDataFrame([(1, "JFK")], "zone_id int, station string")
    history = spark._jsparkSession.sharedState().statusStore()
    for limit in (ingest.OPEN_MONTHS, 1):  # with fewer files open than months, the other months are whole too
        monkeypatch.setattr(ingest, "OPEN_MONTHS", limit)
        out = os.path.join(work, f"out-{limit}")
        ingest.start_trip_ingest(ingest.trip_line_stream(spark, os.path.join(work, "landing")), grid, station_map, out,
                                 os.path.join(work, f"state-{limit}")).awaitTermination()
        for table in ("clean", "screened"):
            assert sorted((r.year, r.month) for r in ingest.read_table(spark, os.path.join(out, table)).collect()) == sorted(months)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    runs = history.executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [p for p in plans if os.path.join(work, "out-") in p and "year" in p]
    assert len(writes) >= 4 and not any(re.search(r"year#\d+ ASC", p) for p in writes)
