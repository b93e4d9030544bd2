import glob
import os
import tempfile
from collections import defaultdict

import pytest

from citylink.plans import queries as q
from citylink.plans import store, trips
from citylink.plans import zone_tables as zt
from citylink.plans.study import Study


def unpack(lines, root):
    """Write lines as the text files that they came from."""
    files = defaultdict(list)
    for row in lines.collect():
        files[row.source_file.removesuffix(".gz")].append(row.line)
    for name, rows in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write("\n".join(rows) + "\n")


def test_from_raw_files_to_zone_activity(spark, small_dir):
    work = tempfile.mkdtemp(prefix="citylink-files-")
    tables = Study(spark, small_dir)
    for name in ("trip_lines", "complaint_lines", "weather_lines"):
        unpack(tables.table(name), work)
    raw, out = store.LandingStudy(spark, small_dir, work), os.path.join(work, "tables")
    account = sorted(store.build_study_tables(raw, out).collect(), key=str)
    assert account == sorted(q.build_study_tables(spark, small_dir).collect(), key=str)

    study = store.StoredStudy(spark, small_dir, out)
    activity = zt.zone_activity(study.located_trips, study.located_complaints)
    assert not any("landing/" in f for f in activity.inputFiles())
    assert sorted(activity.collect()) == sorted(q.zone_activity(spark, small_dir).collect())
    assert store.read_trips(spark, out, 2014, 3).count() == q.screen_trips(spark, small_dir).where("year = 2014 and month = 3").count()
    dropped = store.read_dropped_trip_lines(spark, out)
    assert dropped.count() == sum(r.n_rejected for r in account if r.table_name == "trips")


def test_stopped_build_resumes_and_rerun_writes_nothing(spark, small_dir):
    study, out = Study(spark, small_dir), tempfile.mkdtemp(prefix="citylink-resume-")
    january = study.trip_lines.where("source_file like '%-01/%'")
    store.store_trips(january, study.grid, study.station_map, out)
    data = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{out}/trip_lines/*/*/*/*.parquet")}
    first = data()
    store.store_trips(study.trip_lines, study.grid, study.station_map, out)
    everything = data()
    assert first.items() < everything.items()
    store.store_trips(study.trip_lines, study.grid, study.station_map, out)
    assert data() == everything
    assert store.read_trips(spark, out).count() == study.screened_trips.count()


def test_strict_check_names_the_failing_file(spark):
    # Lines made up for this test.
    good = "landing/yellow/yellow_tripdata_2017-03/chunk-000.csv"
    bad = "landing/yellow/yellow_tripdata_2017-04/chunk-000.csv"
    line = "1,2017-03-04 08:15:00,2017-03-04 08:57:00, 12 ,17.0,99,{flag},132,170,{pay},52.0,0,0.5,10.0,5.5,0.3,68.3"
    rows = [(good, line.format(flag="*", pay="1")), (good, "VendorID,x"), (good, ""), (good, "1,2"),
            (bad, line.format(flag="Q", pay="VOID")), (bad, line.format(flag="Y", pay="csh ").replace("08:15:00", "08:15"))]
    lines = spark.createDataFrame(rows, "source_file string, line string")
    got = {r.source_file: tuple(r)[1:] for r in trips.check_trip_files(lines).collect()}
    assert got == {good: (1, 1, 0, 0, 0, 0, 0, True), bad: (2, 0, 0, 1, 1, 1, 0, False)}
    trips.require_known_values(lines.where("line not like '%VOID%' and line not like '%08:15,%'"))
    with pytest.raises(ValueError, match="2017-04.*bad_payment 1"):
        trips.require_known_values(lines)
