import csv
import glob
import os
import tempfile

from citylink.plans import jobs
from citylink.plans import queries as q


def test_trip_jobs_store_and_resume(spark, small_dir):
    out = tempfile.mkdtemp(prefix="citylink-jobs-")
    first = jobs.run_screen_trips(spark, small_dir, out, table="screened_trips_test")
    n = first.count()
    assert n == q.screen_trips(spark, small_dir).count()
    stamp = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(out, "screened_trips", "*", "*"))}
    again = jobs.run_screen_trips(spark, small_dir, out, table="screened_trips_test")
    assert again.count() == n
    assert {p: os.path.getmtime(p) for p in stamp} == stamp
    assert spark.sql("SELECT count(*) FROM screened_trips_test").first()[0] == n
    rejected = spark.read.parquet(os.path.join(out, "rejected_trip_lines")).count()
    assert rejected == q.rejected_trip_lines(spark, small_dir).count()
    clean = jobs.run_clean_trips(spark, small_dir, out)
    assert clean.count() == q.clean_trips(spark, small_dir).count()


def test_snapshots_and_exports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="citylink-exports-")
    assert jobs.run_clean_complaints(spark, small_dir, out).count() == q.clean_complaints(spark, small_dir).count()
    assert jobs.run_clean_weather(spark, small_dir, out).count() == q.clean_weather(spark, small_dir).count()
    jobs.export_zone_activity(spark, small_dir, out)
    files = glob.glob(os.path.join(out, "zone_activity_csv", "*.csv"))
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["zone_id", "n_pickups", "n_complaints", "complaint_share"]
    assert len(rows) - 1 == q.zone_activity(spark, small_dir).count()
    facts = jobs.export_hourly_trip_facts(spark, small_dir, out)
    first = facts.first()
    assert first.hour.isdigit() or first.hour.startswith("-")
    model = jobs.save_complaint_glm(spark, small_dir, out)
    fitted = q.fit_complaint_glm(spark, small_dir).first()
    assert abs(model.stages[-1].coefficients[0] - fitted.slope) <= 1e-6 * max(1.0, abs(fitted.slope))
