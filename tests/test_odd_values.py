"""Single odd values that must not stop a job or shift its results; all rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylink.functions.timekeys import epoch_seconds, floor_hour
from citylink.operators.zones import locate_zone
from citylink.plans import complaints, models, queries, trips, zone_tables


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_that_the_session_zone_skips(spark, new_york):
    row = spark.range(1).select(F.lit("2014-03-09 02:30:15").cast("timestamp_ntz").alias("t")).select(
        floor_hour(F.col("t")).cast("string").alias("hour"), epoch_seconds(F.col("t")).alias("s")).first()
    assert (row.hour, row.s) == ("2014-03-09 02:00:00", 1394332215)


def test_quoted_fields(spark):
    lines = ['a,"b, ""c""",,d,', 'x,"open,y', "", ",", ",".join(['"q,q"'] * 20_000)]
    found = complaints.parse_lines(spark.createDataFrame([("f", line) for line in lines], "source_file string, line string")).collect()
    assert [r.fields for r in found[:4]] == [["a", 'b, "c"', "", "d", ""], ['x,"open', "y"], [""], ["", ""]]
    assert found[4].fields == ["q,q"] * 20_000 and found[4].status is None


def test_amount_too_large_for_cents(spark):
    names = [*trips.REPAIR_PARTS, "total_amount"]
    rows = [[-5.0, -1.0, None, 0.0, 0.0, 0.0, -6.0], [-1e20, 0.0, 0.0, 0.0, 0.0, 0.0, -1e20], [-1e20, -6.0, 0.0, 0.0, 0.0, 0.0, -6.0]]
    found = trips.repair_consistent_signs(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))).collect()
    assert [r.sign_repaired for r in found] == [True, False, False] and found[0].total_amount == 6.0


def test_sample_does_not_depend_on_how_rows_are_split(spark, tmp_path):
    spark.range(50_000).repartition(3).write.parquet(str(tmp_path / "t"))
    draw = lambda: sorted(r.id for r in trips.sample_stored_rows(spark.read.parquet(str(tmp_path / "t")), 0.01).collect())
    first = draw()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert draw() == first and 400 < len(first) < 600
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_replaced_grid_gives_new_zones(spark, tmp_path):
    path = str(tmp_path / "grid")
    points = spark.createDataFrame([(0.1, 0.1)], "lon double, lat double")
    zones = []
    for zone in (1, 2):
        spark.createDataFrame([(1, 0.0, 0.0, zone), (2, 1.0, 1.0, 9)], "ordinal long, lon double, lat double, zone_id int") \
            .write.mode("overwrite").parquet(path)
        zones.append(locate_zone(points, spark.read.parquet(path), "lon", "lat", "zone").first().zone)
    assert zones == [1, 2]


def test_activity_by_year_agrees_with_the_flagship_table(spark, small_dir):
    by_year = queries.zone_activity_by_year(spark, small_dir).collect()
    flagship = {r.zone_id: r.n_pickups for r in queries.zone_activity(spark, small_dir).collect()}
    shares = {}
    for r in by_year:
        shares[r.year] = shares.get(r.year, 0) + r.complaint_share
        if r.year == zone_tables.FLAGSHIP_YEAR:
            assert flagship[r.zone_id] == r.n_pickups
    assert shares and all(total < 1 + 1e-9 for total in shares.values())


def test_entrances_per_zone_agree_with_transit_classes(spark, small_dir):
    classes = {r.zone_id: r.n_entrances for r in queries.transit_proximity(spark, small_dir).collect()}
    rows = queries.transit_entrances_per_zone(spark, small_dir).collect()
    assert rows and all(classes.get(r.zone_id, r.n_entrances) == r.n_entrances for r in rows)
    assert all(r.routes == sorted(set(r.routes)) and "" not in r.routes for r in rows)


def test_model_coefficients(spark):
    x, y = np.array([1.0, 2, 4, 7, 11]), np.array([3.0, 5, 4, 11, 12])
    table = lambda n: spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(x[:n], y[:n]))], "zone_id int, n_pickups long, n_complaints long")
    intercept, slope = models.complaint_model_coefficients(table(5)).collect()
    b, a = np.polyfit(x, y, 1)
    spread = ((x - x.mean()) ** 2).sum()
    noise = ((y - a - b * x) ** 2).sum() / 3
    assert (intercept.term, slope.term) == ("intercept", "n_pickups")
    assert (intercept.estimate, slope.estimate) == pytest.approx((a, b))
    assert (intercept.std_error, slope.std_error) == pytest.approx(((noise * (1 / 5 + x.mean() ** 2 / spread)) ** 0.5, (noise / spread) ** 0.5))
    assert slope.t_value == pytest.approx(slope.estimate / slope.std_error) and 0 < slope.p_value < 0.05
    assert [r.std_error for r in models.complaint_model_coefficients(table(2)).collect()] == [None, None]
    assert [r.estimate for r in models.complaint_model_coefficients(table(1)).collect()] == [None, None]
