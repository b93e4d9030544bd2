import random

from pyspark.sql import functions as F

from citylink.operators.nearest import NearestSiteIndex, nearest_by_full_pairing
from citylink.operators.stations import nearest_station
from citylink.operators.zones import grid_sites, locate_zone


def test_index_equals_brute_force(spark, small_dir):
    grid = spark.read.parquet(f"{small_dir}/zone_grid.parquet")
    sites = grid_sites(grid)
    rnd = random.Random(7)
    pts = [(-74.6 + rnd.random() * 1.3, 40.2 + rnd.random() * 1.0) for _ in range(1500)]
    # grid points themselves, midpoints between neighbours (ties) and far-away positions
    some = grid.orderBy("ordinal").limit(50).collect()
    pts += [(r.lon, r.lat) for r in some]
    pts += [((a.lon + b.lon) / 2, (a.lat + b.lat) / 2) for a, b in zip(some, some[1:])]
    pts += [(10.0, 50.0), (-120.0, 35.0), (-73.9, 45.0)]
    df = spark.createDataFrame(pts, "x double, y double").distinct()
    idx = NearestSiteIndex(sites, sites_per_tile=1.0)
    fast = idx.locate(df, "x", "y", "p").select("x", "y", "p_nearest.*")
    slow = nearest_by_full_pairing(df, sites, "x", "y").select("x", "y", "nearest.*")
    assert sorted(fast.collect()) == sorted(slow.collect())


def test_labels_are_those_of_the_nearest_sites(spark):
    sites = spark.createDataFrame([(float(i % 12), float(i // 12), i, None if i % 12 > 8 else i % 12 // 3) for i in range(144)],
                                  "lon double, lat double, ordinal long, payload int")
    rnd = random.Random(3)
    pts = [(rnd.uniform(-9, 20), rnd.uniform(-9, 20)) for _ in range(800)] + [(2.5, 4.0), (8.5, 0.0), (500.0, 3.0), (None, 1.0)]
    idx = NearestSiteIndex(sites)
    df = spark.createDataFrame(pts, "x double, y double")
    both = idx.label(idx.locate(df, "x", "y", "p"), "x", "y", "label")
    assert both.count() == len(pts)
    assert both.where(~F.col("label").eqNullSafe(F.col("p_nearest.payload"))).count() == 0


def test_sites_are_measured_only_where_labels_differ(spark):
    sites = spark.createDataFrame([(float(i % 12), float(i // 12), i, i % 12 // 6) for i in range(144)],
                                  "lon double, lat double, ordinal long, payload int")
    labels = NearestSiteIndex(sites).labels.where("tile >= 0")
    assert 0 < labels.where("cands is not null").count() < labels.count() / 4
    assert labels.where("cands is null and payload is null").count() == 0


def test_equidistant_sites_take_lower_ordinal(spark):
    sites = spark.createDataFrame([(1.0, 0.0, 5, 50), (-1.0, 0.0, 2, 20), (0.0, 3.0, 1, 10)],
                                  "lon double, lat double, ordinal long, payload int")
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 100.0)], "x double, y double")
    got = NearestSiteIndex(sites).locate(pts, "x", "y", "p").orderBy("y").collect()
    assert [r.p_nearest.payload for r in got] == [20, 10]


def test_unlocatable_positions(spark, small_dir):
    grid = spark.read.parquet(f"{small_dir}/zone_grid.parquet")
    pts = spark.createDataFrame([(0.0, 40.7), (None, 40.7), (float("nan"), 40.7), (-73.98, 40.75)],
                                "lon double, lat double")
    got = locate_zone(pts, grid, "lon", "lat", "zone").collect()
    assert [r.zone is None for r in got] == [True, True, True, False]


def test_nearest_station_ties_and_nulls(spark):
    pts = spark.createDataFrame([(-73.965816, 40.782483), ((-73.965816 - 73.874009) / 2, 40.7), (0.0, 40.0), (None, 40.0)],
                                "lon double, lat double")
    got = [r[0] for r in pts.select(nearest_station(F.col("lon"), F.col("lat"))).collect()]
    assert got[0] == "Central Park" and got[2] is None and got[3] is None


def test_points_outside_the_tiles_equal_brute_force(spark):
    rnd = random.Random(3)
    # A raster with a hole, a cluster of its own and a lone site: outlines of every kind.
    spots = {(i * 0.01, j * 0.012) for i in range(40) for j in range(30) if not (10 < i < 25 and 8 < j < 20)}
    spots |= {(0.9 + rnd.random() / 50, 0.6 + rnd.random() / 50) for _ in range(60)} | {(-0.3, 0.5)}
    sites = spark.createDataFrame([(a, b, i + 1, i % 7) for i, (a, b) in enumerate(sorted(spots))],
                                  "lon double, lat double, ordinal long, payload int")
    spread = [10 ** rnd.uniform(-1, 6) for _ in range(3000)]
    pts = spark.createDataFrame([(0.3 + r * rnd.uniform(-1, 1), 0.3 + r * rnd.uniform(-1, 1)) for r in spread]
                                + [(1e300, 0.0), (0.0, -1e18)], "x double, y double")
    index = NearestSiteIndex(sites)
    fast = index.locate(pts, "x", "y", "p").select("x", "y", "p_nearest.*")
    slow = nearest_by_full_pairing(pts, sites, "x", "y").select("x", "y", "nearest.*")
    assert sorted(fast.collect()) == sorted(slow.collect())
    outline = index.candidates.where("tile < 0").selectExpr("max(size(cands))").first()[0]
    assert outline < len(spots) / 2


def test_full_pairing_without_points_or_sites(spark):
    sites = spark.createDataFrame([(1.0, 2.0, 1, 5)], "lon double, lat double, ordinal long, payload int")
    pts = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    assert nearest_by_full_pairing(pts.limit(0), sites, "x", "y").count() == 0
    assert nearest_by_full_pairing(pts, sites.limit(0), "x", "y").count() == 0


def test_few_sites_are_measured_for_a_position(spark, small_dir):
    index = NearestSiteIndex(grid_sites(spark.read.parquet(f"{small_dir}/zone_grid.parquet")))
    inner = index.candidates.where("tile >= 0")
    assert inner.selectExpr("avg(size(cands))").first()[0] < 10


def test_unread_zone_is_not_worked_out(spark, small_dir):
    grid = spark.read.parquet(f"{small_dir}/zone_grid.parquet")
    pts = spark.createDataFrame([(-73.98, 40.75), (-73.9, 40.7)], "lon double, lat double")
    read, seldom = (locate_zone(pts, grid, "lon", "lat", "zone", seldom_read=s) for s in (False, True))
    assert sorted(read.collect()) == sorted(seldom.collect())
    measured = lambda df: "dist2" in df._jdf.queryExecution().optimizedPlan().toString()
    assert measured(seldom) and not measured(seldom.select("lon"))
