import os
import shutil
import tempfile

from pyspark.sql import functions as F

from citylink.operators.geometry import inside_feature, point_in_features
from citylink.plans import models, profiles, trips
from citylink.plans.study import Study
from citylink.plans.zones_geo import reprojected_features
from citylink.sources.tables import scan_labelled_lines


def test_edge_index_equals_direct_containment(spark, small_dir):
    shapes = reprojected_features(Study(spark, small_dir).zone_shapes)
    points = spark.range(3_000).select((F.rand(1) * 0.6 - 74.3).alias("x"), (F.rand(2) * 0.5 + 40.45).alias("y"), "id")
    vertices = shapes.select(F.explode(F.flatten("rings")).alias("p")).limit(500).select("p.x", "p.y", (F.monotonically_increasing_id() + 10_000).alias("id"))
    points = spark.createDataFrame(points.union(vertices).collect())
    direct = (points.join(F.broadcast(shapes), inside_feature(F.col("rings"), F.col("x"), F.col("y")))
              .groupBy("id").agg(F.max(F.struct("feature_id", "zone_id")).alias("top")).select("id", "top.zone_id"))
    expected = {r.id: r.zone_id for r in direct.collect()}
    for cell in (0.003, 0.05):
        found = {r.id: r.zone_id for r in point_in_features(points, shapes, "x", "y", cell).collect()}
        assert len(found) == points.count()
        assert {i: z for i, z in found.items() if z is not None} == expected


def test_labelled_lines_with_either_separator(spark):
    folder = tempfile.mkdtemp(prefix="citylink-lines-") + "/lines"
    spark.createDataFrame([("3,1 1",), ("5 1,2",), (" 4.0, 2  1 ",), ("",), (" ",)], "value string").write.text(folder)
    rows = models.fit_labelled_rows(scan_labelled_lines(spark, folder), folder + "-model").collect()
    assert sorted((r.label, r.features) for r in rows) == [(3.0, [1.0, 1.0]), (4.0, [2.0, 1.0]), (5.0, [1.0, 2.0])]
    assert all(abs(r.prediction - (r.features[0] + 2 * r.features[1])) < 1e-6 for r in rows)


def test_partition_folders_are_drawn_independently(spark):
    folder = tempfile.mkdtemp(prefix="citylink-drawn-") + "/table"
    for part in range(4):
        spark.range(20_000).coalesce(1).write.parquet(f"{folder}-{part}")
    for part in range(4):  # files of one name in every partition folder
        os.makedirs(f"{folder}/part={part}")
        file = next(f for f in os.listdir(f"{folder}-{part}") if f.endswith(".parquet"))
        shutil.copy(f"{folder}-{part}/{file}", f"{folder}/part={part}/data.parquet")
    drawn = trips.sample_stored_rows(spark.read.parquet(folder), 0.01).collect()
    ids = [{r.id for r in drawn if r.part == part} for part in range(4)]
    assert all(100 < len(i) < 300 for i in ids) and len(ids[0] & ids[1]) < 20


def test_profile_of_a_text_field_without_values(spark):
    fields = spark.createDataFrame([("", "x"), ("", "y"), (None, "x")], "PARKS_NM string, BORO_NM string")
    rows = {r.field: r for r in profiles.profile_report(fields, ["PARKS_NM", "BORO_NM"]).collect()}
    assert (rows["PARKS_NM"].value_set, rows["PARKS_NM"].n_empty, rows["PARKS_NM"].n_distinct) == ([], 2, 0)
    assert (rows["BORO_NM"].value_set, rows["BORO_NM"].n_distinct) == (["x", "y"], 2)
