import math

import numpy as np
from pyspark.sql import functions as F

from citylink.operators.geometry import area_centroid, inside_feature, lcc_to_lonlat
from citylink.operators.linalg import fit_grouped, predict
from citylink.plans import models


def test_lcc_check_value(spark):
    df = spark.createDataFrame([(984250.0, 0.0)], "x double, y double")
    lon, lat = lcc_to_lonlat(F.col("x"), F.col("y"))
    r = df.select(lon, lat).first()
    assert abs(r[0] + 74) < 1e-9 and abs(r[1] - (40 + 10 / 60)) < 1e-9


SQUARE_WITH_HOLE = [[(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)],
                    [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]


def rings_df(spark, rings, extra=None):
    data = [[{"x": x, "y": y} for x, y in ring] for ring in rings]
    return spark.createDataFrame([(data,)], "rings array<array<struct<x double, y double>>>")


def test_centroid_with_hole(spark):
    c = rings_df(spark, SQUARE_WITH_HOLE).select(area_centroid(F.col("rings")).alias("c")).first().c
    assert abs(c.x - 61 / 30) < 1e-12 and abs(c.y - 61 / 30) < 1e-12


def test_point_in_hole_and_on_shared_edge(spark):
    df = rings_df(spark, SQUARE_WITH_HOLE)
    pts = [(1.5, 1.5), (3.0, 3.0), (5.0, 1.0)]
    got = [df.select(inside_feature(F.col("rings"), F.lit(x), F.lit(y))).first()[0] for x, y in pts]
    assert got == [False, True, False]
    left = rings_df(spark, [[(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)]])
    right = rings_df(spark, [[(2.0, 0.0), (2.0, 2.0), (4.0, 2.0), (4.0, 0.0), (2.0, 0.0)]])
    on_edge = [d.select(inside_feature(F.col("rings"), F.lit(2.0), F.lit(1.0))).first()[0]
               for d in (left, right)]
    assert sum(on_edge) == 1


def test_ridge_closed_form_matches_spark_glm(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.integers(10, 500, 60)
    y = (3 + 0.2 * x + rng.normal(0, 5, 60)).round()
    df = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "zone_id int, n_pickups long, n_complaints long")
    mine = models.fit_complaint_glm(df, 0.3).first()
    model = models.fit_glm_model(df, str(tmp_path / "glm"), 0.3)
    glm = model.stages[-1]
    assert math.isclose(mine.slope, glm.coefficients[0], rel_tol=1e-6)
    assert math.isclose(mine.intercept, glm.intercept, rel_tol=1e-6)
    path = models.glm_regularization_path(df).orderBy("reg_param").collect()
    assert len(path) == 99 and abs(path[2].slope - mine.slope) < 1e-12
    assert all(abs(a.slope) >= abs(b.slope) for a, b in zip(path, path[1:]))


def test_grouped_least_squares_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(v), float(2 * v ** 3 - v + 1 + rng.normal())) for g in ("a", "b")
            for v in rng.uniform(-2, 2, 40)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    basis = [F.lit(1.0), F.col("x"), F.col("x") ** 2, F.col("x") ** 3]
    coef = fit_grouped(df, ["g"], basis, F.col("y"))
    fitted = df.join(coef, "g").select("g", "x", predict(F.col("coef"), basis).alias("f")).collect()
    for g in ("a", "b"):
        xs = np.array([r[1] for r in rows if r[0] == g])
        ys = np.array([r[2] for r in rows if r[0] == g])
        want = np.polyval(np.polyfit(xs, ys, 3), xs)
        got = {r.x: r.f for r in fitted if r.g == g}
        assert np.allclose([got[v] for v in xs], want, atol=1e-6)
