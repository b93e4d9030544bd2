"""Polygon work on coordinate tables: reprojection, containment, rasterising and centroids.

Zone polygons are rows ``(feature_id, zone_id, rings array<array<struct<x, y>>>)`` with closed
rings. All tests use the even-odd rule over every ring of a feature (holes wind the other way and
are simply more rings) and half-open edges, so a point on an edge shared by two features falls in
exactly one of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.session import stored

#: Cells that list polygon edges are so many times wider than high.
FLATNESS = 8
#: More listed edges (about 50 bytes each) are joined by shuffle instead of being broadcast.
MAX_BROADCAST_EDGES = 2_000_000

# State Plane (Lambert conformal conic, two standard parallels) of the zone shapefile, NAD83 on
# the GRS80 ellipsoid; coordinates in US survey feet.
LCC_NY_LONG_ISLAND = dict(
    a=6378137.0, inv_f=298.257222101,
    lat1=40 + 40 / 60, lat2=41 + 2 / 60, lat0=40 + 10 / 60, lon0=-74.0,
    false_easting_ft=984250.0, false_northing_ft=0.0, metres_per_unit=0.3048006096012192,
)


def _lcc_constants(p: dict) -> dict:
    f = 1 / p["inv_f"]
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    p1, p2, p0 = (math.radians(p[k]) for k in ("lat1", "lat2", "lat0"))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = p["a"] * big_f * t(p0) ** n
    return dict(e=e, n=n, F=big_f, rho0=rho0, a=p["a"], lon0=math.radians(p["lon0"]),
                fe=p["false_easting_ft"] * p["metres_per_unit"],
                fn=p["false_northing_ft"] * p["metres_per_unit"], unit=p["metres_per_unit"])


def lcc_to_lonlat(x: Column, y: Column, params: dict = LCC_NY_LONG_ISLAND, iterations: int = 8):
    """Inverse Lambert conformal conic (ellipsoidal, Snyder's formulas) as Column arithmetic.

    Returns ``(lon, lat)`` Columns in degrees for projected ``(x, y)`` in the table's units.
    """
    k = _lcc_constants(params)
    dx = x * k["unit"] - k["fe"]
    dy = F.lit(k["rho0"]) - (y * k["unit"] - k["fn"])
    sign = 1.0 if k["n"] > 0 else -1.0
    rho = F.sqrt(dx * dx + dy * dy) * sign
    theta = F.atan2(dx * sign, dy * sign)
    t = F.pow(rho / (k["a"] * k["F"]), 1 / k["n"])
    e = k["e"]

    def closer(phi, _):
        es = F.sin(phi) * e
        return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), e / 2))

    # An aggregate works each step out once; nested expressions would double with every step.
    phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), F.lit(math.pi / 2) - 2 * F.atan(t), closer)
    lam = theta / k["n"] + k["lon0"]
    return F.degrees(lam), F.degrees(phi)


def reproject_rings(rings: Column, params: dict = LCC_NY_LONG_ISLAND) -> Column:
    """Every vertex of every ring reprojected to ``struct<x = lon, y = lat>`` in degrees."""
    def one(p):
        lon, lat = lcc_to_lonlat(p["x"], p["y"], params)
        return F.struct(lon.alias("x"), lat.alias("y"))
    return F.transform(rings, lambda ring: F.transform(ring, one))


def ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Number of ring edges crossed by a ray from ``(px, py)`` towards +x (half-open edges)."""
    def step(acc, i):
        a, b = ring[i], ring[i + 1]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_cross = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return acc + F.when(straddles & (px < x_cross), 1).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), F.lit(0), step)


def inside_feature(rings: Column, px: Column, py: Column) -> Column:
    """True when the point lies inside an odd number of the feature's rings (so holes exclude)."""
    inside_rings = F.aggregate(
        rings, F.lit(0),
        lambda acc, ring: acc + F.when(F.size(ring) >= 4,
                                       ring_crossings(ring, px, py) % 2).otherwise(0))
    return inside_rings % 2 == 1


def feature_boxes(features: DataFrame) -> DataFrame:
    """Add the bounding box ``(bx0, bx1, by0, by1)`` of each feature's rings."""
    pts = F.flatten("rings")
    return (features.withColumn("bx0", F.array_min(F.transform(pts, lambda p: p["x"])))
            .withColumn("bx1", F.array_max(F.transform(pts, lambda p: p["x"])))
            .withColumn("by0", F.array_min(F.transform(pts, lambda p: p["y"])))
            .withColumn("by1", F.array_max(F.transform(pts, lambda p: p["y"]))))


def edges_by_cell(features: DataFrame, cell: float) -> DataFrame:
    """Polygon edges listed by the flat cells ``(cx, cy)`` from which a ray towards +x can meet them.

    Cells are ``cell`` wide and ``cell / FLATNESS`` high. An edge is listed at its own heights only,
    from its feature's left side to its own right end, so a cell holds few edges and no polygon is
    repeated. ``n_edges`` counts them; ``found`` holds each feature with its box and edges.
    """
    def edge(ring, i):
        a, b = ring[i], ring[i + 1]
        return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))

    feature = ["feature_id", "zone_id", "bx0", "bx1", "by0", "by1"]
    place = lambda value, side: F.floor(value / side)
    cells = lambda low, high, side: F.explode(F.sequence(place(low, side), place(high, side)))
    edges = (feature_boxes(features).select(*feature, F.explode(F.filter("rings", lambda r: F.size(r) >= 4)).alias("ring"))
             .select(*feature, F.explode(F.transform(F.sequence(F.lit(0), F.size("ring") - 2), lambda i: edge(F.col("ring"), i))).alias("e"))
             .where("e.ay != e.by"))
    return (edges.withColumn("cy", cells(F.least("e.ay", "e.by"), F.greatest("e.ay", "e.by"), cell / FLATNESS))
            .withColumn("cx", cells(F.col("bx0"), F.greatest("e.ax", "e.bx"), cell))
            .groupBy("cx", "cy", *feature).agg(F.collect_list("e").alias("edges"))
            .groupBy("cx", "cy").agg(F.sum(F.size("edges")).alias("n_edges"), F.collect_list(F.struct(*feature, "edges")).alias("found")))


def point_in_features(points: DataFrame, features: DataFrame, x: str, y: str,
                      cell: float) -> DataFrame:
    """Zone of the feature containing each point; the highest ``feature_id`` wins overlaps.

    Each point looks up its cell in :func:`edges_by_cell` and tests only the edges at its height, with the
    same arithmetic and result as :func:`inside_feature`. That table depends on the polygons alone. It is
    stored once and sent to all tasks if it is small, so that points are not shuffled. Adds
    ``zone_id`` to the points (null when no feature contains the point).
    """
    index = stored(edges_by_cell(features, cell), "polygon-edges")
    if (index.agg(F.sum("n_edges")).first()[0] or 0) <= MAX_BROADCAST_EDGES:
        index = F.broadcast(index)
    px, py = F.col(x), F.col(y)
    keyed = points.withColumns({"cx": F.floor(px / cell), "cy": F.floor(py / (cell / FLATNESS))})
    cand = keyed.join(index.drop("n_edges"), ["cx", "cy"], "left")

    def crossed(e):
        return ((e["ay"] > py) != (e["by"] > py)) & (px < (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"])

    def contains(f):
        return ((px >= f["bx0"]) & (px <= f["bx1"]) & (py >= f["by0"]) & (py <= f["by1"])
                & (F.size(F.filter(f["edges"], crossed)) % 2 == 1))

    hits = F.filter(F.coalesce(F.col("found"), F.array()), contains)
    best = F.array_max(F.transform(hits, lambda f: F.struct(f["feature_id"].alias("fid"),
                                                            f["zone_id"].alias("zid"))))
    return cand.withColumn("zone_id", best["zid"]).drop("cx", "cy", "found")


def ring_moments(ring: Column):
    """``(sum of cross, sum of (x_i + x_j)*cross, sum of (y_i + y_j)*cross)`` over the edges."""
    def edge(i):
        a, b = ring[i], ring[i + 1]
        return a["x"] * b["y"] - b["x"] * a["y"], a["x"] + b["x"], a["y"] + b["y"]

    idx = F.sequence(F.lit(0), F.size(ring) - 2)
    zero = F.lit(0.0)
    s = F.aggregate(idx, zero, lambda acc, i: acc + edge(i)[0])
    sx = F.aggregate(idx, zero, lambda acc, i: acc + edge(i)[1] * edge(i)[0])
    sy = F.aggregate(idx, zero, lambda acc, i: acc + edge(i)[2] * edge(i)[0])
    return s, sx, sy


def area_centroid(rings: Column) -> Column:
    """Area centroid of a feature: signed ring areas weight the ring centroids, so holes subtract.

    With ``A_r = S_r / 2`` and ``c_r = M_r / (6 A_r)``, ``sum A_r c_r / sum A_r = sum M_r / (3 sum S_r)``.
    """
    def acc_ring(acc, ring):
        s, sx, sy = ring_moments(ring)
        return F.struct((acc["s"] + s).alias("s"), (acc["sx"] + sx).alias("sx"),
                        (acc["sy"] + sy).alias("sy"))
    init = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    tot = F.aggregate(rings, init, acc_ring)
    return F.struct((tot["sx"] / (3 * tot["s"])).alias("x"), (tot["sy"] / (3 * tot["s"])).alias("y"))


def rasterize(features: DataFrame, nx: int = 200, ny: int = 200) -> DataFrame:
    """Label the centres of an ``nx`` x ``ny`` raster over the features' extent with the zone of
    the feature containing them; empty cells are dropped.

    ``ordinal = 1 + nx*row + column``, row 0 northmost, column 0 westmost.
    """
    boxed = feature_boxes(features)
    ext = boxed.agg(F.min("bx0").alias("x0"), F.max("bx1").alias("x1"),
                    F.min("by0").alias("y0"), F.max("by1").alias("y1"))
    spark = features.sparkSession
    cells = (spark.range(nx * ny).withColumnRenamed("id", "__i")
             .withColumn("__one", F.lit(1))
             .join(F.broadcast(ext.withColumn("__one", F.lit(1))), "__one")
             .select((F.col("__i") + 1).alias("ordinal"),
                     (F.col("x0") + (F.col("__i") % nx + 0.5) * (F.col("x1") - F.col("x0")) / nx).alias("lon"),
                     (F.col("y1") - (F.floor(F.col("__i") / nx) + 0.5) * (F.col("y1") - F.col("y0")) / ny).alias("lat"),
                     ((F.col("x1") - F.col("x0")) / nx).alias("__w")))
    width = ext.select(((F.col("x1") - F.col("x0")) / nx)).first()[0] or 1.0
    located = point_in_features(cells.drop("__w"), features, "lon", "lat", cell=width * 8)
    return located.where(F.col("zone_id").isNotNull()).select("ordinal", "lon", "lat", "zone_id")
