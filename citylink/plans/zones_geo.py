"""Zone geometry jobs: reprojected vertices, the zone raster, exact containment, centroids,
the station of each zone and transit access classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.operators.geometry import area_centroid, point_in_features, rasterize, reproject_rings
from citylink.operators.stations import nearest_station
from citylink.operators.zones import locate_zone
from citylink.session import stored

# Side of the cells (degrees) used to list candidate polygons for point-in-polygon tests.
CONTAINMENT_CELL_DEG = 0.01


def reprojected_features(zone_shapes: DataFrame) -> DataFrame:
    """Zone features with rings in longitude/latitude degrees.

    The result is stored, as reprojection is costly and its readers use the rings several times.
    """
    return stored(zone_shapes.select("feature_id", "zone_id", reproject_rings(F.col("rings")).alias("rings")), "features")


def reproject_zone_shapes(zone_shapes: DataFrame) -> DataFrame:
    """One row per vertex of every ring, with its position in degrees."""
    return (reprojected_features(zone_shapes)
            .select("feature_id", "zone_id", F.posexplode("rings").alias("ring_index", "ring"))
            .select("feature_id", "zone_id", "ring_index",
                    F.posexplode("ring").alias("vertex_index", "p"))
            .select("feature_id", "zone_id", F.col("ring_index").cast("int"),
                    F.col("vertex_index").cast("int"), F.col("p.x").alias("lon"),
                    F.col("p.y").alias("lat")))


def rasterize_zones(zone_shapes: DataFrame, nx: int = 200, ny: int = 200) -> DataFrame:
    """The labelled zone grid: raster cell centres inside a zone feature."""
    return rasterize(reprojected_features(zone_shapes), nx, ny)


def place_in_shapes(points: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """``points`` with the ``zone_id`` whose polygon contains their ``longitude`` and ``latitude``."""
    return point_in_features(points, reprojected_features(zone_shapes), "longitude", "latitude", CONTAINMENT_CELL_DEG)


def locate_complaints_in_zones(complaints: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """Exact containing zone of every distinct complaint position, beside its grid zone."""
    positions = (complaints.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
                 .groupBy("longitude", "latitude").agg(F.min("zone_id").alias("grid_zone_id")))
    return place_in_shapes(positions, zone_shapes).select("longitude", "latitude", "zone_id", "grid_zone_id")


def zone_centroids(zone_shapes: DataFrame) -> DataFrame:
    """Area centroid of each feature in degrees (lon/lat as plane coordinates)."""
    return (reprojected_features(zone_shapes)
            .select("feature_id", "zone_id", area_centroid(F.col("rings")).alias("c"))
            .select("feature_id", "zone_id", F.col("c.x").alias("lon"), F.col("c.y").alias("lat")))


def zone_station_assignment(zone_shapes: DataFrame) -> DataFrame:
    """The weather station nearest to each feature's centroid."""
    return zone_centroids(zone_shapes).select(
        "feature_id", "zone_id", nearest_station(F.col("lon"), F.col("lat")).alias("station"))


def zone_neighbours(zone_shapes: DataFrame) -> DataFrame:
    """Pairs of different zones whose features share a vertex with equal x and y."""
    vertices = (zone_shapes.select("zone_id", F.explode(F.flatten("rings")).alias("p"))
                .select("zone_id", F.col("p.x").alias("x"), F.col("p.y").alias("y")).distinct())
    other = vertices.withColumnRenamed("zone_id", "neighbour_id")
    return (vertices.join(other, ["x", "y"]).where(F.col("zone_id") != F.col("neighbour_id"))
            .select("zone_id", "neighbour_id").distinct())


def transit_entrances_per_zone(entrances: DataFrame, grid: DataFrame) -> DataFrame:
    """Number of entrances in each zone, with their distinct route names and entrance types in order.

    Entrances are placed in the zone of their nearest grid point; those without a position are left out.
    """
    placed = locate_zone(entrances, grid, "lon", "lat", "zone_id", zero_is_missing=False)
    routes = F.filter(F.split(F.coalesce("routes", F.lit("")), " "), lambda name: name != "")
    return (placed.where(F.col("zone_id").isNotNull()).groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("n_entrances"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(routes)))).alias("routes"),
                 F.array_sort(F.collect_set("entrance_type")).alias("entrance_types")))


def transit_proximity(zone_shapes: DataFrame, entrances: DataFrame, grid: DataFrame) -> DataFrame:
    """Transit class per zone: 0 with an entrance inside, 1 with one in a neighbouring zone,
    else 2. Entrances are placed in the zone of their nearest grid point."""
    zones = zone_shapes.select("zone_id").distinct()
    placed = locate_zone(entrances.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()),
                         grid, "lon", "lat", "entrance_zone", zero_is_missing=False)
    counts = placed.groupBy(F.col("entrance_zone").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n_entrances"))
    with_counts = zones.join(counts, "zone_id", "left").withColumn(
        "n_entrances", F.coalesce("n_entrances", F.lit(0)))
    served = (zone_neighbours(zone_shapes)
              .join(counts.where(F.col("n_entrances") > 0)
                    .select(F.col("zone_id").alias("neighbour_id")), "neighbour_id", "left_semi")
              .select("zone_id").distinct().withColumn("__near", F.lit(True)))
    return (with_counts.join(served, "zone_id", "left")
            .select("zone_id", "n_entrances",
                    F.when(F.col("n_entrances") > 0, 0)
                    .when(F.coalesce("__near", F.lit(False)), 1).otherwise(2).cast("int")
                    .alias("transit_class")))
