"""Nearest weather station among a short, fixed list of station positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study's three weather stations (name, longitude, latitude), in tie-break order.
STUDY_STATIONS = (
    ("Central Park", -73.965816, 40.782483),
    ("La Guardia", -73.874009, 40.776212),
    ("JFK", -73.779180, 40.640773),
)


def nearest_station(lon: Column, lat: Column, stations=STUDY_STATIONS, max_distance: float | None = None) -> Column:
    """Name of the station nearest to ``(lon, lat)`` by squared degrees; ties go to the earlier
    station in ``stations``. Null when a coordinate is null, the longitude is 0, or the
    station is more than ``max_distance`` degrees away (no limit by default)."""
    sites = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                               F.lit(i).alias("ordinal"), F.lit(name).alias("name"))
                      for i, (name, x, y) in enumerate(stations)])
    best = F.array_min(F.transform(sites, lambda s: F.struct(
        ((s["x"] - lon) * (s["x"] - lon) + (s["y"] - lat) * (s["y"] - lat)).alias("d2"),
        s["ordinal"].alias("ordinal"), s["name"].alias("name"))))
    valid = lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat) & (lon != F.lit(0.0))
    if max_distance is not None:
        valid = valid & (F.sqrt(best["d2"]) <= max_distance)
    return F.when(valid, best["name"])
