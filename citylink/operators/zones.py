"""The zone grid as a nearest-zone index, built once per session and reused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.operators.nearest import NearestSiteIndex

_indexes: dict = {}


def grid_sites(grid: DataFrame) -> DataFrame:
    """Zone grid rows as sites: ``lon, lat, ordinal`` and the zone id as payload."""
    return grid.select("lon", "lat", "ordinal", F.col("zone_id").alias("payload"))


def zone_grid_index(grid: DataFrame) -> NearestSiteIndex:
    """Nearest-zone index over a zone grid ``(ordinal, lon, lat, zone_id)``.

    The last index of a session is kept and used again as long as the grid holds the same points,
    which a checksum over its rows tells on every call.
    """
    points = F.struct("ordinal", "lon", "lat", "zone_id")
    content = tuple(grid.agg(F.count(F.lit(1)), F.sum(F.xxhash64(points).cast("decimal(38,0)"))).first())
    session = grid.sparkSession.sparkContext.applicationId
    known, index = _indexes.get(session, (None, None))
    if known != content:
        if index is not None:
            index.release()
        index = NearestSiteIndex(grid_sites(grid))
        _indexes[session] = (content, index)
    return index


def locatable(lon: Column, lat: Column, zero_is_missing: bool = True) -> Column:
    """A position can be located when both coordinates are present and not NaN; in the event
    tables a longitude of exactly 0 also marks a missing position."""
    ok = lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
    return ok & (lon != F.lit(0.0)) if zero_is_missing else ok


def locate_zone(events: DataFrame, grid: DataFrame, lon: str, lat: str, out: str,
                when: Column | None = None, with_detail: bool = False,
                zero_is_missing: bool = True, max_distance: float | None = None,
                seldom_read: bool = False) -> DataFrame:
    """Add column ``out``: zone id of the grid point nearest to ``(lon, lat)``.

    Least ``(dlon)^2 + (dlat)^2`` in degrees, lowest grid ordinal on ties. Null when the position is not
    locatable, ``when`` is false, or the point is more than ``max_distance`` degrees away (no limit by default). With ``with_detail`` also adds
    ``{out}_ordinal`` and ``{out}_dist2``. With ``seldom_read``, plans that don't use ``out`` skip the work.
    """
    idx = zone_grid_index(grid)
    valid = locatable(F.col(lon), F.col(lat), zero_is_missing)
    if when is not None:
        valid = valid & when
    if not with_detail and max_distance is None:
        return idx.label(events, lon, lat, out, valid=valid, seldom_read=seldom_read)
    tmp = f"__{out}"
    located = idx.locate(events, lon, lat, tmp, valid=valid)
    nearest = F.col(f"{tmp}_nearest")
    if max_distance is not None:
        nearest = F.when(F.sqrt(nearest["dist2"]) <= max_distance, nearest)
    located = located.withColumn(out, nearest["payload"])
    if with_detail:
        located = (located.withColumn(f"{out}_ordinal", nearest["ordinal"])
                   .withColumn(f"{out}_dist2", nearest["dist2"]))
    return located.drop(f"{tmp}_nearest")
