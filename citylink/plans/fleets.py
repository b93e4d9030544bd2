"""Pickups of yellow, green and for-hire cars side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.functions.parse import lenient_double, lenient_int
from citylink.operators.lookup import compute_once
from citylink.operators.zones import locate_zone
from citylink.plans.trips import CITY_BOX, COORDINATE_PERIODS_END
from citylink.plans.zone_tables import STUDY_YEARS

OTHER_FLEETS = r"(green|fhv)_tripdata_(\d{4})-(\d{2})"
#: Field positions (from 0): zone of a for-hire pickup; zone or longitude, then latitude of a green one.
FHV_ZONE, GREEN_PLACE = 2, 5


def other_fleet_pickups(lines: DataFrame, grid: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Pickups of green and for-hire cars: ``(year, zone_id, fleet)``, one row per line with a place.

    Green files give coordinates until June 2016, and the nearest grid point tells the zone; all
    others give a zone id. Lines without a place in the city, headers among them, drop out.
    """
    lo, hi = years
    part = lambda i: F.regexp_extract("source_file", OTHER_FLEETS, i)
    tagged = (lines.where(F.col("source_file").rlike(OTHER_FLEETS))
              .select(part(1).alias("fleet"), part(2).cast("int").alias("year"), part(3).cast("int").alias("month"), "line")
              .where(F.col("year").between(lo, hi)))
    split = compute_once(tagged, fields=F.split("line", ",", -1))
    text = lambda i: F.trim(F.get("fields", F.lit(i)))
    by_place = (F.col("fleet") == "green") & (F.col("year") * 100 + F.col("month") <= COORDINATE_PERIODS_END)
    rows = split.select(
        "fleet", "year", by_place.alias("by_place"), lenient_double(text(GREEN_PLACE)).alias("lon"),
        lenient_double(text(GREEN_PLACE + 1)).alias("lat"),
        lenient_int(F.when(F.col("fleet") == "fhv", text(FHV_ZONE)).otherwise(text(GREEN_PLACE))).alias("given"))
    (west, east), (south, north) = CITY_BOX["lon"], CITY_BOX["lat"]
    in_city = (F.col("lon") > west) & (F.col("lon") < east) & (F.col("lat") > south) & (F.col("lat") < north)
    located = locate_zone(rows, grid, "lon", "lat", "near", when=F.col("by_place") & in_city)
    placed = located.select("year", F.when(F.col("by_place"), F.col("near")).otherwise(F.col("given")).alias("zone_id"), "fleet")
    return placed.join(grid.select("zone_id").distinct(), "zone_id", "left_semi").select("year", "zone_id", "fleet")


def fleet_pickups_per_zone_year(yellow: DataFrame, others: DataFrame) -> DataFrame:
    """Yearly pickups per zone and fleet, with the yellow cabs' share of all.

    ``yellow`` has ``n_pickups`` per ``year`` and ``zone_id``; ``others`` has a row per pickup.
    """
    other = others.groupBy("year", "zone_id").agg(*[F.count_if(F.col("fleet") == f).alias(f"n_{f}") for f in ("green", "fhv")])
    both = (yellow.select("year", "zone_id", F.col("n_pickups").alias("n_yellow"))
            .unionByName(other, allowMissingColumns=True)
            .groupBy("year", "zone_id")
            .agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_yellow", "n_green", "n_fhv")]))
    return both.withColumn("yellow_share", F.col("n_yellow") / (F.col("n_yellow") + F.col("n_green") + F.col("n_fhv")))
