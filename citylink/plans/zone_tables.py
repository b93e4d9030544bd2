"""Zone tables: counts, shares and mixes of located pickups and complaints per zone.

Located trips are screened trips with a weather station; located complaints are clean complaints
with a station. Repeated rows count each time. Totals used for shares are taken before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylink.operators.classes import quantile_classes
from citylink.operators.totals import share, with_total

FLAGSHIP_YEAR = 2014
STUDY_YEARS = (2009, 2016)
SHORT_TRIP_MILES = 2.0
# Public holidays of the flagship year compared in the holiday mix (calendar dates).
HOLIDAYS_2014 = ("2014-01-01", "2014-01-02", "2014-07-04", "2014-11-11", "2014-11-22",
                 "2014-11-23", "2014-11-24", "2014-11-25", "2014-12-25", "2014-12-31")


def zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """One row per zone id: smallest name, smallest non-null borough, and ``excluded`` for
    airports, the out-of-city borough EWR and zones with no borough."""
    flagged = (F.col("zone").contains("Airport") | (F.col("borough") == "EWR")
               | F.col("borough").isNull())
    return (zone_lookup.where(F.col("zone_id").isNotNull())
            .groupBy("zone_id")
            .agg(F.min("zone").alias("zone"), F.min("borough").alias("borough"),
                 F.max(F.coalesce(flagged, F.lit(True))).alias("excluded")))


# --- complaints ------------------------------------------------------------------------------

def complaints_per_station(complaints: DataFrame) -> DataFrame:
    return complaints.groupBy("station").agg(F.count(F.lit(1)).alias("n_complaints"))


def complaints_per_zone(complaints: DataFrame) -> DataFrame:
    """Count by zone and the zone's share of all located complaints."""
    counts = complaints.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_complaints"))
    return (with_total(counts, "n_complaints", "__total")
            .select("zone_id", "n_complaints",
                    share(F.col("n_complaints"), F.col("__total")).alias("share")))


def complaint_shares(complaints: DataFrame) -> DataFrame:
    """Count and overall share by zone, station and offence level."""
    counts = complaints.groupBy("zone_id", "station", "offense_level") \
        .agg(F.count(F.lit(1)).alias("n_complaints"))
    return (with_total(counts, "n_complaints", "__total")
            .select("zone_id", "station", "offense_level", "n_complaints",
                    share(F.col("n_complaints"), F.col("__total")).alias("share")))


def rank_zones_by_complaints(complaints: DataFrame) -> DataFrame:
    """Zones ranked by located complaints, most first, ties by zone id.

    The per-zone counts are at most one row per zone, so the global ordering runs on a small table.
    """
    counts = complaints.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_complaints"))
    w = Window.orderBy(F.desc("n_complaints"), F.asc_nulls_last("zone_id"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def _study_years(ts: str, years=STUDY_YEARS):
    lo, hi = years
    # Wall-clock bounds written as text, so no time zone enters the comparison.
    return (F.col(ts) >= F.lit(f"{lo:04d}-01-01 00:00:00").cast("timestamp_ntz")) & \
        (F.col(ts) < F.lit(f"{hi + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))


def complaints_per_year(complaints: DataFrame, years=STUDY_YEARS) -> DataFrame:
    return (complaints.where(_study_years("start_datetime", years))
            .groupBy(F.year("start_datetime").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_complaints")))


def complaints_per_year_severity(complaints: DataFrame, years=STUDY_YEARS) -> DataFrame:
    return (complaints.where(_study_years("start_datetime", years))
            .groupBy(F.year("start_datetime").alias("year"), "offense_level")
            .agg(F.count(F.lit(1)).alias("n_complaints")))


def complaints_per_zone_year(complaints: DataFrame, years=STUDY_YEARS) -> DataFrame:
    return (complaints.where(_study_years("start_datetime", years))
            .groupBy(F.year("start_datetime").alias("year"), "zone_id")
            .agg(F.count(F.lit(1)).alias("n_complaints")))


# --- pickups ---------------------------------------------------------------------------------

def pickups_per_zone(trips: DataFrame, year: int = FLAGSHIP_YEAR) -> DataFrame:
    """Located pickups of one partition year per pickup zone."""
    return (trips.where(F.col("year") == year)
            .groupBy(F.col("pickup_location_id").alias("zone_id"))
            .agg(F.count(F.lit(1)).alias("n_pickups")))


def pickups_per_zone_year(trips: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Located pickups per partition year (the file's year) and pickup zone."""
    lo, hi = years
    return (trips.where(F.col("year").between(lo, hi))
            .groupBy("year", F.col("pickup_location_id").alias("zone_id"))
            .agg(F.count(F.lit(1)).alias("n_pickups")))


def zone_activity(trips: DataFrame, complaints: DataFrame, year: int = FLAGSHIP_YEAR) -> DataFrame:
    """Per zone: pickups of ``year``, complaints of all years and the zone's complaint share.

    The share's total counts every located complaint before the join; zones missing on either
    side drop out.
    """
    return (pickups_per_zone(trips, year)
            .join(complaints_per_zone(complaints).withColumnRenamed("share", "complaint_share"),
                  "zone_id")
            .select("zone_id", "n_pickups", "n_complaints", "complaint_share"))


def zone_activity_by_year(trips: DataFrame, complaints: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Per year and zone: pickups and complaints of that year, and the zone's share of the year's complaints.

    A year's total counts its complaints in all zones, before the join; zones missing on either
    side of a year drop out of it.
    """
    counts = complaints_per_zone_year(complaints, years)
    totals = counts.groupBy("year").agg(F.sum("n_complaints").alias("__total"))  # one row per year
    shares = counts.join(F.broadcast(totals), "year").withColumn(
        "complaint_share", share(F.col("n_complaints"), F.col("__total")))
    return (pickups_per_zone_year(trips, years).join(shares, ["year", "zone_id"])
            .select("year", "zone_id", "n_pickups", "n_complaints", "complaint_share"))


def trip_length_mix(trips: DataFrame, complaints: DataFrame, year: int = FLAGSHIP_YEAR,
                    cut: float = SHORT_TRIP_MILES) -> DataFrame:
    """Short (< cut) and long (> cut) pickups as percentages of the zone's pickups, beside the
    complaint share in percent. A trip of exactly ``cut`` miles is neither."""
    mix = (trips.where(F.col("year") == year)
           .groupBy(F.col("pickup_location_id").alias("zone_id"))
           .agg(F.count(F.lit(1)).alias("n_pickups"),
                F.count_if(F.col("trip_distance") < cut).alias("n_short"),
                F.count_if(F.col("trip_distance") > cut).alias("n_long"))
           .where((F.col("n_short") > 0) & (F.col("n_long") > 0)))
    zones = complaints_per_zone(complaints)
    return (mix.join(zones, "zone_id")
            .select("zone_id", "n_pickups", "n_short", "n_long", "n_complaints",
                    (100.0 * F.col("n_short") / F.col("n_pickups")).alias("pct_short"),
                    (100.0 * F.col("n_long") / F.col("n_pickups")).alias("pct_long"),
                    (100.0 * F.col("share")).alias("pct_complaints")))


def severity_mix(trips: DataFrame, complaints: DataFrame, year: int = FLAGSHIP_YEAR) -> DataFrame:
    """Per zone and offence level: the zone's pickups, the level's count and its percentage of
    the zone's complaints."""
    levels = complaints.groupBy("zone_id", "offense_level").agg(F.count(F.lit(1)).alias("n_level"))
    # A window over a zone's few levels gives its total without a second pass over the complaints.
    totals = levels.withColumn("n_complaints", F.sum("n_level").over(Window.partitionBy("zone_id")))
    return (totals.join(pickups_per_zone(trips, year), "zone_id")
            .select("zone_id", "offense_level", "n_pickups", "n_level", "n_complaints",
                    (100.0 * F.col("n_level") / F.col("n_complaints")).alias("pct_level")))


def holiday_trip_mix(trips: DataFrame, complaints: DataFrame, holidays=HOLIDAYS_2014,
                     year: int = FLAGSHIP_YEAR, cut: float = SHORT_TRIP_MILES) -> DataFrame:
    """Holiday short and long pickups as percentages of the zone's whole-year pickups."""
    days = [dt.date.fromisoformat(d) for d in holidays]
    holiday = F.to_date("pickup_datetime").isin(*days)
    mix = (trips.where(F.col("year") == year)
           .groupBy(F.col("pickup_location_id").alias("zone_id"))
           .agg(F.count(F.lit(1)).alias("n_pickups"),
                F.count_if(holiday & (F.col("trip_distance") < cut)).alias("n_holiday_short"),
                F.count_if(holiday & (F.col("trip_distance") > cut)).alias("n_holiday_long"))
           .where((F.col("n_holiday_short") > 0) & (F.col("n_holiday_long") > 0)))
    return (mix.join(complaints_per_zone(complaints), "zone_id")
            .select("zone_id", "n_pickups", "n_holiday_short", "n_holiday_long",
                    (100.0 * F.col("n_holiday_short") / F.col("n_pickups")).alias("pct_holiday_short"),
                    (100.0 * F.col("n_holiday_long") / F.col("n_pickups")).alias("pct_holiday_long"),
                    "n_complaints", F.col("share").alias("complaint_share")))


# --- yearly panels and classes ---------------------------------------------------------------

def zone_year_panel(trips: DataFrame, complaints: DataFrame, zones: DataFrame) -> DataFrame:
    """Yearly pickups per zone, with that year's complaints and the zone's name and borough."""
    return (pickups_per_zone_year(trips)
            .join(complaints_per_zone_year(complaints), ["year", "zone_id"], "left")
            .join(F.broadcast(zones.select("zone_id", "zone", "borough")), "zone_id", "left")
            .select("year", "zone_id", "zone", "borough", "n_pickups", "n_complaints"))


def pickups_per_complaint(panel: DataFrame) -> DataFrame:
    """Pickups per hundred complaints of the same zone and year, rounded half up to 2 places."""
    # Exact half-up rounding of p / (100 c) to two places: floor((2p + c) / 2c) hundredths.
    p, c = F.col("n_pickups"), F.col("n_complaints")
    ratio = F.when(c > 0, F.floor((2 * p + c) / (2 * c)) / 100.0)
    return panel.select("year", "zone_id", "n_pickups", "n_complaints", ratio.alias("ratio"))


def complaint_quintiles(complaints: DataFrame) -> DataFrame:
    """City-wide quintile class of every zone-year by its complaint count."""
    counts = complaints_per_zone_year(complaints)
    return quantile_classes(counts, "n_complaints", ["year"], "complaint_class") \
        .select("year", "zone_id", "n_complaints", "complaint_class")


def borough_quintiles(panel: DataFrame) -> DataFrame:
    """Quintile classes within each year and borough, for pickups and for complaints."""
    rows = panel.where(F.col("borough").isNotNull())
    rows = quantile_classes(rows, "n_pickups", ["year", "borough"], "pickup_class")
    rows = quantile_classes(rows, "n_complaints", ["year", "borough"], "complaint_class")
    return rows.select("year", "borough", "zone_id", "n_pickups", "pickup_class",
                       "n_complaints", "complaint_class")


def complete_zone_classes(classes: DataFrame, zones: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Every zone and study year with its complaint class; the lowest class when it has none."""
    lo, hi = years
    grid = zones.select("zone_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))
    return (grid.join(classes.select("year", "zone_id", "complaint_class"),
                      ["year", "zone_id"], "left")
            .select("year", "zone_id",
                    F.coalesce("complaint_class", F.lit(1)).cast("int").alias("complaint_class")))
