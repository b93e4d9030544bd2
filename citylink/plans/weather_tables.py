"""Tables that link trips and complaints to the hourly weather of their station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.functions.timekeys import floor_hour
from citylink.operators.asof import asof_join
from citylink.operators.lookup import checked_broadcast, first_per_key
from citylink.plans.zone_tables import STUDY_YEARS, complaints_per_zone_year

WEATHER_FROM = "2009-01-01 00:00:00"  # wall clock; weather before this is not used
RAIN_MM = 1.0  # an hour or day is rainy above this much rain


def _since_2009(weather: DataFrame) -> DataFrame:
    return weather.where(F.col("time") >= F.lit(WEATHER_FROM).cast("timestamp_ntz"))


def hourly_trip_facts(trips: DataFrame, weather: DataFrame, years=(0, 2016)) -> DataFrame:
    """Per year, month, hour, pickup zone, station and payment type: mean total, passengers,
    distance and rain, and the pickup count.

    Trips are aggregated first; the weather (one row per station and hour, so constant within a
    group) is joined to the much smaller aggregate, which leaves every trip counted once.
    """
    keys = ["year", "month", "hour", "pickup_location_id", "station", "payment_type"]
    facts = (trips.where(F.col("year").between(*years))
             .withColumn("hour", floor_hour(F.col("pickup_datetime")))
             .groupBy(*keys)
             .agg(F.avg("total_amount").alias("total_amount_hour"),
                  F.avg("passenger_count").alias("passenger_count_hour"),
                  F.avg("trip_distance").alias("trip_distance_hour"),
                  F.count(F.lit(1)).alias("n_pickups_hour")))
    rain = checked_broadcast(_since_2009(weather).select(
        F.col("station").alias("__ws"), F.col("time").alias("__wt"),
        F.col("liquid_precipitation_mm_one_hour").alias("rain_hour")))
    joined = facts.join(rain, (F.col("station") == F.col("__ws")) & (F.col("hour") == F.col("__wt")),
                        "left")
    return joined.select(*keys, "total_amount_hour", "passenger_count_hour",
                         "trip_distance_hour", "rain_hour", "n_pickups_hour")


def trips_with_weather(trips: DataFrame, weather: DataFrame, year: int = 2014) -> DataFrame:
    """Located trips of one partition year with the reading of their station and pickup hour;
    trips without a reading are dropped."""
    w = checked_broadcast(weather.select(
        F.col("station").alias("__ws"), F.col("time").alias("__wt"),
        "liquid_precipitation_mm_one_hour"))
    t = trips.where(F.col("year") == year).withColumn("__h", floor_hour(F.col("pickup_datetime")))
    return (t.join(w, (F.col("station") == F.col("__ws")) & (F.col("__h") == F.col("__wt")))
            .select("pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount",
                    "pickup_location_id", "dropoff_location_id", "station",
                    "liquid_precipitation_mm_one_hour"))


def attach_prior_weather(trips: DataFrame, weather: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Each located trip with its station's latest reading at or before pickup, at most
    ``tolerance_seconds`` old; null reading columns otherwise."""
    readings = weather.select("station", F.col("time").alias("reading_time"), "air_temp_celsius",
                              "liquid_precipitation_mm_one_hour")
    events = trips.select("pickup_datetime", "pickup_location_id", "station", "total_amount")
    return asof_join(events, readings, "station", "pickup_datetime", "reading_time",
                     tolerance_seconds)


def complaints_with_weather(complaints: DataFrame, weather: DataFrame) -> DataFrame:
    """Located complaints with their station's reading at the start hour (left join)."""
    w = checked_broadcast(weather.select(
        F.col("station").alias("__ws"), F.col("time").alias("__wt"),
        "air_temp_celsius", "liquid_precipitation_mm_one_hour"))
    c = complaints.withColumn("__h", floor_hour(F.col("start_datetime")))
    return (c.join(w, (F.col("station") == F.col("__ws")) & (F.col("__h") == F.col("__wt")), "left")
            .select("complaint_id", "start_datetime", "zone_id", "station", "offense_level",
                    "air_temp_celsius", "liquid_precipitation_mm_one_hour"))


def _in_years(hour_col: str, years=STUDY_YEARS):
    lo, hi = years
    return F.year(hour_col).between(lo, hi)


def zone_hour_panel(trips: DataFrame, complaints: DataFrame, weather: DataFrame,
                    station_map: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Pickups and complaints per zone and hour (a missing side counts 0), with the zone's
    station and that station's temperature and rain for the hour."""
    p = (trips.withColumn("hour", floor_hour(F.col("pickup_datetime")))
         .where(F.col("pickup_location_id").isNotNull() & _in_years("hour", years))
         .groupBy(F.col("pickup_location_id").alias("zone_id"), "hour")
         .agg(F.count(F.lit(1)).alias("n_pickups")))
    c = (complaints.withColumn("hour", floor_hour(F.col("start_datetime")))
         .where(F.col("zone_id").isNotNull() & _in_years("hour", years))
         .groupBy("zone_id", "hour").agg(F.count(F.lit(1)).alias("n_complaints")))
    panel = (p.join(c, ["zone_id", "hour"], "full")
             .select("zone_id", "hour", F.coalesce("n_pickups", F.lit(0)).alias("n_pickups"),
                     F.coalesce("n_complaints", F.lit(0)).alias("n_complaints")))
    stations = checked_broadcast(first_per_key(station_map, "zone_id", "station"))
    w = checked_broadcast(weather.select(
        F.col("station").alias("__ws"), F.col("time").alias("__wt"),
        "air_temp_celsius", "liquid_precipitation_mm_one_hour"))
    return (panel.join(stations, "zone_id", "left")
            .join(w, (F.col("station") == F.col("__ws")) & (F.col("hour") == F.col("__wt")), "left")
            .select("zone_id", "hour", "n_pickups", "n_complaints", "station",
                    "air_temp_celsius", "liquid_precipitation_mm_one_hour"))


def daily_rainfall(weather: DataFrame) -> DataFrame:
    """Rain per calendar day over all stations from 2009, with the number of readings."""
    return (_since_2009(weather)
            .groupBy(F.to_date("time").alias("date"))
            .agg(F.sum("liquid_precipitation_mm_one_hour").alias("rain_mm"),
                 F.count("liquid_precipitation_mm_one_hour").alias("n_readings")))


def pickups_by_rainy_day(trips: DataFrame, weather: DataFrame, threshold: float = RAIN_MM) -> DataFrame:
    """Mean daily pickups per station on wet and dry days (and days without readings)."""
    days = (trips.where(F.col("pickup_datetime").isNotNull())
            .groupBy("station", F.to_date("pickup_datetime").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_pickups")))
    # Rain is in tenths of a millimetre: summing it as decimals keeps the threshold test exact
    # whatever the order of the additions.
    rain = (weather.groupBy(F.col("station").alias("__ws"), F.to_date("time").alias("__wd"))
            .agg(F.sum(F.col("liquid_precipitation_mm_one_hour").cast("decimal(20,1)"))
                 .alias("rain_mm")))
    joined = days.join(checked_broadcast(rain),
                       (F.col("station") == F.col("__ws")) & (F.col("date") == F.col("__wd")), "left")
    return (joined.withColumn("is_rainy", F.col("rain_mm") > F.lit(threshold).cast("decimal(20,1)"))
            .groupBy("station", "is_rainy")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("n_pickups").alias("mean_daily_pickups")))


def rain_split_panel(facts: DataFrame, complaints: DataFrame, zones: DataFrame,
                     threshold: float = RAIN_MM, years=STUDY_YEARS) -> DataFrame:
    """Yearly pickups per zone in rainy and dry hours beside the zone-year's complaints.

    Facts are rolled up to (year, zone, rain flag) before the complaints are joined, so a
    zone-year's complaints appear once per flag and are never multiplied by hours.
    """
    lo, hi = years
    kept = F.broadcast(zones.where(~F.col("excluded")).select("zone_id", "borough"))
    rolled = (facts.where(F.col("year").between(lo, hi) & F.col("rain_hour").isNotNull()
                          & F.col("pickup_location_id").isNotNull())
              .groupBy("year", F.col("pickup_location_id").alias("zone_id"),
                       (F.col("rain_hour") > threshold).alias("is_rainy"))
              .agg(F.sum("n_pickups_hour").alias("n_pickups")))
    return (rolled.join(kept, "zone_id")
            .join(complaints_per_zone_year(complaints, years), ["year", "zone_id"], "left")
            .select("year", "zone_id", "borough", "is_rainy", "n_pickups", "n_complaints"))
