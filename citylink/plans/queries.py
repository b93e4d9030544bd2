"""Named jobs of the study, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw tables (``trip_lines``, ``complaint_lines``, ``weather_lines`` and the
lookups) as Parquet. Every job reads the whole tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylink.operators.nearest import nearest_by_full_pairing
from citylink.operators.zones import grid_sites, locatable, locate_zone
from citylink.plans import complaints as complaints_plan
from citylink.plans import models as md
from citylink.plans import profiles as pf
from citylink.plans import complaint_versions, fleets, forecast, store
from citylink.session import scratch_path, stored
from citylink.streaming import ingest
from citylink.plans import trips as trips_plan
from citylink.plans import weather_tables as wt
from citylink.plans import zone_tables as zt
from citylink.plans import zones_geo as zg
from citylink.plans.study import Study, store_lookups

log = logging.getLogger(__name__)
CITY_ZONE = "America/New_York"
#: A pattern, as a stream takes a single file only by one; it fits a folder of files as well.
TRIP_LINES = "trip_lines[.]parquet"


# --- cleaning jobs -----------------------------------------------------------------------------

def harmonize_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trip lines of four layouts as one typed trip table."""
    return trips_plan.harmonize_trip_lines(Study(spark, data_dir).trip_lines)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised trips located to pickup and drop-off zones."""
    return Study(spark, data_dir).clean_trips


def screen_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened trips with their weather station."""
    return Study(spark, data_dir).screened_trips


def rejected_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trip lines that cleaning or screening drops, with the reason."""
    s = Study(spark, data_dir)
    return trips_plan.rejected_trip_lines(s.trip_lines, s.grid, s.station_map)


def trip_code_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw code of kept yellow lines decodes, with line counts."""
    return trips_plan.trip_code_decoding(Study(spark, data_dir).trip_lines)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip file header names by position, fleet and period."""
    return trips_plan.header_drift(Study(spark, data_dir).trip_lines)


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, date-screened, typed and located complaints."""
    return Study(spark, data_dir).clean_complaints


def rejected_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint lines that cleaning drops, with the reason."""
    return complaints_plan.rejected_complaint_lines(Study(spark, data_dir).complaint_lines)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scaled reading per station and hour."""
    return Study(spark, data_dir).clean_weather


def build_study_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean trips, complaints and weather for later analyses, and account for every raw line."""
    return store.build_study_tables(Study(spark, data_dir), scratch_path(spark, "study-tables"))


def check_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trip files with codes, times or passenger counts that the cleaning rules don't know."""
    return trips_plan.check_trip_files(Study(spark, data_dir).trip_lines)


# --- zone tables -------------------------------------------------------------------------------

def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup made unique per id, with the study's exclusion flag."""
    return zt.zone_dimension(Study(spark, data_dir).zone_lookup)


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per zone, 2014 pickups, all-time complaints and complaint share."""
    s = Study(spark, data_dir)
    return zt.zone_activity(s.located_trips, s.located_complaints)


def zone_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, complaints and complaint share per zone, for every study year."""
    s = Study(spark, data_dir)
    return zt.zone_activity_by_year(s.located_trips, s.located_complaints)


def trip_length_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, 2014 short (< 2 mi) and long (> 2 mi) pickups as percentages of its pickups, beside its complaint share in percent."""
    s = Study(spark, data_dir)
    return zt.trip_length_mix(s.located_trips, s.located_complaints)


def severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and offence level: the zone's 2014 pickups, the level's complaints and their percentage of the zone's complaints."""
    s = Study(spark, data_dir)
    return zt.severity_mix(s.located_trips, s.located_complaints)


def holiday_trip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, short and long pickups on 2014 holidays as percentages of the zone's whole-year pickups, beside its complaints."""
    s = Study(spark, data_dir)
    return zt.holiday_trip_mix(s.located_trips, s.located_complaints)


def complaints_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located complaints per weather station."""
    return zt.complaints_per_station(Study(spark, data_dir).located_complaints)


def complaints_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located complaints per zone with each zone's share of all of them."""
    return zt.complaints_per_zone(Study(spark, data_dir).located_complaints)


def complaint_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located complaints by zone, station and offence level, each with its share of all of them."""
    return zt.complaint_shares(Study(spark, data_dir).located_complaints)


def rank_zones_by_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by located complaints, most first, ties by zone id."""
    return zt.rank_zones_by_complaints(Study(spark, data_dir).located_complaints)


def complaints_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located complaints per year of the study period 2009-2016."""
    return zt.complaints_per_year(Study(spark, data_dir).located_complaints)


def complaints_per_year_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located complaints per year and offence level, 2009-2016."""
    return zt.complaints_per_year_severity(Study(spark, data_dir).located_complaints)


def complaints_per_zone_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located complaints per zone and year, 2009-2016."""
    return zt.complaints_per_zone_year(Study(spark, data_dir).located_complaints)


def pickups_per_zone_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located pickups per pickup zone and file year, 2009-2016."""
    return zt.pickups_per_zone_year(Study(spark, data_dir).located_trips)


def fleet_pickups_per_zone_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow, green and for-hire pickups side by side per zone and year."""
    s = Study(spark, data_dir)
    return fleets.fleet_pickups_per_zone_year(zt.pickups_per_zone_year(s.located_trips),
                                              fleets.other_fleet_pickups(s.trip_lines, s.grid))


def _panel(s: Study) -> DataFrame:
    """One row per zone and year, stored, as most jobs read it several times."""
    return stored(zt.zone_year_panel(s.located_trips, s.located_complaints, zt.zone_dimension(s.zone_lookup)), "zone-years")


def zone_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly pickups per zone beside that year's complaints, with zone name and borough."""
    return _panel(Study(spark, data_dir))


def pickups_per_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and year, pickups per hundred complaints, rounded half up to two places."""
    return zt.pickups_per_complaint(_panel(Study(spark, data_dir)))


def complaint_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide quintile class of every zone-year by its complaint count (ties share a class)."""
    return zt.complaint_quintiles(Study(spark, data_dir).located_complaints)


def borough_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile classes of zones within each year and borough, for pickups and complaints."""
    return zt.borough_quintiles(_panel(Study(spark, data_dir)))


def complete_zone_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone and study year with its complaint class; the lowest class where it has none."""
    s = Study(spark, data_dir)
    return zt.complete_zone_classes(zt.complaint_quintiles(s.located_complaints),
                                    zt.zone_dimension(s.zone_lookup))


# --- weather links -----------------------------------------------------------------------------
# Weather keeps its recorded UTC hours unless ``weather_zone`` names the zone of trips and complaints.

def weather_in_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather on New York clock time, so that trips and complaints meet the weather of their own hour."""
    return Study(spark, data_dir, CITY_ZONE).clean_weather


def hourly_trip_facts(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Hourly fact table by year, month, hour, zone, station and payment type: means and pickup count."""
    s = Study(spark, data_dir, weather_zone)
    return wt.hourly_trip_facts(s.screened_trips, s.weather)


def trips_with_weather(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Located 2014 trips with the reading of their station and pickup hour (trips without one dropped)."""
    s = Study(spark, data_dir, weather_zone)
    return wt.trips_with_weather(s.located_trips, s.weather)


def attach_prior_weather(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Each located trip with its station's latest reading at or before pickup, at most an hour old."""
    s = Study(spark, data_dir, weather_zone)
    return wt.attach_prior_weather(s.located_trips, s.weather)


def complaints_with_weather(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Each located complaint with its station's reading at the start hour."""
    s = Study(spark, data_dir, weather_zone)
    return wt.complaints_with_weather(s.located_complaints, s.weather)


def zone_hour_panel(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Pickups and complaints per zone and hour, 2009-2016, with the zone's station weather."""
    s = Study(spark, data_dir, weather_zone)
    return wt.zone_hour_panel(s.located_trips, s.located_complaints, s.weather, s.station_map)


def daily_rainfall(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Rain per calendar day over all stations from 2009, with the number of readings."""
    return wt.daily_rainfall(Study(spark, data_dir, weather_zone).clean_weather)


def pickups_by_rainy_day(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Mean daily pickups per station on wet days (over 1 mm), dry days and days without readings."""
    s = Study(spark, data_dir, weather_zone)
    return wt.pickups_by_rainy_day(s.located_trips, s.weather)


def rain_split_panel(spark: SparkSession, data_dir: str, weather_zone: str | None = None) -> DataFrame:
    """Yearly pickups per zone in rainy and dry hours beside the zone-year's complaints, study zones only."""
    s = Study(spark, data_dir, weather_zone)
    facts = wt.hourly_trip_facts(s.screened_trips, s.weather)
    return wt.rain_split_panel(facts, s.located_complaints, zt.zone_dimension(s.zone_lookup))


# --- zone geometry -----------------------------------------------------------------------------

def reproject_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of every zone ring in longitude/latitude degrees."""
    return zg.reproject_zone_shapes(Study(spark, data_dir).zone_shapes)


def rasterize_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled 200 x 200 zone raster built from the reprojected polygons."""
    return zg.rasterize_zones(Study(spark, data_dir).zone_shapes)


def locate_complaints_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact containing zone of every distinct complaint position, beside its grid zone."""
    s = Study(spark, data_dir)
    return zg.locate_complaints_in_zones(s.clean_complaints, s.zone_shapes)


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area centroid of each zone feature in degrees."""
    return zg.zone_centroids(Study(spark, data_dir).zone_shapes)


def zone_station_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather station nearest to each zone feature's centroid."""
    return zg.zone_station_assignment(Study(spark, data_dir).zone_shapes)


def transit_entrances_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit entrances of each zone, with the routes and entrance types found there."""
    s = Study(spark, data_dir)
    return zg.transit_entrances_per_zone(s.table("transit_entrances"), s.grid)


def transit_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit access class per zone: entrance inside, in a neighbouring zone, or neither."""
    s = Study(spark, data_dir)
    return zg.transit_proximity(s.zone_shapes, s.table("transit_entrances"), s.grid)


# --- profiles, audits and samples --------------------------------------------------------------

def profile_trip_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column of the cleaned trips."""
    return pf.profile_numeric(Study(spark, data_dir).clean_trips)


def profile_trip_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded value (null included) of the cleaned trips' text columns, with counts."""
    return pf.profile_domains(Study(spark, data_dir).clean_trips)


def profile_complaint_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile report of the 23 raw complaint fields: kind, empties, distinct values, ranges, small value sets."""
    fields = complaints_plan.parsed_complaint_fields(Study(spark, data_dir).complaint_lines)
    return pf.profile_report(fields)


def offense_level_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (offence level, description) pairs of all clean complaints, with counts."""
    return pf.category_pairs(Study(spark, data_dir).clean_complaints)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and the years they have hourly readings for, with hour counts."""
    return pf.station_coverage(Study(spark, data_dir).clean_weather)


def normalize_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather station catalogue with tidy names, typed positions and active dates."""
    return pf.normalize_station_catalog(Study(spark, data_dir).table("station_catalog"))


def station_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study station entry and every calendar year it was active."""
    return pf.station_active_years(Study(spark, data_dir).table("station_catalog"))


def repair_fare_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with all-negative but consistent amounts flipped to positive, flagged."""
    return trips_plan.repair_consistent_signs(Study(spark, data_dir).clean_trips)


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 0.1% random sample of the screened trips.

    Screening treats every line by itself, so the lines are drawn first and only those are parsed.
    """
    s = Study(spark, data_dir)
    return trips_plan.screen_trips(trips_plan.sample_stored_rows(s.table("trip_lines")), s.grid, s.station_map)


# --- nearest-zone lookups ----------------------------------------------------------------------

def nearest_grid_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest grid point of every distinct pickup position of the coordinate periods."""
    s = Study(spark, data_dir)
    trips = trips_plan.harmonize_trip_lines(s.trip_lines)
    coords = (F.col("year") * 100 + F.col("month")) <= trips_plan.COORDINATE_PERIODS_END
    positions = (trips.where(coords & locatable(F.col("pickup_longitude"), F.col("pickup_latitude")))
                 .select("pickup_longitude", "pickup_latitude").distinct())
    located = locate_zone(positions, s.grid, "pickup_longitude", "pickup_latitude", "zone_id",
                          with_detail=True)
    return located.select("pickup_longitude", "pickup_latitude",
                          F.col("zone_id_ordinal").alias("ordinal"), "zone_id",
                          F.col("zone_id_dist2").alias("dist2"))


def nearest_grid_point_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brute-force nearest grid point of every distinct complaint position (the oracle)."""
    s = Study(spark, data_dir)
    positions = (s.clean_complaints
                 .where(locatable(F.col("longitude"), F.col("latitude")))
                 .select("longitude", "latitude").distinct())
    paired = nearest_by_full_pairing(positions, grid_sites(s.grid), "longitude", "latitude")
    return paired.select("longitude", "latitude", F.col("nearest.ordinal").alias("ordinal"),
                         F.col("nearest.payload").alias("zone_id"),
                         F.col("nearest.dist2").alias("dist2"))


# --- models ------------------------------------------------------------------------------------

def _activity(s: Study) -> DataFrame:
    return zt.zone_activity(s.located_trips, s.located_complaints)


def fit_complaint_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and slope of the ridge-penalised (0.3) model of zone complaints on pickups."""
    return md.fit_complaint_glm(_activity(Study(spark, data_dir)))


def glm_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint model refitted for penalties 0.1 to 9.9."""
    return md.glm_regularization_path(_activity(Study(spark, data_dir)))


def glm_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion, deviances, degrees of freedom and AIC of the complaint model."""
    return md.glm_diagnostics(_activity(Study(spark, data_dir)))


def complaint_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, t and p values of the unpenalised complaint model."""
    return md.complaint_model_coefficients(zone_activity(spark, data_dir))


def glm_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: label, fitted value and residual of the complaint model."""
    return md.glm_residuals(_activity(Study(spark, data_dir)))


def _stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly facts, stored so that models can read them again without the raw trips."""
    return stored(hourly_trip_facts(spark, data_dir), "hourly-facts")


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups fitted on hour of day, zone, hourly means and rain; the stored model scores every row."""
    return md.fit_demand_model(_stored_facts(spark, data_dir), scratch_path(spark, "demand-model"))


def tune_demand_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of the hourly demand model with and without the study's penalty."""
    return md.tune_demand_penalty(_stored_facts(spark, data_dir), path=scratch_path(spark, "chosen-demand-model"))


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of the hours of 2017, predicted by the demand model chosen and trained on the years before.

    The mean squared errors of prediction and baseline are logged.
    """
    s = Study(spark, data_dir)
    facts = stored(wt.hourly_trip_facts(s.screened_trips, s.weather, years=(0, 2017)), "hourly-facts")
    past, ahead = facts.where("year < 2017"), facts.where("year = 2017")
    path = scratch_path(spark, "chosen-demand-model")
    md.tune_demand_penalty(past, path=path)
    found = stored(md.predict_demand(ahead, past, path), "demand-forecast")
    log.info("demand forecast: %s", forecast.forecast_errors(found, "n_pickups_hour").first().asDict())
    return found


def linear_fit_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept least squares of hourly pickups on three hourly means, stored, reloaded and scored."""
    return md.linear_fit_mse(_stored_facts(spark, data_dir), scratch_path(spark, "linear-model"))


def forecast_zone_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per zone and month of 2016, forecast from earlier complaints and taxi use."""
    s = Study(spark, data_dir)
    history = forecast.monthly_history(s.located_trips, s.located_complaints, s.grid)
    return forecast.forecast_zone_complaints(stored(history, "monthly-history"))


def borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, the cubic least-squares trend of yearly zone complaints on log10 pickups."""
    s = Study(spark, data_dir)
    return md.borough_trend(_panel(s), zt.zone_dimension(s.zone_lookup))


def rain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and rain flag, a natural-spline trend of yearly complaints on log10 pickups."""
    s = Study(spark, data_dir)
    facts = wt.hourly_trip_facts(s.screened_trips, s.weather)
    panel = stored(wt.rain_split_panel(facts, s.located_complaints, zt.zone_dimension(s.zone_lookup)), "rain-split")
    return md.rain_trend(panel)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of predicting zone complaints from demographic, trip or both feature sets."""
    s = Study(spark, data_dir)
    return md.compare_feature_sets(md.feature_rows(_panel(s), s.table("zone_demographics")))


# --- follow-up questions -----------------------------------------------------------------------


def merge_complaint_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored complaints brought up to date with the current extract, and what happened to each."""
    s = Study(spark, data_dir)
    current = F.col("source_file").startswith("landing/complaints/current/")
    table = stored(complaint_versions.latest_versions(s.complaint_lines.where(~current), s.grid), "complaint-table")
    merged = complaint_versions.merge_extract(table, complaint_versions.latest_versions(s.complaint_lines.where(current), s.grid))
    return stored(merged, "complaint-table").select("complaint_id", "action", "latest.*")


# --- streaming jobs ----------------------------------------------------------------------------

def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming cleaning job over the trip lines until all have been processed and
    return the screened table it wrote."""
    s = Study(spark, data_dir)
    run = scratch_path(spark, "trip-ingest")
    lines = ingest.trip_line_stream(spark, os.path.join(data_dir, TRIP_LINES))
    ingest.start_trip_ingest(lines, s.grid, s.station_map, os.path.join(run, "out"),
                             os.path.join(run, "state")).awaitTermination()
    return ingest.read_table(spark, os.path.join(run, "out", "screened")) \
        .select(*trips_plan.SCREENED_COLUMNS)


def stream_zone_hour_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming zone-hour pickup counts over the trip lines and return the counts."""
    s = Study(spark, data_dir)
    run = scratch_path(spark, "zone-hour")
    lines = ingest.trip_line_stream(spark, os.path.join(data_dir, TRIP_LINES))
    ingest.start_zone_hour_pickups(lines, s.grid, s.station_map, os.path.join(run, "out"),
                                   os.path.join(run, "state")).awaitTermination()
    return ingest.read_zone_hour_pickups(spark, os.path.join(run, "out"))
