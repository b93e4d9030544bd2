"""Profiles and audits of the clean and raw tables, each in one pass over its input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.functions.codes import STATION_BY_USAF
from citylink.functions.parse import parse_us_date
from citylink.plans.complaints import RAW_FIELDS
from citylink.session import stored

TRIP_NUMERIC = ["passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude",
                "dropoff_longitude", "dropoff_latitude", "fare_amount", "extra", "mta_tax",
                "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]
TRIP_TEXT = ["vendor_name", "rate_code", "store_and_fwd_flag", "payment_type"]
# Kinds of the raw complaint fields for the profile report.
COMPLAINT_DATE_FIELDS = ["CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT"]
COMPLAINT_TIME_FIELDS = ["CMPLNT_FR_TM", "CMPLNT_TO_TM"]
COMPLAINT_NUMBER_FIELDS = ["KY_CD", "PD_CD", "ADDR_PCT_CD", "X_COORD_CD", "Y_COORD_CD",
                           "Latitude", "Longitude"]
VALUE_SET_LIMIT = 10


def profile_numeric(df: DataFrame, cols=TRIP_NUMERIC) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column, from a single aggregate."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"),
                             F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
                             F.min(v).alias("min"), F.max(v).alias("max")))
    row = df.agg(F.array(*aggs).alias("p"))
    out = row.select(F.inline("p"))
    return out.select("column_name", "n", "mean",
                      F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "max")


def profile_domains(df: DataFrame, cols=TRIP_TEXT) -> DataFrame:
    """Every distinct value (null included) of each text column with its row count."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def _seconds_of_day(t):
    ok = t.rlike(r"^\d{2}:\d{2}:\d{2}$")
    h = F.substring(t, 1, 2).try_cast("int")
    m = F.substring(t, 4, 2).try_cast("int")
    s = F.substring(t, 7, 2).try_cast("int")
    valid = ok & (((h <= 23) & (m <= 59) & (s <= 59)) | (t == "24:00:00"))
    return F.when(valid, h * 3600 + m * 60 + s)


def profile_report(fields: DataFrame, names=RAW_FIELDS) -> DataFrame:
    """One row per raw field: kind, empties, distinct non-empty texts, ranges and small value sets.

    ``fields`` has one text column per raw field. They are unpivoted and counted by value once, and all
    figures follow from these counts. Value sets are gathered only for text fields with at most ten
    distinct values, so no unbounded list is ever built; a text field without any value has an empty set.
    """
    kind = (F.when(F.col("field").isin(*COMPLAINT_DATE_FIELDS), "date")
            .when(F.col("field").isin(*COMPLAINT_TIME_FIELDS), "time")
            .when(F.col("field").isin(*COMPLAINT_NUMBER_FIELDS), "number").otherwise("text"))
    long = fields.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in names])).alias("p")).select("p.*")
    counts = stored(long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", kind), "field-values")
    num = F.col("value").try_cast("double")
    num = F.when((F.col("kind") == "number") & ~F.isnan(num), num)
    date = F.when(F.col("kind") == "date", parse_us_date(F.col("value")))
    secs = F.when(F.col("kind") == "time", _seconds_of_day(F.col("value"))).cast("int")
    stats = counts.groupBy("field", "kind").agg(
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("n_empty"),
        F.count_if(F.col("value") != "").alias("n_distinct"),
        F.min(num).alias("min_number"), F.max(num).alias("max_number"), F.min(date).alias("min_date"), F.max(date).alias("max_date"),
        F.min(secs).alias("min_seconds"), F.max(secs).alias("max_seconds"))
    small = stats.where((F.col("kind") == "text") & (F.col("n_distinct") <= VALUE_SET_LIMIT)).select("field")
    sets = (counts.where(F.col("value") != "").join(F.broadcast(small), "field", "left_semi")
            .groupBy("field").agg(F.array_sort(F.collect_list("value")).alias("value_set")))
    no_values = F.when((F.col("kind") == "text") & (F.col("n_distinct") == 0), F.array().cast("array<string>"))
    return (stats.join(sets, "field", "left")
            .select("field", "kind", "n_empty", "n_distinct", "min_number", "max_number", "min_date", "max_date",
                    "min_seconds", "max_seconds", F.coalesce("value_set", no_values).alias("value_set")))


def category_pairs(complaints: DataFrame) -> DataFrame:
    """Distinct (offence level, offence description) pairs with their complaint counts."""
    return complaints.groupBy("offense_level", "offense_description").agg(
        F.count(F.lit(1)).alias("n_complaints"))


def station_coverage(weather: DataFrame) -> DataFrame:
    """Stations and the calendar years they have readings for, with the hour count."""
    return weather.groupBy("station", F.year("time").alias("year")).agg(
        F.count(F.lit(1)).alias("n_hours"))


def _signed(text):
    return F.when(F.col(text).isNotNull() & (F.col(text) != ""), F.col(text).try_cast("double"))


def _yyyymmdd(text):
    t = F.col(text)
    ok = t.rlike(r"^\d{8}$")
    d = F.try_make_timestamp_ntz(F.substring(t, 1, 4).try_cast("int"),
                                 F.substring(t, 5, 2).try_cast("int"),
                                 F.substring(t, 7, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, F.to_date(d))


def normalize_station_catalog(catalog: DataFrame) -> DataFrame:
    """Lower-case names with spaces as '_', typed positions and active dates."""
    return catalog.select(
        "usaf", "wban",
        F.translate(F.lower("station_name"), " ", "_").alias("station_name"),
        F.col("ctry").alias("country"), F.col("st").alias("state"), "icao",
        _signed("lat").alias("lat"), _signed("lon").alias("lon"),
        _signed("elev_m").alias("elevation_meters"),
        _yyyymmdd("begin_date").alias("begin_date"), _yyyymmdd("end_date").alias("end_date"))


def station_active_years(catalog: DataFrame, usaf_ids=tuple(STATION_BY_USAF)) -> DataFrame:
    """One row per study station entry and calendar year it was active, ends included."""
    norm = normalize_station_catalog(catalog).where(F.col("usaf").isin(*usaf_ids))
    ok = F.col("begin_date").isNotNull() & F.col("end_date").isNotNull() \
        & (F.col("end_date") >= F.col("begin_date"))
    years = F.when(ok, F.sequence(F.year("begin_date"), F.year("end_date"))).otherwise(
        F.array().cast("array<int>"))
    return norm.select("usaf", "wban", "station_name", F.explode(years).alias("year"))
