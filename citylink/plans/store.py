"""The study's clean tables, built once from raw lines and read by later analyses.

Trips are stored by year and month of their file. All lines of a month, kept or dropped, are
written in one pass; only then is the month noted as finished. A stopped run therefore resumes with
the months that are not noted, replacing what they left, and a rerun reads no line of finished months
beyond its file name. Complaints and weather are small and replaced as whole snapshots.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylink.plans import complaints as complaints_plan
from citylink.plans import trips as trips_plan
from citylink.plans.study import Study
from citylink.sources.sinks import write_snapshot
from citylink.sources.tables import scan_text_lines

TRIP_LINES, FINISHED, COMPLAINTS, WEATHER = "trip_lines", "finished_months", "complaints", "weather"


def _finished(spark: SparkSession, tables_dir: str) -> list[int]:
    """Finished months as ``yyyymm``: at most twelve a year."""
    try:
        noted = spark.read.schema("period int").parquet(os.path.join(tables_dir, FINISHED))
    except AnalysisException:  # no month has been stored yet
        return []
    return [r.period for r in noted.distinct().collect()]


def store_trips(lines: DataFrame, grid: DataFrame, station_map: DataFrame, tables_dir: str) -> None:
    """Store the trips and the dropped lines of all months that are not finished yet."""
    spark = lines.sparkSession
    period = F.col("year") * 100 + F.col("month")
    new = trips_plan.tag_yellow_period(lines).where(~period.isin(_finished(spark, tables_dir)))
    months = new.select(period.alias("period")).distinct().coalesce(1).cache()
    if not months.isEmpty():
        judged = trips_plan.judge_trip_lines(new.select("source_file", "line"), grid, station_map)
        dropped = F.col("reason").isNotNull()
        rows = judged.withColumns({"kept": F.when(dropped, 0).otherwise(1), "source_file": F.when(dropped, F.col("source_file")),
                                   "line": F.when(dropped, F.col("line"))})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("kept", "year", "month").parquet(os.path.join(tables_dir, TRIP_LINES)))
        months.write.mode("append").parquet(os.path.join(tables_dir, FINISHED))
    months.unpersist()


def _stored_lines(spark: SparkSession, tables_dir: str, year: int | None, month: int | None) -> DataFrame:
    rows = spark.read.option("mergeSchema", True).parquet(os.path.join(tables_dir, TRIP_LINES))
    for name, value in (("year", year), ("month", month)):
        rows = rows if value is None else rows.where(F.col(name) == value)
    return rows


def read_trips(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Stored trips of all months, one year or one month; other folders aren't read."""
    return _stored_lines(spark, tables_dir, year, month).where("kept = 1").drop("kept", "source_file", "line", "reason")


def read_dropped_trip_lines(spark: SparkSession, tables_dir: str, year: int | None = None,
                            month: int | None = None) -> DataFrame:
    """Lines that yielded no trip, with the reason."""
    return _stored_lines(spark, tables_dir, year, month).where("kept = 0").select("source_file", "line", "reason", "year", "month")


class LandingStudy(Study):
    """The study over raw text files below ``landing_root``; only lookups are read from ``data_dir``.

    Trips lie in ``landing/<fleet>/<fleet>_tripdata_YYYY-MM/``, complaints in
    ``landing/complaints/<extract>/`` and hourly weather in ``isd_lite/``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, landing_root: str, **options):
        super().__init__(spark, data_dir, **options)
        self.landing_root = landing_root.rstrip("/")

    def _lines(self, pattern: str) -> DataFrame:
        return scan_text_lines(self.spark, f"{self.landing_root}/{pattern}", self.landing_root)

    @cached_property
    def trip_lines(self) -> DataFrame:
        return self._lines("landing/*/*_tripdata_*/*")

    @cached_property
    def complaint_lines(self) -> DataFrame:
        return self._lines("landing/complaints/*/*")

    @cached_property
    def weather_lines(self) -> DataFrame:
        return self._lines("isd_lite/*")


class StoredStudy(Study):
    """The study over stored clean tables; only lookups are read from ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, tables_dir: str):
        super().__init__(spark, data_dir)
        self.tables_dir = tables_dir

    @cached_property
    def screened_trips(self) -> DataFrame:
        return read_trips(self.spark, self.tables_dir).select(*trips_plan.SCREENED_COLUMNS)

    @cached_property
    def clean_complaints(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.tables_dir, COMPLAINTS))

    @cached_property
    def weather(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.tables_dir, WEATHER))

    def register(self) -> None:
        """Offer the tables to SQL users of the session as ``trips``, ``complaints`` and ``weather``."""
        self.screened_trips.createOrReplaceTempView("trips")
        self.clean_complaints.createOrReplaceTempView("complaints")
        self.weather.createOrReplaceTempView("weather")


def build_study_tables(raw: Study, tables_dir: str) -> DataFrame:
    """Store trips, complaints and weather with the lines they drop, and account for every raw line.

    One row per month of yellow trip files and one each for complaints and weather:
    ``table_name``, ``year``, ``month``, ``n_lines``, ``n_stored``, ``n_rejected``.
    """
    store_trips(raw.trip_lines, raw.grid, raw.station_map, tables_dir)
    write_snapshot(complaints_plan.clean_complaints(raw.complaint_lines, raw.grid), os.path.join(tables_dir, COMPLAINTS))
    write_snapshot(complaints_plan.rejected_complaint_lines(raw.complaint_lines), os.path.join(tables_dir, "dropped_complaint_lines"))
    write_snapshot(raw.clean_weather, os.path.join(tables_dir, WEATHER))
    stored = StoredStudy(raw.spark, raw.data_dir, tables_dir)

    count = lambda name: F.count(F.lit(1)).alias(name)
    months = trips_plan.tag_yellow_period(raw.trip_lines).groupBy("year", "month").agg(count("n_lines"))
    if months.isEmpty():
        trips = months.withColumn("n_stored", F.lit(0))
    else:
        stored.register()
        trips = months.join(stored.screened_trips.groupBy("year", "month").agg(count("n_stored")), ["year", "month"], "left")
    parts = trips.select(F.lit("trips").alias("table_name"), "year", "month", "n_lines", "n_stored")
    for name, lines, rows in ((COMPLAINTS, raw.complaint_lines, stored.clean_complaints), (WEATHER, raw.weather_lines, stored.weather)):
        both = lines.select(F.lit(1).alias("raw")).unionAll(rows.select(F.lit(0).alias("raw")))
        parts = parts.unionByName(both.agg(F.count_if(F.col("raw") == 1).alias("n_lines"), F.count_if(F.col("raw") == 0).alias("n_stored"))
                                  .select(F.lit(name).alias("table_name"), F.lit(None).cast("int").alias("year"),
                                          F.lit(None).cast("int").alias("month"), "n_lines", "n_stored"))
    kept = F.coalesce("n_stored", F.lit(0))
    return parts.select("table_name", "year", "month", "n_lines", kept.alias("n_stored"), (F.col("n_lines") - kept).alias("n_rejected"))
