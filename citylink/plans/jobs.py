"""Batch jobs that store their results: the cleaning jobs and the exported study tables.

Each job reads the raw tables under ``data_dir``, writes under ``out_dir`` and returns the stored
table read back. Trip tables are written by year and month of the file name and only for months
not yet stored, so a rerun writes nothing and a stopped run resumes; snapshots are replaced whole.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylink.functions.timekeys import epoch_seconds_text
from citylink.plans import models
from citylink.plans import queries as q
from citylink.plans import trips as trips_plan
from citylink.plans import zone_tables as zt
from citylink.plans.study import Study
from citylink.sources.sinks import export_csv, finished_partitions, register_table, write_new_partitions, write_snapshot

PARTITIONS = ["year", "month"]


def _unfinished(study: Study, path: str) -> Study:
    """The study without the trip lines of months that ``path`` holds, dropped before they are parsed."""
    done = finished_partitions(study.spark, path, PARTITIONS)
    if done is not None:
        tagged = trips_plan.tag_yellow_period(study.trip_lines)
        study.trip_lines = tagged.join(F.broadcast(done), PARTITIONS, "left_anti").drop(*PARTITIONS)  # at most one row a month
    return study


def run_clean_trips(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store cleaned trips under ``out_dir/clean_trips`` by year and month (new months only)."""
    path = os.path.join(out_dir, "clean_trips")
    write_new_partitions(_unfinished(Study(spark, data_dir), path).clean_trips, path, PARTITIONS)
    return spark.read.parquet(path)


def run_screen_trips(spark: SparkSession, data_dir: str, out_dir: str,
                     table: str | None = "screened_trips") -> DataFrame:
    """Store screened trips by year and month (new months only) with the rejected lines beside
    them, and register the screened table for SQL users."""
    s = Study(spark, data_dir)
    path = os.path.join(out_dir, "screened_trips")
    write_new_partitions(_unfinished(Study(spark, data_dir), path).screened_trips, path, PARTITIONS)
    rejected = trips_plan.rejected_trip_lines(s.trip_lines, s.grid, s.station_map)
    write_snapshot(rejected, os.path.join(out_dir, "rejected_trip_lines"))
    if table:
        register_table(spark, table, path)
    return spark.read.parquet(path)


def run_clean_complaints(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Replace the complaint table and the rejected complaint lines beside it."""
    path = os.path.join(out_dir, "complaints")
    write_snapshot(q.clean_complaints(spark, data_dir), path)
    write_snapshot(q.rejected_complaint_lines(spark, data_dir),
                   os.path.join(out_dir, "rejected_complaint_lines"))
    return spark.read.parquet(path)


def run_clean_weather(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Replace the weather table."""
    path = os.path.join(out_dir, "weather")
    write_snapshot(q.clean_weather(spark, data_dir), path)
    return spark.read.parquet(path)


def export_zone_activity(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export the flagship zone table as CSV with a header (nulls as empty strings)."""
    df = q.zone_activity(spark, data_dir)
    export_csv(df.coalesce(1), os.path.join(out_dir, "zone_activity_csv"))
    return df


def export_trip_length_mix(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export the short/long trip mix as CSV with a header."""
    df = q.trip_length_mix(spark, data_dir)
    export_csv(df.coalesce(1), os.path.join(out_dir, "trip_length_mix_csv"))
    return df


def export_hourly_trip_facts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export the hourly fact table as CSV with a header, the hour as epoch-seconds text."""
    df = q.hourly_trip_facts(spark, data_dir).withColumn("hour", epoch_seconds_text(F.col("hour")))
    export_csv(df, os.path.join(out_dir, "hourly_trip_facts_csv"))
    return df


def save_complaint_glm(spark: SparkSession, data_dir: str, out_dir: str) -> PipelineModel:
    """Fit the complaint model with Spark ML at the study's penalty, save it and reload it."""
    s = Study(spark, data_dir)
    activity = zt.zone_activity(s.located_trips, s.located_complaints)
    return models.fit_glm_model(activity, os.path.join(out_dir, "complaint_glm"))
