"""Readers for the landing tables.

Raw inputs arrive as line tables ``(source_file string, line string)`` — one row per text line of
a landing file — plus small lookups. :func:`scan_text_lines` turns a folder of raw text files into
the same shape, so every job runs the same way on raw files or on the line tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_TABLES = ("trip_lines", "complaint_lines", "weather_lines")
LOOKUP_TABLES = ("station_catalog", "zone_shapes", "zone_grid", "zone_lookup", "zone_station_map",
                 "transit_entrances", "zone_demographics")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def scan_text_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Read raw text files (gzip allowed) as ``(source_file, line)``, one row per line.

    ``source_file`` is the file path, made relative to ``root`` when given; the period and
    fleet of a trip file are taken from it downstream, never from the rows.
    """
    df = spark.read.text(paths, lineSep="\n").select(F.col("_metadata.file_path").alias("source_file"),
                                       F.col("value").alias("line"))
    if root:
        # Spark gives paths as URIs, with a scheme that the root may lack.
        prefix = "/" + root.split("://")[-1].strip("/") + "/"
        df = df.withColumn("source_file", F.regexp_replace("source_file", "^.*?" + _quote(prefix), ""))
    return df


def scan_quoted_csv(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Read CSV files with ``"`` quoting and ``""`` escapes, header lines kept out."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").schema(schema).csv(paths))


def scan_lookup(spark: SparkSession, path: str, schema: str, sep: str = ",",
                header: bool = True) -> DataFrame:
    """Read a small delimited lookup file with a fixed schema."""
    return spark.read.option("header", header).option("sep", sep).schema(schema).csv(path)


def write_grid_text(grid: DataFrame, path: str) -> None:
    """Store zone grid points as text lines ``lon lat zone_id`` without a header."""
    grid.select(F.concat_ws(" ", "lon", "lat", "zone_id")).write.text(path)


def read_grid_text(spark: SparkSession, path: str) -> DataFrame:
    """A zone grid from text lines ``lon lat zone_id``, numbered from the north-west row by row."""
    points = scan_lookup(spark, path, "lon double, lat double, zone_id int", sep=" ", header=False)
    return points.withColumn("ordinal", F.row_number().over(Window.orderBy(F.desc("lat"), "lon", "zone_id")).cast("long"))


def read_station_map_text(spark: SparkSession, path: str) -> DataFrame:
    """A zone-to-station map from CSV files with the header ``taxi_zone_id,station``."""
    return scan_lookup(spark, path, "taxi_zone_id int, station string").withColumnRenamed("taxi_zone_id", "zone_id")


def scan_labelled_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of numbers as ``(label, features array<double>)``: the first number is the label.

    Commas and white space separate alike. Blank lines are left out; a part that is no number is null.
    """
    numbers = F.transform(F.split(F.trim(F.regexp_replace("value", r"[,\s]+", " ")), " "), lambda part: part.try_cast("double"))
    return (spark.read.text(path).where(r"value rlike '[^,\\s]'").select(numbers.alias("n"))
            .select(F.get("n", F.lit(0)).alias("label"), F.slice("n", F.lit(2), F.greatest(F.size("n") - 1, F.lit(0))).alias("features")))


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def task_slots(spark: SparkSession) -> int:
    """Number of tasks the cluster runs at once (a default of 8 where it cannot be asked)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", "8"))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    Large inputs already arrive in many file splits and pass through untouched. A small table
    stored as a single row group would otherwise push all per-line parsing and locating through
    one task; a round-robin repartition spreads it over every core.
    """
    slots = task_slots(df.sparkSession)
    try:
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(slots) if parts < slots else df
