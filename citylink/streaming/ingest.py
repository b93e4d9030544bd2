"""Trip cleaning and zone-hour pickup counts as Structured Streaming jobs.

Raw trip files land over time as line tables ``(source_file, line)``. The same plans as the
batch jobs run on each micro-batch: cleaning and screening are row-wise (plus broadcast joins to
the fixed zone index and station map), so a file's lines may arrive in any number of batches and
any order. Every batch writes folders of its own, replaced when it runs again, so it lands exactly
once across stops and restarts; partitions come from the file name, so late rows stay in their file's
month. Pickup counts keep their state in the checkpoint and emit only the keys a batch touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylink.functions.timekeys import floor_hour
from citylink.plans import trips as trips_plan

LINE_SCHEMA = "source_file string, line string"
#: Months that a task writes side by side: ten years. Open files hold encoded columns, together no more than the task writes.
OPEN_MONTHS = 120


def trip_line_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of trip lines from Parquet line files as they land in ``landing_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_trip_ingest(lines: DataFrame, grid: DataFrame, station_map: DataFrame, out_dir: str,
                      checkpoint_dir: str, trigger: dict | None = None,
                      name: str = "trip_ingest") -> StreamingQuery:
    """Start the streaming cleaning job.

    Writes ``clean`` (located trips), ``screened`` (trips with station) and ``rejected`` (lines
    with the first reason they were dropped) under ``out_dir``. Every line is parsed once. Each
    micro-batch has its own folder ``batch=<id>`` in each table, which is replaced if the batch runs
    again after a restart, so no row is lost or repeated. Tasks keep a file open for each month they
    meet, so they needn't hold and sort their trips first; only months beyond :data:`OPEN_MONTHS` are sorted.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream runs in a session of its own, so this holds for its writes alone.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS)
        read = trips_plan.read_trip_lines(batch, grid).persist()
        judged = trips_plan.judge(read, station_map)
        kept = F.col("reason").isNull()
        for table, rows, by in (
                ("clean", read.where(F.col("status").isNull()).select(*trips_plan.TRIP_COLUMNS), ["year", "month"]),
                ("screened", judged.where(kept).select(*trips_plan.SCREENED_COLUMNS), ["year", "month"]),
                ("rejected", judged.where(~kept).select("source_file", "line", "reason"), [])):
            rows.write.mode("overwrite").partitionBy(*by).parquet(os.path.join(out_dir, table, f"batch={batch_id}"))
        read.unpersist()

    return (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .queryName(name).trigger(**(trigger or {"availableNow": True})).start())


def zone_hour_counts(screened: DataFrame) -> DataFrame:
    """Running pickups per (pickup zone, pickup hour) of located trips; no watermark, so a row
    counts however late it arrives."""
    return (screened.where(F.col("station").isNotNull() & F.col("pickup_datetime").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("zone_id"),
                     floor_hour(F.col("pickup_datetime")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_pickups")))


def start_zone_hour_pickups(lines: DataFrame, grid: DataFrame, station_map: DataFrame,
                            out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                            name: str = "zone_hour_pickups") -> StreamingQuery:
    """Start the running zone-hour pickup counts.

    Each micro-batch writes the keys it changed, with their new totals, into its own folder
    ``batch=<id>`` (replaced if the batch is re-run after a restart). Counts only grow, so the
    current table is the largest count per key over all batches: :func:`read_zone_hour_pickups`.
    """
    trigger = trigger or {"availableNow": True}
    screened = trips_plan.screen_trips(lines, grid, station_map)
    counts = zone_hour_counts(screened)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(os.path.join(out_dir, "updates", f"batch={batch_id}")))

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).queryName(name)
            .trigger(**trigger).start())


def read_zone_hour_pickups(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current pickup counts per zone and hour from the written batch updates."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    return updates.groupBy("zone_id", "hour").agg(F.max("n_pickups").alias("n_pickups"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of :func:`start_trip_ingest`, all batches together."""
    return spark.read.parquet(path).drop("batch")
