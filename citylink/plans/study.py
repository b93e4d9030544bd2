"""The study's inputs, read once per call and cleaned on demand.

:class:`Study` wires the raw tables under one data folder to the cleaning jobs. Every property
returns a lazy DataFrame; nothing is collected. Analysis functions take the DataFrames they need,
so they also run on tables produced elsewhere (for example, the stored clean tables).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylink.plans import complaints as complaints_plan
from citylink.plans import trips as trips_plan
from citylink.plans import weather as weather_plan
from citylink.session import stored
from citylink.sources.sinks import export_csv
from citylink.sources.tables import read_grid_text, read_station_map_text, read_table, spread_small_input, write_grid_text


def store_lookups(grid: DataFrame, station_map: DataFrame, folder: str) -> None:
    """Store a zone grid and a station map as the text files that a :class:`Study` can start from."""
    write_grid_text(grid, f"{folder}/zone_grid")
    export_csv(station_map.select(F.col("zone_id").alias("taxi_zone_id"), "station"), f"{folder}/zone_station_map")


class Study:
    """Raw tables of one data folder and the clean tables derived from them.

    With a ``weather_zone`` such as ``America/New_York``, weather is put on the clock time of trips and
    complaints before it meets them; by default it keeps its recorded UTC hours. With a folder
    ``lookups``, the zone grid and the station map come from the text files ``zone_grid`` and
    ``zone_station_map`` there (see :func:`store_lookups`) instead of Parquet tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, weather_zone: str | None = None, lookups: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.weather_zone = weather_zone
        self.lookups = lookups

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def trip_lines(self) -> DataFrame:
        return spread_small_input(self.table("trip_lines"))

    @cached_property
    def complaint_lines(self) -> DataFrame:
        return spread_small_input(self.table("complaint_lines"))

    @cached_property
    def weather_lines(self) -> DataFrame:
        return spread_small_input(self.table("weather_lines"))

    @cached_property
    def grid(self) -> DataFrame:
        return read_grid_text(self.spark, f"{self.lookups}/zone_grid") if self.lookups else self.table("zone_grid")

    @cached_property
    def station_map(self) -> DataFrame:
        return read_station_map_text(self.spark, f"{self.lookups}/zone_station_map") if self.lookups else self.table("zone_station_map")

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return self.table("zone_lookup")

    @cached_property
    def zone_shapes(self) -> DataFrame:
        return self.table("zone_shapes")

    # --- clean tables ---------------------------------------------------------------------

    @cached_property
    def clean_trips(self) -> DataFrame:
        return trips_plan.clean_trips(self.trip_lines, self.grid)

    @cached_property
    def screened_trips(self) -> DataFrame:
        return trips_plan.screen_trips(self.trip_lines, self.grid, self.station_map)

    @cached_property
    def located_trips(self) -> DataFrame:
        """Screened trips with a weather station."""
        return self.screened_trips.where(F.col("station").isNotNull())

    @cached_property
    def clean_complaints(self) -> DataFrame:
        return complaints_plan.clean_complaints(self.complaint_lines, self.grid)

    @cached_property
    def located_complaints(self) -> DataFrame:
        """Clean complaints with a weather station (and so a zone)."""
        return self.clean_complaints.where(F.col("station").isNotNull())

    @cached_property
    def clean_weather(self) -> DataFrame:
        return weather_plan.clean_weather(self.weather_lines, self.weather_zone)

    @cached_property
    def weather(self) -> DataFrame:
        """Clean weather for joins, stored once: they count it before they send it to all tasks."""
        return stored(self.clean_weather, "weather")
