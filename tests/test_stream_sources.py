import os

import pytest

from citylink.plans import queries

TABLES = ("trip_lines", "zone_grid", "zone_station_map")


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    """Tables stored as folders of several files, as Spark writes them."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_trip_ingest_reads_a_folder_of_files(spark, folder_dir):
    assert queries.stream_trip_ingest(spark, folder_dir).count() == queries.screen_trips(spark, folder_dir).count() > 0


def test_zone_hour_pickups_read_a_folder_of_files(spark, folder_dir):
    assert queries.stream_zone_hour_pickups(spark, folder_dir).count() > 0
