"""Table sinks: resumable partitioned writes, snapshots, CSV exports and SQL registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


def finished_partitions(spark: SparkSession, path: str, by: list[str]) -> DataFrame | None:
    """Distinct partition values already present under ``path``, or None if nothing is there."""
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        return None
    if not set(by) <= set(existing.columns):
        return None
    return existing.select(*by).distinct()


def write_new_partitions(df: DataFrame, path: str, by: list[str]) -> DataFrame:
    """Write only the partitions of ``df`` that ``path`` does not hold yet.

    Finished partitions are found from the table itself and removed from the input by an anti
    join, so a rerun writes nothing new and a restarted run picks up where it stopped. The write
    uses dynamic partition overwrite: a partition folder is replaced as a whole at commit, so a
    stopped run never leaves half a partition and a repeated partition is never appended twice.
    Returns the rows that were written.
    """
    spark = df.sparkSession
    done = finished_partitions(spark, path, by)
    pending = df if done is None else df.join(done, by, "left_anti")
    (pending.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))
    return pending


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole Parquet table."""
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header line; nulls are written as empty strings."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", "").csv(path))


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose a partitioned Parquet folder to SQL users as table ``name``.

    The table is external (the data stays where it is); partitions written later are picked up
    by calling this again.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException:
        pass
    spark.catalog.refreshTable(name)
