"""Shares of a total kept inside the plan (no separate count job, no single-partition window)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add column ``out`` holding the sum of ``value`` over all rows of ``df``.

    The total is a one-row aggregate attached by a broadcast equi-join on a constant key, so the
    rows of ``df`` are neither shuffled nor gathered into one partition.
    """
    total = df.agg(F.sum(value).alias(out)).withColumn("__one", F.lit(1))
    return (df.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one").drop("__one"))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
