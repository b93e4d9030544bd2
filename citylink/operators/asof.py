"""As-of join: each event gets the latest reading of its key at or before its time.

Spark has no as-of join in the DataFrame API. Readings are turned into validity intervals
``[t, next t)`` capped by the tolerance, each interval is spread over the hour buckets it touches
(at most ``tolerance / 1 hour + 2`` buckets), and events join on ``(key, hour bucket)`` with a range
test. Events are never sorted or grouped, and every event matches at most one reading because the
intervals of one key do not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylink.functions.timekeys import floor_hour
from citylink.operators.lookup import fits_broadcast


def asof_join(events: DataFrame, readings: DataFrame, key: str, event_time: str,
              reading_time: str, tolerance_seconds: int = 3600,
              readings_small: bool = True) -> DataFrame:
    """Left as-of join of ``events`` to ``readings`` on ``key``.

    A reading at ``t`` matches an event at ``p`` when ``t <= p``, ``p - t <= tolerance`` and no
    later reading of the same key is also ``<= p``. Unmatched events keep null reading columns.
    ``readings`` columns other than ``key`` are prefixed by nothing; rename them beforehand if
    they clash with event columns.
    """
    tol = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(tolerance_seconds))
    w = Window.partitionBy(key).orderBy(reading_time)
    spans = (readings.where(F.col(reading_time).isNotNull())
             .withColumn("__until", F.lead(reading_time).over(w))
             .withColumn("__last", F.col(reading_time) + tol))
    end = F.least(F.coalesce(F.col("__until"), F.col("__last")), F.col("__last"))
    buckets = F.sequence(floor_hour(F.col(reading_time)), floor_hour(end),
                         F.expr("INTERVAL 1 HOUR"))
    spans = spans.withColumn("__bucket", F.explode(buckets))
    # The readings are counted, not their spans, which take a window to work out.
    if readings_small and fits_broadcast(readings, copies=tolerance_seconds // 3600 + 2):
        spans = F.broadcast(spans)
    ev = events.withColumn("__bucket", floor_hour(F.col(event_time)))
    cond = ((ev["__bucket"] == spans["__bucket"]) & (ev[key] == spans[key])
            & (spans[reading_time] <= ev[event_time])
            & (F.col(event_time) - spans[reading_time] <= tol)
            & (spans["__until"].isNull() | (ev[event_time] < spans["__until"])))
    joined = ev.join(spans, cond, "left")
    keep = [ev[c] for c in events.columns] + [spans[c] for c in readings.columns if c != key]
    return joined.select(*keep)
