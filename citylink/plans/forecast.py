"""Forecast of monthly complaints per zone from earlier complaints and taxi use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylink.operators.linalg import fit_grouped, predict

FIRST_MONTH, LAST_MONTH = dt.date(2009, 1, 1), dt.date(2016, 12, 1)
#: Months from here on are forecast; the model is fitted on earlier ones only.
FORECAST_FROM = dt.date(2016, 1, 1)
HISTORY_MONTHS = 12


def _per_month(events: DataFrame, zone: str, time: str, out: str) -> DataFrame:
    return (events.where(F.col(time).isNotNull())
            .groupBy(F.col(zone).alias("zone_id"), F.trunc(F.col(time).cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias(out)))


def monthly_history(trips: DataFrame, complaints: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone and month with its complaints and the sums of the twelve months before.

    ``complaints_before`` and ``pickups_before`` never hold anything of the month itself. Months
    with less than a year of history have no row.
    """
    months = F.sequence(F.lit(FIRST_MONTH), F.lit(LAST_MONTH), F.expr("INTERVAL 1 MONTH"))
    before = Window.partitionBy("zone_id").orderBy("month").rowsBetween(-HISTORY_MONTHS, -1)  # 96 months a zone
    first_full = FIRST_MONTH.replace(year=FIRST_MONTH.year + HISTORY_MONTHS // 12)
    return (zones.select("zone_id").distinct().withColumn("month", F.explode(months))
            .join(_per_month(complaints, "zone_id", "start_datetime", "n_complaints"), ["zone_id", "month"], "left")
            .join(_per_month(trips, "pickup_location_id", "pickup_datetime", "n_pickups"), ["zone_id", "month"], "left")
            .fillna(0, subset=["n_complaints", "n_pickups"])
            .select("zone_id", "month", "n_complaints", F.sum("n_complaints").over(before).alias("complaints_before"),
                    F.sum("n_pickups").over(before).alias("pickups_before"))
            .where(F.col("month") >= F.lit(first_full)))


def forecast_zone_complaints(history: DataFrame) -> DataFrame:
    """Least-squares forecast of each zone's complaints in the months from :data:`FORECAST_FROM`.

    ``baseline`` is the monthly mean of the year before. ``history`` is read twice; hand in a
    stored table.
    """
    features = [F.lit(1.0), F.col("complaints_before").cast("double"), F.col("pickups_before").cast("double")]
    past = F.col("month") < F.lit(FORECAST_FROM)
    model = fit_grouped(history.where(past), [], features, F.col("n_complaints").cast("double"))
    ahead = history.where(~past).withColumn("__one", F.lit(1))
    return (ahead.join(F.broadcast(model.withColumn("__one", F.lit(1))), "__one")
            .select("zone_id", "month", "n_complaints", predict(F.col("coef"), features).alias("prediction"),
                    (F.col("complaints_before") / HISTORY_MONTHS).alias("baseline")))


def forecast_errors(forecast: DataFrame, observed: str = "n_complaints") -> DataFrame:
    """Mean squared error of the forecast and of its baseline, in one row."""
    error = lambda c: F.avg((F.col(observed) - F.col(c)) ** 2)
    return forecast.agg(error("prediction").alias("mse_prediction"), error("baseline").alias("mse_baseline"))
