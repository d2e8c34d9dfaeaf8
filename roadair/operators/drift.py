"""CO2 sensors that drift away from the others of their city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadair.functions.ids import city_of


def co2_drift(hourly: DataFrame, least_sensors: int = 3) -> DataFrame:
    """How far each sensor's hourly CO2 lies from its city's median, on average, and by how much more each day.

    ``hourly``: rows of the hourly roll-up. Hours in which fewer than
    ``least_sensors`` sensors of a city report don't count, nor do sensors
    without a city. A sensor with a single such hour has no slope.
    """
    levels = (hourly.where(F.col("avg_co2_level").isNotNull()).select("sensor_id", city_of("sensor_id").alias("city"), "hour_start", "avg_co2_level")
              .where(F.col("city").isNotNull()))
    medians = levels.groupBy("city", "hour_start").agg(F.median("avg_co2_level").alias("median"), F.count("*").alias("sensors"))
    offsets = (levels.join(medians.where(F.col("sensors") >= least_sensors), ["city", "hour_start"])
               .select("sensor_id", "city", (F.col("avg_co2_level") - F.col("median")).alias("offset"),
                       (F.unix_micros("hour_start") / F.lit(86_400_000_000)).alias("day")))
    return offsets.groupBy("sensor_id", "city").agg(F.count("*").alias("hours"), F.avg("offset").alias("mean_offset"),
                                                   F.regr_slope("offset", "day").alias("drift_per_day"))
