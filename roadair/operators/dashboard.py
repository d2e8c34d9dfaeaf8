"""Dashboard queries over gold windows and silver readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadair.functions.ids import city_of
from roadair.functions.rounding import decimal_mean, round_ratio
from roadair.functions.timefmt import utc_hour_of_day
from roadair.operators.gold import CO2_THRESHOLD


def alert_kpis(gold: DataFrame) -> DataFrame:
    """Per sensor: windows, alert windows, alert rate, peak CO2 mean and vehicles."""
    return (gold.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum("is_critical_co2_alert").cast("bigint").alias("alert_windows"),
                 F.max("avg_co2_level").alias("peak_co2_level"),
                 F.sum("total_vehicles").cast("bigint").alias("total_vehicles"))
            .select("sensor_id", "windows", "alert_windows",
                    (F.col("alert_windows") / F.col("windows")).alias("alert_rate"), "peak_co2_level",
                    "total_vehicles"))


def trend(gold: DataFrame, grain: str = "1 hour") -> DataFrame:
    """Per UTC time bucket: vehicles beside the mean of window CO2 levels (a mean of windows, not readings)."""
    return (gold.groupBy(F.window("window_start", grain).start.alias("hour_start"))
            .agg(F.sum("total_vehicles").cast("bigint").alias("total_vehicles"),
                 decimal_mean("avg_co2_level", 1).alias("mean_window_co2"),
                 F.count(F.lit(1)).alias("windows"),
                 F.sum("is_critical_co2_alert").cast("bigint").alias("alert_windows")))


def city_health(gold: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Per city: sensors, windows, vehicles, mean window speed and alert windows; optionally only `cities`."""
    with_city = gold.withColumn("city", city_of("sensor_id")).where(F.col("city").isNotNull())
    if cities:
        with_city = with_city.where(F.col("city").isin(list(cities)))
    return (with_city.groupBy("city")
            .agg(F.count_distinct("sensor_id").alias("sensors"),
                 F.count(F.lit(1)).alias("windows"),
                 F.sum("total_vehicles").cast("bigint").alias("total_vehicles"),
                 decimal_mean("avg_speed_kmh", 1).alias("mean_window_speed"),
                 F.sum("is_critical_co2_alert").cast("bigint").alias("alert_windows")))


def top_alert_sensors(gold: DataFrame, k: int = 5) -> DataFrame:
    """The k sensors of each city with the most alert windows (ties: more windows, then id)."""
    per_sensor = (gold.withColumn("city", city_of("sensor_id")).where(F.col("city").isNotNull())
                  .groupBy("city", "sensor_id")
                  .agg(F.sum("is_critical_co2_alert").cast("bigint").alias("alert_windows"),
                       F.count(F.lit(1)).alias("windows"))
                  .where(F.col("alert_windows") > 0))
    ranking = Window.partitionBy("city").orderBy(F.desc("alert_windows"), F.desc("windows"), F.asc("sensor_id"))
    return (per_sensor.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
            .select("city", "rank", "sensor_id", "alert_windows", "windows"))


def latest_status(gold: DataFrame) -> DataFrame:
    """Per sensor, its latest window and how many minutes it lags the newest window of any sensor."""
    latest = (gold.groupBy("sensor_id")
              .agg(F.max_by(F.struct("window_start", "window_end", "total_vehicles", "avg_speed_kmh",
                                     "avg_co2_level", "is_critical_co2_alert"), "window_start").alias("w"))
              .select("sensor_id", "w.*"))
    # One row per sensor: few enough to scan in one task, where a second read of gold would cost far more.
    newest = F.max("window_end").over(Window.partitionBy())
    lag = (F.unix_seconds(newest) - F.unix_seconds("window_end")).cast("bigint")
    return latest.select("sensor_id", "window_start", "total_vehicles", "avg_speed_kmh", "avg_co2_level",
                         "is_critical_co2_alert", F.floor(lag / 60).cast("bigint").alias("lag_minutes"))


def hour_of_day_profile(silver: DataFrame, threshold: int = CO2_THRESHOLD) -> DataFrame:
    """Per city and UTC hour of day: readings, mean vehicles and CO2, share of CO2 readings above the threshold."""
    timed = silver.where(F.col("event_timestamp").isNotNull())
    return (timed.groupBy(city_of("sensor_id").alias("city"), utc_hour_of_day("event_timestamp").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 round_ratio("SUM(CAST(vehicle_count AS BIGINT))", "COUNT(vehicle_count)", 2).alias("avg_vehicles"),
                 round_ratio("SUM(CAST(co2_level_ppm AS BIGINT))", "COUNT(co2_level_ppm)", 1).alias("avg_co2_level"),
                 F.try_divide(F.count_if(F.col("co2_level_ppm") > threshold), F.count("co2_level_ppm"))
                 .alias("share_above_450")))


def sensor_directory(silver_flagged: DataFrame) -> DataFrame:
    """Every sensor id seen in silver: city, first and last event time, readings, humidity support.

    `silver_flagged` carries a boolean ``has_humidity`` per row.
    """
    return (silver_flagged.groupBy("sensor_id")
            .agg(F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("readings"), F.max("has_humidity").alias("has_humidity"))
            .select("sensor_id", city_of("sensor_id").alias("city"), "first_seen", "last_seen", "readings",
                    F.coalesce("has_humidity", F.lit(False)).alias("has_humidity")))


def speed_congestion(gold: DataFrame, share: str = "0.7") -> DataFrame:
    """Windows whose mean speed is below `share` of the sensor's usual speed at that UTC hour of day.

    The usual speed is the mean over all the sensor's windows at that hour.
    Gold speeds have one decimal, so the comparison is exact; speeds too large
    for a decimal are compared as doubles.
    """
    same_hour = Window.partitionBy("sensor_id", utc_hour_of_day("window_start"))
    exact = F.col("avg_speed_kmh").try_cast("decimal(18,1)")
    known = gold.where(F.col("avg_speed_kmh").isNotNull()).select(
        "*", exact.alias("_speed"), F.count("avg_speed_kmh").over(same_hour).alias("_n"), F.count(exact).over(same_hour).alias("_exact"),
        F.sum(exact).over(same_hour).alias("_sum"), F.avg("avg_speed_kmh").over(same_hour).alias("_mean"))
    usual = F.when(F.col("_exact") == F.col("_n"), F.col("_sum").cast("double") / F.col("_n")).otherwise(F.col("_mean"))
    below = F.when(F.col("_exact") == F.col("_n"),
                   F.col("_speed") * F.col("_n").cast("decimal(12,0)") < F.lit(share).cast("decimal(4,3)") * F.col("_sum").cast("decimal(30,1)"))
    return (known.withColumn("usual_speed_kmh", usual)
            .where((F.col("usual_speed_kmh") > 0) & below.otherwise(F.col("avg_speed_kmh") < float(share) * F.col("_mean")))
            .select("sensor_id", "window_start", "avg_speed_kmh", "usual_speed_kmh", "total_vehicles", "avg_co2_level",
                    "is_critical_co2_alert"))
