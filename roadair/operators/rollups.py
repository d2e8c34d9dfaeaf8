"""Roll-ups over silver readings and gold windows: hourly, daily per city, city-wide windows,
alert-threshold sensitivity and alert episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadair.functions.ids import city_of
from roadair.functions.rounding import decimal_mean, round_ratio
from roadair.functions.timefmt import utc_day
from roadair.operators.gold import CO2_THRESHOLD, window_start
from roadair.operators.partials import added_up, measures, partial_sums

_CO2_SUM = "SUM(CAST(co2_level_ppm AS BIGINT))"
_CO2_N = "COUNT(co2_level_ppm)"


def _timed(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("event_timestamp").isNotNull())


def hourly_rollup(silver: DataFrame, threshold: int = CO2_THRESHOLD) -> DataFrame:
    """Per sensor and UTC hour, means over the readings themselves (not over five-minute windows)."""
    hour = F.window("event_timestamp", "1 hour")
    return (_timed(silver).groupBy("sensor_id", hour.start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("vehicle_count").cast("bigint").alias("total_vehicles"),
                 decimal_mean("average_speed_kmh", 1).alias("avg_speed_kmh"),
                 round_ratio(_CO2_SUM, _CO2_N, 0).alias("avg_co2_level"),
                 F.count_if(F.col("co2_level_ppm") > threshold).alias("alert_readings")))


def daily_city_rollup(silver: DataFrame) -> DataFrame:
    """Per city and UTC day: readings, sensors, vehicles and means over readings, and critical-CO2 windows.

    Ids that do not name a city form their own group with a NULL city. Silver is
    read once: days are made from the sums of the five-minute windows.
    """
    windows = partial_sums(_timed(silver), "sensor_id", window_start(F.col("event_timestamp")).alias("window_start"))
    flagged = windows.select("*", *measures()[-1:])
    days = added_up(flagged, city_of("sensor_id").alias("city"), utc_day("window_start").alias("day"), also=[
        F.count_distinct("sensor_id").alias("sensors"), F.sum("is_critical_co2_alert").cast("bigint").alias("alert_windows")])
    return days.select("city", "day", "readings", "sensors", *measures()[:-1], "alert_windows")


def city_alert_windows(gold: DataFrame) -> DataFrame:
    """Per city and window: sensors reporting and alerting, vehicles and the highest CO2 mean."""
    return (gold.withColumn("city", city_of("sensor_id")).where(F.col("city").isNotNull())
            .groupBy("city", "window_start")
            .agg(F.count(F.lit(1)).alias("sensors_reporting"),
                 F.sum("is_critical_co2_alert").cast("bigint").alias("sensors_alerting"),
                 F.sum("total_vehicles").cast("bigint").alias("total_vehicles"),
                 F.max("avg_co2_level").alias("max_co2_level")))


def threshold_sensitivity(gold_with_sums: DataFrame, start: int = 400, stop: int = 500, step: int = 10) -> DataFrame:
    """How many windows would alert at each candidate threshold, from the exact CO2 sums of gold.

    Each window is tested against every threshold (a fixed, small fan-out), so
    one aggregation answers all of them; thresholds with no alert still get a row.
    """
    spark = gold_with_sums.sparkSession
    tested = (gold_with_sums.where(F.col("co2_n") > 0)
              .select("sensor_id", "co2_sum", "co2_n",
                      F.explode(F.sequence(F.lit(start), F.lit(stop), F.lit(step))).alias("threshold"))
              .withColumn("alerts", F.col("co2_sum") > F.col("threshold") * F.col("co2_n")))
    counts = (tested.groupBy("threshold")
              .agg(F.count(F.lit(1)).alias("windows"),
                   F.count_if("alerts").alias("alert_windows"),
                   F.count_distinct(F.when(F.col("alerts"), F.col("sensor_id"))).alias("sensors")))
    grid = spark.range(start, stop + 1, step).select(F.col("id").cast("int").alias("threshold"))
    return (grid.join(counts, "threshold", "left")
            .select("threshold", F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
                    F.coalesce("alert_windows", F.lit(0)).cast("bigint").alias("alert_windows"),
                    F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors")))


def alert_episodes(gold: DataFrame) -> DataFrame:
    """Merge back-to-back alerting windows of a sensor into episodes (gaps and islands).

    Gold holds one row per sensor and window, so a sensor's partition is bounded
    by its time span, not by how many readings it sent.
    """
    alerts = gold.where(F.col("is_critical_co2_alert") == 1)
    by_time = Window.partitionBy("sensor_id").orderBy("window_start")
    starts = F.when(F.lag("window_end").over(by_time) == F.col("window_start"), 0).otherwise(1)
    numbered = (alerts.withColumn("starts", starts)
                .withColumn("episode", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("sensor_id", "episode")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"), F.sum("total_vehicles").cast("bigint").alias("total_vehicles"),
                 F.max("avg_co2_level").alias("peak_co2_level"))
            .drop("episode"))
