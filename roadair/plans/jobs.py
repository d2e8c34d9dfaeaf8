"""Batch jobs over a data folder holding ``readings``, ``silver_traffic`` and ``landing_files``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected. Silver for the reports is the silver history (``silver_traffic``)
plus the silver rows made from the bronze readings, computed as one lazy plan
so Catalyst prunes columns and pushes filters into both Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.operators import dashboard, quality, revisions, rollups, stats
from roadair.operators.gold import GOLD_COLUMNS, window_metrics
from roadair.operators.drift import co2_drift
from roadair.operators.silver import SILVER_COLUMNS, clean_readings, rejected_readings
from roadair.session import use_utc
from roadair.sources import tables


def silver_from_readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows made from the bronze readings."""
    use_utc(spark)
    return clean_readings(tables.readings(spark, data_dir), keep=keep)


def silver_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver history plus silver rows made from the readings."""
    history = tables.silver_history(spark, data_dir).select(*SILVER_COLUMNS)
    return history.unionByName(silver_from_readings(spark, data_dir))


def gold_all(spark: SparkSession, data_dir: str, with_sums: bool = False) -> DataFrame:
    """Gold windows over the silver history plus the readings (with exact CO2 sums if asked)."""
    return window_metrics(silver_all(spark, data_dir), with_sums=with_sums)


def gold_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch gold straight from the bronze readings, with no tables, views or checkpoints."""
    return window_metrics(silver_from_readings(spark, data_dir)).select(*GOLD_COLUMNS)


def gold_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC hour: readings, vehicles, and means over the readings themselves."""
    return rollups.hourly_rollup(silver_all(spark, data_dir))


def gold_daily_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day: readings, sensors, vehicles, means over readings and alert windows."""
    return rollups.daily_city_rollup(silver_all(spark, data_dir))


def co2_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many windows would alert at each CO2 threshold from 400 to 500 ppm."""
    return rollups.threshold_sensitivity(gold_all(spark, data_dir, with_sums=True))


def co2_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back alerting windows of a sensor merged into episodes."""
    return rollups.alert_episodes(gold_all(spark, data_dir))


def city_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and window: sensors reporting and alerting, vehicles and the highest CO2 mean."""
    return rollups.city_alert_windows(gold_all(spark, data_dir))


def dashboard_alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: windows, alert windows, alert rate, peak CO2 and vehicles."""
    return dashboard.alert_kpis(gold_all(spark, data_dir))


def sensor_speed_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows much slower than the sensor's usual speed at that hour, beside their CO2 level."""
    return dashboard.speed_congestion(gold_all(spark, data_dir))


def dashboard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: vehicles beside the mean of window CO2 levels."""
    return dashboard.trend(gold_all(spark, data_dir))


def dashboard_city_health(spark: SparkSession, data_dir: str, cities: list[str] | None = None) -> DataFrame:
    """Per city (optionally only `cities`): sensors, windows, vehicles, mean window speed, alerts."""
    return dashboard.city_health(gold_all(spark, data_dir), cities)


def dashboard_top_alert_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sensors with the most alert windows in each city."""
    return dashboard.top_alert_sensors(gold_all(spark, data_dir))


def dashboard_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: its latest window and how far it lags the newest window."""
    return dashboard.latest_status(gold_all(spark, data_dir))


def dashboard_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC hour of day: readings, mean vehicles and CO2, share above 450 ppm."""
    return dashboard.hour_of_day_profile(silver_all(spark, data_dir))


def sensor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor id in silver: city, first and last event time, readings, humidity support."""
    history = tables.silver_history(spark, data_dir).select("sensor_id", "event_timestamp",
                                                             F.lit(False).alias("has_humidity"))
    fresh = silver_from_readings(spark, data_dir, keep=("humidity_pct",)).select(
        "sensor_id", "event_timestamp", F.col("humidity_pct").isNotNull().alias("has_humidity"))
    return dashboard.sensor_directory(history.unionByName(fresh))


def _delays(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = silver_from_readings(spark, data_dir, keep=("ingested_at",))
    return quality.arrival_delays(kept.where(F.col("event_timestamp").isNotNull()))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: how late readings land after their event time."""
    return quality.arrival_delay_report(_delays(spark, data_dir))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: approximate 50th, 90th and 99th percentile arrival delay."""
    return stats.arrival_delay_quantiles(_delays(spark, data_dir))


def co2_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: approximate median and 95th percentile CO2."""
    return stats.co2_quantiles(silver_all(spark, data_dir))


def distinct_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: readings and an estimate of distinct reporting sensors."""
    return stats.distinct_sensors(silver_all(spark, data_dir))


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw field: nulls, blanks, unparseable values, distinct values, longest value."""
    return quality.field_profile(tables.readings(spark, data_dir))


def range_check_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible values kept by silver, per sensor and rule, with the worst value."""
    return quality.range_outliers(silver_all(spark, data_dir))


def sensor_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: the share of five-minute windows holding data."""
    return quality.window_coverage(gold_all(spark, data_dir))


def sensor_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence longer than 30 minutes between consecutive readings of a sensor."""
    return quality.silence_gaps(silver_all(spark, data_dir))


def co2_anomaly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose CO2 lies more than three deviations from their sensor's mean."""
    return stats.co2_anomalies(silver_all(spark, data_dir))


def co2_sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: CO2 mean and spread after iterative three-sigma clipping."""
    return stats.sigma_clipped_baseline(silver_all(spark, data_dir))


def co2_traffic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of CO2 on vehicle count and speed."""
    return stats.co2_traffic_regression(silver_all(spark, data_dir))


def silver_value_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value silver cannot read as its type, with rows, files and first landing."""
    return quality.value_validation(tables.readings(spark, data_dir))


def sensor_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw id spellings that silver merges under one upper-cased id."""
    return quality.id_spellings(tables.readings(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings repeated within a file and re-sent in later files."""
    return quality.duplicate_readings(tables.readings(spark, data_dir))


def rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings silver drops, with the reason (the quarantine job writes these to a table)."""
    return rejected_readings(tables.readings(spark, data_dir))


def late_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: gold windows that late readings revised or created, and the change in alerts."""
    history = tables.silver_history(spark, data_dir).select(*SILVER_COLUMNS, F.lit(None).cast("timestamp").alias("ingested_at"))
    return revisions.late_impact(history.unionByName(silver_from_readings(spark, data_dir, keep=("ingested_at",))))


def traffic_co2_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how closely CO2 follows traffic at delays of up to an hour."""
    return stats.traffic_co2_lag(gold_all(spark, data_dir))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file, in its latest version: what became of every line."""
    use_utc(spark)
    latest = tables.landing_files(spark, data_dir).groupBy(F.col("path").alias("source_path")).agg(F.max_by("body", "modified_at").alias("body"))
    return quality.landing_reconciliation(latest)


def sensor_profile_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors grouped by the shape of their daily traffic and CO2 profile."""
    from roadair.operators.models import cluster_profiles
    return cluster_profiles(silver_all(spark, data_dir))


def co2_alert_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the probability that its next five-minute window raises the CO2 alert."""
    from roadair.operators.models import forecast_alerts
    return forecast_alerts(gold_all(spark, data_dir))


def sensor_co2_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 sensors that read differently from the others of their city, and how fast that grows."""
    return co2_drift(gold_hourly_rollup(spark, data_dir))
