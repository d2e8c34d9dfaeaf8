"""Every batch report against its DuckDB reference SQL, row for row, on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from roadair.operators import quality
from roadair.plans import jobs, pipeline_jobs
from roadair.plans import reference_sql as R
from roadair.streaming.silver import once_table, run_silver_once
from tests import compare

CASES = {
    "gold_from_readings": R.GOLD_WINDOWS_FROM_READINGS_SQL,
    "silver_from_readings": R.SILVER_TRANSFORM_SQL,
    "gold_all": R.GOLD_WINDOWS_SQL,
    "dashboard_alert_kpis": R.ALERT_KPIS_SQL,
    "dashboard_trend": R.HOURLY_TREND_SQL,
    "dashboard_city_health": R.CITY_HEALTH_SQL,
    "dashboard_top_alert_sensors": R.TOP_ALERT_SENSORS_SQL,
    "dashboard_latest_status": R.LATEST_STATUS_SQL,
    "dashboard_hour_of_day_profile": R.HOUR_OF_DAY_PROFILE_SQL,
    "gold_hourly_rollup": R.HOURLY_ROLLUP_SQL,
    "gold_daily_city_rollup": R.DAILY_CITY_ROLLUP_SQL,
    "co2_threshold_sensitivity": R.THRESHOLD_SENSITIVITY_SQL,
    "co2_alert_episodes": R.ALERT_EPISODES_SQL,
    "city_alert_windows": R.CITY_ALERT_WINDOWS_SQL,
    "sensor_directory": R.SENSOR_DIRECTORY_SQL,
    "sensor_speed_congestion": R.SPEED_CONGESTION_SQL,
    "arrival_delay_report": R.ARRIVAL_DELAY_REPORT_SQL,
    "sensor_window_coverage": R.WINDOW_COVERAGE_SQL,
    "sensor_silence_gaps": R.SILENCE_GAPS_SQL,
    "co2_anomaly_readings": R.CO2_ANOMALIES_SQL,
    "range_check_outliers": R.RANGE_OUTLIERS_SQL,
    "rejected": R.SILVER_REJECTS_SQL,
    "silver_value_validation": R.VALUE_VALIDATION_SQL,
    "bronze_field_profile": R.FIELD_PROFILE_SQL,
    "sensor_id_spellings": R.ID_SPELLINGS_SQL,
    "late_reading_impact": R.LATE_IMPACT_SQL,
    "traffic_co2_lag": R.TRAFFIC_CO2_LAG_SQL,
    "duplicate_readings_report": R.DUPLICATE_READINGS_SQL,
}


@pytest.fixture(scope="module")
def duck(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    cols = [c for c in df.columns if c not in ("processed_at", "updated_at")]
    got = df.select(*cols).toPandas()
    want = duck.execute(CASES[name]).df()
    assert compare.diff(got, want, cols) is None, compare.diff(got, want, cols)


def test_city_health_filter(spark, sf001):
    every = {r.city: r for r in jobs.dashboard_city_health(spark, sf001).collect()}
    chosen = sorted(every)[:2]
    some = {r.city: r for r in jobs.dashboard_city_health(spark, sf001, chosen).collect()}
    assert some == {c: every[c] for c in chosen}


def test_threshold_law(spark, sf001):
    rows = sorted(jobs.co2_threshold_sensitivity(spark, sf001).collect())
    assert [r.threshold for r in rows] == list(range(400, 501, 10))
    alerts = [r.alert_windows for r in rows]
    assert alerts == sorted(alerts, reverse=True)
    gold_alerts = jobs.gold_all(spark, sf001).where("is_critical_co2_alert = 1").count()
    assert [r for r in rows if r.threshold == 450][0].alert_windows == gold_alerts


def test_reconciliation_accounts_for_every_line(spark, sf001):
    total = jobs.landing_reconciliation(spark, sf001).groupBy().sum().first()
    lines, corrupt, rejected, silver, untimed, vehicles = total
    assert lines == corrupt + rejected + silver and min(corrupt, rejected, untimed, vehicles) > 0


def test_reconciliation_of_single_lines(spark):
    good = '{"sensor_id": "a", "timestamp": "2025-03-10T10:00:00Z", "vehicle_count": 4}'
    bodies = {"empty": "", "blank": "\n \n", "good": f"{good}\n{good}\n", "corrupt": f"{good[:20]}\n{good}",
              "rejected": good.replace("4}", "-1}"), "untimed": good.replace("2025", "x")}  # made up for the test
    found = quality.landing_reconciliation(spark.createDataFrame(list(bodies.items()), "source_path string, body string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        "empty": (0, 0, 0, 0, 0, 0), "blank": (0, 0, 0, 0, 0, 0), "good": (2, 0, 0, 2, 0, 8), "corrupt": (2, 1, 0, 1, 0, 4),
        "rejected": (1, 0, 1, 0, 0, 0), "untimed": (1, 0, 0, 1, 1, 0)}


def test_each_reading_is_kept_once(spark, sf001, duck):
    got = pipeline_jobs.silver_stream_dedup(spark, sf001).toPandas()
    assert compare.diff(got, duck.execute(R.READINGS_ONCE_SQL).df()) is None


def test_copies_are_recognised_in_later_runs(spark, sf0001):
    readings = pipeline_jobs.readings_as_bronze(spark, sf0001)
    layout = pipeline_jobs.fresh_layout(spark, "once")
    run_silver_once(spark, layout, readings)
    first = spark.table(once_table(layout)).count()
    again = readings.withColumn("sensor_id", F.lower("sensor_id"))
    run_silver_once(spark, layout, again, tag_prefix="again", checkpoint="second")
    assert spark.table(once_table(layout)).count() == first > 0
