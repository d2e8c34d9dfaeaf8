"""Profile clustering on made-up sensors with two clear daily shapes, and the forecast's hold-out quality."""

import datetime as dt

from roadair.operators.models import cluster_profiles, forecast_alerts
from roadair.plans import jobs


def test_clusters_separate_daily_shapes(spark):
    rows = []
    base = dt.datetime(2025, 3, 3)
    # Made-up sensors: four busy in the morning, four busy in the evening.
    for i in range(8):
        peak = 8 if i < 4 else 18
        for day in range(3):
            for hour in range(24):
                busy = 40 if abs(hour - peak) <= 1 else 5 + (i % 3)
                ts = base + dt.timedelta(days=day, hours=hour, minutes=i)
                rows.append((f"SENSOR_TEST_{i:02d}", ts, busy, 50.0, 300 + 4 * busy))
    silver = spark.createDataFrame(rows, "sensor_id string, event_timestamp timestamp, vehicle_count int, "
                                         "average_speed_kmh double, co2_level_ppm int")
    got = {r.sensor_id: r for r in cluster_profiles(silver).collect()}
    morning = {got[f"SENSOR_TEST_{i:02d}"].cluster for i in range(4)}
    evening = {got[f"SENSOR_TEST_{i:02d}"].cluster for i in range(4, 8)}
    assert len(morning) == 1 and len(evening) == 1 and morning != evening
    assert {got[f"SENSOR_TEST_{i:02d}"].peak_traffic_hour for i in range(4)} <= {7, 8, 9}


def test_forecast_beats_chance_on_held_out_windows(spark, sf001):
    rows = jobs.co2_alert_forecast(spark, sf001).collect()
    sensors = jobs.gold_all(spark, sf001).select("sensor_id").distinct().count()
    assert len(rows) == sensors
    assert rows[0].holdout_auc > 0.6
    assert all(0.0 <= r.alert_probability <= 1.0 for r in rows)


def test_forecast_with_nothing_to_learn_from(spark):
    window = spark.sql("SELECT 'S' sensor_id, TIMESTAMP '2025-03-10 10:00:00Z' window_start, TIMESTAMP '2025-03-10 10:05:00Z' window_end, "
                       "5L total_vehicles, 1D avg_speed_kmh, 500D avg_co2_level, 1 is_critical_co2_alert")
    (row,) = forecast_alerts(window).collect()
    assert row.sensor_id == "S" and row.next_window_start.minute == 5 and row.alert_probability is None and row.holdout_auc is None
