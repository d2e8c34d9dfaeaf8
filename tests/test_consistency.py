"""What runs leave behind: stops, replays, resets, new fields and values at the edge of their types.

Landing lines and readings are made up for the tests.
"""

import json
import os

import pytest

from roadair.functions.ids import city_of
from roadair.functions.parsing import parse_count
from roadair.operators import dashboard, models, quality, stats
from roadair.operators.gold import window_metrics
from roadair.operators.silver import SILVER_SCHEMA
from roadair.plans.pipeline_jobs import fresh_layout
from roadair.streaming.bronze import run_bronze
from roadair.streaming.silver import run_silver
from roadair.streaming.watermark import WatermarkedGold


def reading(sensor="SENSOR_LYON_1", time="2025-03-10T10:00:00.000Z", **more):
    return json.dumps({"sensor_id": sensor, "timestamp": time, "vehicle_count": 3, "average_speed_kmh": 40.5, "co2_level_ppm": 460, **more})


def land(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.json", "w") as f:
        f.write("\n".join(lines))


def windows(df):
    return sorted((r.sensor_id, str(r.window_start), r.total_vehicles) for r in df.collect())


def test_a_replayed_batch_reaches_silver_once(spark, scratch):
    layout, landing = fresh_layout(spark, "replay"), f"{scratch}/landing"
    land(landing, "a", reading())
    run_bronze(spark, layout, landing)
    run_silver(spark, layout)
    for name in ("0", ".0.crc"):  # as if stopped before the commit
        os.remove(layout.checkpoint("bronze_traffic").removeprefix("file:") + f"/commits/{name}")
    run_bronze(spark, layout, landing)
    run_silver(spark, layout)
    assert spark.table(layout.bronze_table).count() == spark.table(layout.silver_table).count() == 1


def test_means_leave_no_speed_out(spark):
    silver = spark.sql("""SELECT 'A' sensor_id, timestamp'2025-03-10 10:00:00' event_timestamp, 1 vehicle_count,
                          explode(array(1e30D, 10D)) average_speed_kmh, 400 co2_level_ppm""")
    assert window_metrics(silver).first().avg_speed_kmh == pytest.approx(5e29)
    fit = stats.co2_traffic_regression(silver).collect()
    assert {r.rows for r in fit} == {2}


def test_text_at_the_edge_of_its_type(spark):
    counts = spark.createDataFrame([(" 7 ",), ("\x017",), ("7\x00",), ("7\t",)], "v string").select(parse_count("v")).collect()
    assert [r[0] for r in counts] == [7, None, None, 7]
    ids = spark.createDataFrame([("SENSOR_A_B_1",), ("SENSOR_LYON_1\n",), ("SENSOR_A B_1",)], "v string").select(city_of("v")).collect()
    assert [r[0] for r in ids] == ["A_B", None, None]


def test_reports_without_values(spark):
    silver = spark.sql("""SELECT 'SENSOR_A_1' sensor_id, timestamp'2025-03-10 10:00:00' event_timestamp, 1 vehicle_count,
                          explode(array(-5.1D, 205.1D)) average_speed_kmh, CAST(NULL AS INT) co2_level_ppm""")
    assert dashboard.hour_of_day_profile(silver).first().share_above_450 is None
    assert quality.range_outliers(silver).first().worst == 205.1
    empty = spark.createDataFrame([], ", ".join(f"{f} string" for f in quality.PROFILED_FIELDS))
    assert {(r.field, r.rows) for r in quality.field_profile(empty).collect()} == {(f, 0) for f in quality.PROFILED_FIELDS}
    assert models.forecast_alerts(window_metrics(spark.createDataFrame([], SILVER_SCHEMA))).count() == 0


def test_missing_window_state_is_an_error(spark):
    operator = WatermarkedGold(fresh_layout(spark, "state"))
    with pytest.raises(RuntimeError, match="missing"):
        operator._state(spark, 5)
