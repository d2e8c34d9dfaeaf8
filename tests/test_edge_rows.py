"""Silver and gold on thirteen hand-made readings that pin the rules at their edges."""

import datetime as dt

from roadair.operators.gold import GOLD_COLUMNS, window_metrics
from roadair.operators.silver import clean_readings

# Made-up readings: (sensor_id, timestamp, vehicle_count, average_speed_kmh, co2_level_ppm)
EDGE = [
    ("sensor_porto_02", "2024-07-01T10:00:00.000Z", "10", "20.2", "450"),
    ("SENSOR_PORTO_02", "2024-07-01T10:04:59.999Z", "0", "20.3", "451"),
    ("SENSOR_PORTO_02", "2024-07-01T10:05:00.000Z", "7", "50.0", "450"),
    ("SENSOR_LISBOA_03", "2024-07-01T10:01:00.000Z", "5", "30.0", "450"),
    ("SENSOR_LISBOA_03", "2024-07-01T10:01:00.000Z", "5", "30.0", "450"),
    ("SENSOR_LISBOA_03", "2024-07-01T10:02:00.000Z", "6", None, "451"),
    ("SENSOR_AVEIRO_01", "2024-07-01T10:01:00.000Z", "9", None, None),
    (None, "2024-07-01T10:01:00.000Z", "9", "40.0", "580"),
    ("SENSOR_AVEIRO_01", "2024-07-01T10:02:00.000Z", "-1", "40.0", "580"),
    ("SENSOR_AVEIRO_01", "2024-07-01T10:03:00.000Z", None, "40.0", "580"),
    ("SENSOR_AVEIRO_01", None, "8", "40.0", "580"),
    ("SENSOR_COIMBRA_04", "2024-07-01T23:30:00.000-03:00", "12", "60.0", "400"),
    ("", "2024-07-01T10:01:00.000Z", "1", "-5.0", "-1"),
]

EXPECTED_GOLD = {
    ("", dt.datetime(2024, 7, 1, 10, 0)): (1, -5.0, -1.0, 0),
    ("SENSOR_AVEIRO_01", dt.datetime(2024, 7, 1, 10, 0)): (9, None, None, 0),
    ("SENSOR_COIMBRA_04", dt.datetime(2024, 7, 2, 2, 30)): (12, 60.0, 400.0, 0),
    ("SENSOR_LISBOA_03", dt.datetime(2024, 7, 1, 10, 0)): (16, 30.0, 450.0, 1),
    ("SENSOR_PORTO_02", dt.datetime(2024, 7, 1, 10, 0)): (10, 20.3, 451.0, 1),
    ("SENSOR_PORTO_02", dt.datetime(2024, 7, 1, 10, 5)): (7, 50.0, 450.0, 0),
}


def _bronze(spark):
    schema = ("sensor_id string, timestamp string, vehicle_count string, average_speed_kmh string, "
              "co2_level_ppm string")
    return spark.createDataFrame(EDGE, schema).selectExpr("*", "CAST(NULL AS STRING) AS _corrupt_record")


def test_silver_keeps_ten(spark):
    silver = clean_readings(_bronze(spark)).collect()
    assert len(silver) == 10
    coimbra = [r for r in silver if r.sensor_id == "SENSOR_COIMBRA_04"][0]
    assert coimbra.event_date == dt.date(2024, 7, 1)
    assert {r.sensor_id for r in silver} >= {"SENSOR_PORTO_02", ""}


def test_gold_windows(spark):
    gold = window_metrics(clean_readings(_bronze(spark))).select(*GOLD_COLUMNS).collect()
    got = {(r.sensor_id, r.window_start.replace(tzinfo=None)):
           (r.total_vehicles, r.avg_speed_kmh, r.avg_co2_level, r.is_critical_co2_alert) for r in gold}
    assert got == EXPECTED_GOLD
    for r in gold:
        assert (r.window_end - r.window_start) == dt.timedelta(minutes=5)


def test_gold_independent_of_partitioning(spark):
    bronze = _bronze(spark)
    one = sorted(window_metrics(clean_readings(bronze.coalesce(1))).select(*GOLD_COLUMNS).collect())
    many = sorted(window_metrics(clean_readings(bronze.repartition(7))).select(*GOLD_COLUMNS).collect())
    assert one == many
