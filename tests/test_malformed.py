"""Malformed raw values in strict and lenient silver (values made up for the test)."""

import pytest

from roadair.operators.gold import window_metrics
from roadair.operators.silver import clean_readings

SCHEMA = ("sensor_id string, timestamp string, vehicle_count string, average_speed_kmh string, "
          "co2_level_ppm string, _corrupt_record string")
GOOD_TS = "2025-03-10T10:00:00.000Z"


def _silver(spark, row, strict):
    return clean_readings(spark.createDataFrame([row], SCHEMA), strict=strict).collect()


def test_padded_count_reads_in_both_modes(spark):
    for strict in (True, False):
        rows = _silver(spark, ("S", GOOD_TS, " 7 ", "50.0", "400", None), strict)
        assert [r.vehicle_count for r in rows] == [7]


@pytest.mark.parametrize("count", ["abc", "12.7", "-0.5", "1e2", "3000000000"])
def test_malformed_count(spark, count):
    row = ("S", GOOD_TS, count, "50.0", "400", None)
    assert _silver(spark, row, strict=False) == []
    with pytest.raises(Exception):
        _silver(spark, row, strict=True)


def test_malformed_co2(spark):
    row = ("S", GOOD_TS, "3", "50.0", "abc", None)
    kept = _silver(spark, row, strict=False)
    assert len(kept) == 1 and kept[0].co2_level_ppm is None
    with pytest.raises(Exception):
        _silver(spark, row, strict=True)


def test_malformed_timestamp(spark):
    row = ("S", "not a time", "3", "50.0", "400", None)
    kept = _silver(spark, row, strict=False)
    assert len(kept) == 1 and kept[0].event_timestamp is None and kept[0].event_date is None
    bronze = spark.createDataFrame([row], SCHEMA)
    assert window_metrics(clean_readings(bronze)).count() == 0
    with pytest.raises(Exception):
        _silver(spark, row, strict=True)


def test_corrupt_line_never_reaches_silver(spark):
    row = (None, None, None, None, None, '{"sensor_id":')
    for strict in (True, False):
        assert _silver(spark, row, strict) == []
