"""Text parsing rules of silver, on hand-made values including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from roadair.functions import city_of, event_date, parse_count, parse_int, parse_number, parse_timestamp


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_counts(spark):
    cases = {" 7 ": 7, "+7": 7, "0": 0, "-1": None, "12.7": None, "1e2": None, "abc": None, "": None,
             "3000000000": None, "2147483647": 2147483647, "007": 7, None: None, "-0": 0}
    for text, want in cases.items():
        assert _one(spark, parse_count, text) == want, text


def test_signed_ints(spark):
    assert _one(spark, parse_int, "-12") == -12
    assert _one(spark, parse_int, "-2147483649") is None
    assert _one(spark, parse_int, "n/a") is None


def test_numbers(spark):
    cases = {"70.35": 70.35, " -5.0 ": -5.0, "1e2": 100.0, ".5": 0.5, "": None, "NaN": None,
             "Infinity": None, "abc": None, "1e400": None}
    for text, want in cases.items():
        assert _one(spark, parse_number, text) == want, text


def test_timestamps(spark):
    utc = dt.timezone.utc
    cases = {
        "2025-03-04T10:00:00.123Z": dt.datetime(2025, 3, 4, 10, 0, 0, 123000),
        "2025-03-04T10:00:00Z": dt.datetime(2025, 3, 4, 10, 0, 0),
        "2025-03-04 10:00:00.5": dt.datetime(2025, 3, 4, 10, 0, 0, 500000),
        "2025-03-04T10:00:00.000+01:00": dt.datetime(2025, 3, 4, 9, 0, 0),
        "2025-03-04T23:30:00.000-03:00": dt.datetime(2025, 3, 5, 2, 30, 0),
        "2025-02-30T10:00:00Z": None, "2025-03-04T24:00:00Z": None, "N/A": None, "": None,
        "2025-03-04": None, "2025-03-04T10:00Z": None,
    }
    for text, want in cases.items():
        got = _one(spark, parse_timestamp, text)
        if want is None:
            assert got is None, text
        else:
            assert got.replace(tzinfo=None) == want.replace(tzinfo=None), text
    assert utc


def test_event_date_is_the_written_date(spark):
    assert _one(spark, event_date, "2025-03-04T23:30:00.000-03:00") == dt.date(2025, 3, 4)
    assert _one(spark, event_date, "not a time") is None


def test_city(spark):
    cases = {"SENSOR_PORTO_02": "PORTO", "SENSOR_VILA_ÁUREA_0074": "VILA_ÁUREA", "SENSOR_PORTO_02 ": None,
             "SENSOR__01": None, "": None, "sensor_porto_02": None, "SENSOR_PORTO": None}
    for text, want in cases.items():
        assert _one(spark, city_of, text) == want, text
