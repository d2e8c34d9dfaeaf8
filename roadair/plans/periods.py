"""Gold for any time range, as a SQL table function, and the comparison of a range with the one before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.functions.ids import city_of
from roadair.operators.gold import CO2_THRESHOLD, WINDOW, duration_micros, gold_view_sql
from roadair.sources.layout import Layout, ensure_layers


def gold_function(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_between"


def publish_gold_between(spark: SparkSession, layout: Layout, duration: str = WINDOW, threshold: float = CO2_THRESHOLD) -> str:
    """Create the table function ``traffic_between(range_start, range_end)`` in the gold namespace; returns its full name.

    Spark calls table functions by their bare name, so SQL users choose the
    namespace first (``USE gold``). The function gives the rows of the gold view with ``range_start <= window_start <
    range_end``. As both lie on window boundaries, the range is a filter on the
    event time, so that only the files of that time are read. Other bounds are
    refused.
    """
    ensure_layers(spark, layout, ("gold",))
    step = duration_micros(duration)
    aligned = {b: f"IF(pmod(unix_micros({b}), {step}) = 0, {b}, CAST(raise_error('{b} is not on a window boundary') AS TIMESTAMP))"
               for b in ("range_start", "range_end")}
    inside = f"event_timestamp >= {aligned['range_start']} AND event_timestamp < {aligned['range_end']}"
    spark.sql(f"CREATE OR REPLACE FUNCTION {gold_function(layout)}(range_start TIMESTAMP, range_end TIMESTAMP)\n"
              "RETURNS TABLE (sensor_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, total_vehicles BIGINT, avg_speed_kmh DOUBLE,\n"
              "  avg_co2_level DOUBLE, is_critical_co2_alert INT, updated_at TIMESTAMP)\n"
              f"RETURN {gold_view_sql(layout.silver_table, duration, threshold, inside)}")
    return gold_function(layout)


def gold_between(spark: SparkSession, layout: Layout, range_start: dt.datetime, range_end: dt.datetime) -> DataFrame:
    """The rows that the published table function gives for a range in UTC."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(layout.namespace("gold"))
    try:
        return spark.sql(f"SELECT * FROM {gold_function(layout).split('.')[1]}({_literal(range_start)}, {_literal(range_end)})")
    finally:
        spark.catalog.setCurrentDatabase(before)


def _literal(at: dt.datetime) -> str:
    return f"TIMESTAMP '{at:%Y-%m-%d %H:%M:%S.%f}+00:00'"


def compare_periods(spark: SparkSession, layout: Layout, range_start: dt.datetime, range_end: dt.datetime, duration: str = WINDOW) -> DataFrame:
    """Windows, vehicles and alerts of each city in a range (UTC), beside those of the equally long range before it.

    Ids that name no city form a group of their own. Bounds must lie on window boundaries.
    """
    step = dt.timedelta(microseconds=duration_micros(duration))
    if any((at - dt.datetime(1970, 1, 1)) % step for at in (range_start, range_end)):
        raise ValueError(f"{range_start} to {range_end} does not lie on boundaries of {duration}")
    publish_gold_between(spark, layout, duration)
    now = gold_between(spark, layout, range_start, range_end)
    before = gold_between(spark, layout, range_start - (range_end - range_start), range_start)
    both = now.selectExpr("*", "true AS now").union(before.selectExpr("*", "false AS now"))
    return both.groupBy(city_of("sensor_id").alias("city")).agg(*[F.expr(e) for e in (
        "count_if(now) AS windows", "count_if(NOT now) AS previous_windows",
        "coalesce(sum(total_vehicles) FILTER (WHERE now), 0) AS total_vehicles",
        "coalesce(sum(total_vehicles) FILTER (WHERE NOT now), 0) AS previous_vehicles",
        "sum(total_vehicles) FILTER (WHERE now) / nullif(sum(total_vehicles) FILTER (WHERE NOT now), 0) AS ratio",
        "avg(is_critical_co2_alert) FILTER (WHERE now) AS alert_share",
        "avg(is_critical_co2_alert) FILTER (WHERE NOT now) AS previous_alert_share")]).selectExpr(
            "city", "windows", "previous_windows", "total_vehicles", "previous_vehicles",
            "CASE WHEN previous_vehicles > 0 THEN coalesce(ratio, 0D) END AS vehicles_ratio", "alert_share", "previous_alert_share")

