"""Gold: per sensor and tumbling event-time window, traffic and air-quality metrics with a CO2 alert.

Windows are half-open ``[start, start + duration)``, aligned to the Unix epoch.
Readings without an event time fall out; empty windows yield no row. Means skip
NULLs and are exact: speeds are averaged as decimals, CO2 as integer sums, then
rounded half away from zero. The alert compares the *unrounded* CO2 mean with
the threshold, so a window can show 450 and still alert.

The expressions are SQL text kept in one place, so the batch DataFrame, the
streaming aggregate and the published catalog view cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadair.functions.rounding import mean_sql, ratio_round_sql

WINDOW = "5 minutes"
CO2_THRESHOLD = 450

GOLD_COLUMNS = ["sensor_id", "window_start", "window_end", "total_vehicles", "avg_speed_kmh", "avg_co2_level",
                "is_critical_co2_alert"]

CO2_SUM_SQL = "SUM(CAST(co2_level_ppm AS BIGINT))"
CO2_COUNT_SQL = "COUNT(co2_level_ppm)"


def metric_sql(threshold: float = CO2_THRESHOLD, vehicles: str = "vehicle_count", speed: str = "average_speed_kmh",
               co2: str = "co2_level_ppm") -> dict[str, str]:
    """Aggregate SQL for each gold measure, in output order, over the named silver columns.

    The alert is 1 when the unrounded CO2 mean exceeds the threshold, else 0 (also when there is no CO2 value).
    """
    total, count = f"SUM(CAST({co2} AS BIGINT))", f"COUNT({co2})"
    return {
        "total_vehicles": f"CAST(SUM({vehicles}) AS BIGINT)",
        "avg_speed_kmh": mean_sql(speed, 1),
        "avg_co2_level": ratio_round_sql(total, count, 0),
        "is_critical_co2_alert": f"CASE WHEN {count} > 0 AND {total} > {threshold} * {count} THEN 1 ELSE 0 END",
    }


def window_metrics(silver: DataFrame, duration: str = WINDOW, threshold: float = CO2_THRESHOLD,
                   with_sums: bool = False, updated_at: bool = False) -> DataFrame:
    """Gold rows from silver rows (batch or streaming).

    `with_sums` adds ``co2_sum`` and ``co2_n`` (the exact CO2 sum and count),
    which let callers re-test the alert at other thresholds.
    """
    aggs = [F.expr(sql).alias(name) for name, sql in metric_sql(threshold).items()]
    if with_sums:
        aggs += [F.expr(CO2_SUM_SQL).alias("co2_sum"), F.expr(CO2_COUNT_SQL).alias("co2_n")]
    names = [a for a in metric_sql(threshold)] + (["co2_sum", "co2_n"] if with_sums else [])
    if silver.isStreaming:
        # Streams need the window struct so a watermark can close windows.
        grouped = (silver.where(F.col("event_timestamp").isNotNull())
                   .groupBy(F.col("sensor_id"), F.window("event_timestamp", duration).alias("window"))
                   .agg(*aggs))
        out = grouped.select("sensor_id", F.col("window.start").alias("window_start"),
                             F.col("window.end").alias("window_end"), *names)
    else:
        # Batch: the window start is plain arithmetic on the event time. Rows without a time form
        # a NULL group that is dropped after aggregating, so the (costly) parsed event time is
        # computed once per reading instead of being re-derived inside a pushed-down filter.
        length = F.expr(f"INTERVAL {duration}")
        start = window_start(F.col("event_timestamp"), duration).alias("window_start")
        grouped = silver.groupBy(F.col("sensor_id"), start).agg(*aggs, F.count("event_timestamp").alias("_timed"))
        out = grouped.where(F.col("_timed") > 0).select(
            "sensor_id", "window_start", (F.col("window_start") + length).alias("window_end"), *names)
    if updated_at:
        out = out.withColumn("updated_at", F.current_timestamp())
    return out


def window_start(ts, duration: str = WINDOW):
    """Start of the tumbling window holding `ts`, aligned to the Unix epoch (as ``window()`` does)."""
    us = F.unix_micros(ts)
    step = F.lit(duration_micros(duration))
    return F.timestamp_micros(us - F.pmod(us, step))


def duration_micros(duration: str) -> int:
    """Length of a window such as '5 minutes' or '1 hour' in microseconds."""
    amount, unit = duration.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * seconds * 1_000_000


def gold_view_sql(silver_table: str, duration: str = WINDOW, threshold: float = CO2_THRESHOLD,
                  where: str = "event_timestamp IS NOT NULL", means: Iterable[str] = ()) -> str:
    """SELECT text for the gold view over a silver table; recomputed on every read.

    `where` must leave out rows without an event time. `means` names further
    silver columns, whose means become ``avg_<column>``.
    """
    wanted = metric_sql(threshold) | {f"avg_{m}": mean_sql(m, 1) for m in means}
    measures = ",\n  ".join(f"{sql} AS {name}" for name, sql in wanted.items())
    return (f"SELECT sensor_id,\n  window.start AS window_start,\n  window.end AS window_end,\n  {measures},\n"
            f"  current_timestamp() AS updated_at\n"
            f"FROM (SELECT *, window(event_timestamp, '{duration}') AS window FROM {silver_table}\n"
            f"      WHERE {where})\n"
            f"GROUP BY sensor_id, window")
