"""Silver: typed, filtered readings.

A reading survives when it has a sensor id and a vehicle count that is a whole
number from 0 to the INT maximum. Everything else about a reading is typed
leniently: text that does not parse becomes NULL, and values are not range
checked. Repeated readings are kept; ids are upper-cased but not trimmed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadair.functions.ids import silver_id
from roadair.functions.parsing import (
    INT_MAX,
    INT_TEXT,
    event_date,
    parse_count,
    parse_int,
    parse_number,
    parse_timestamp,
)

SILVER_COLUMNS = ["sensor_id", "event_timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm",
                  "event_date", "processed_at"]
SILVER_SCHEMA = ("sensor_id STRING, event_timestamp TIMESTAMP, vehicle_count INT, average_speed_kmh DOUBLE, "
                 "co2_level_ppm INT, event_date DATE, processed_at TIMESTAMP")

#: Where a silver row comes from: its landing file, and the version of that file.
LINEAGE_SCHEMA = "source_path STRING, file_version TIMESTAMP"
LINEAGE = ("source_path", "file_version")

# Raw reading fields typed by silver, with the parser each one goes through.
TYPED_FIELDS = ("timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm")


def _strictly(raw: Column, parsed: Column, field: str) -> Column:
    message = F.concat(F.lit(f"malformed {field} value: "), raw)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def silver_projection(strict: bool = False) -> list[Column]:
    """The seven silver columns computed from raw bronze text."""
    ts_raw, count_raw = F.col("timestamp"), F.col("vehicle_count")
    speed_raw, co2_raw = F.col("average_speed_kmh"), F.col("co2_level_ppm")
    ts, count, speed, co2 = parse_timestamp(ts_raw), parse_count(count_raw), parse_number(speed_raw), parse_int(co2_raw)
    if strict:
        ts = _strictly(ts_raw, ts, "timestamp")
        count = _strictly(count_raw, parse_int(count_raw), "vehicle_count")
        speed = _strictly(speed_raw, speed, "average_speed_kmh")
        co2 = _strictly(co2_raw, co2, "co2_level_ppm")
    return [
        silver_id("sensor_id").alias("sensor_id"),
        ts.alias("event_timestamp"),
        count.alias("vehicle_count"),
        speed.alias("average_speed_kmh"),
        co2.alias("co2_level_ppm"),
        event_date(ts_raw).alias("event_date"),
        F.current_timestamp().alias("processed_at"),
    ]


def silver_keep_condition() -> Column:
    """Rows silver keeps: a sensor id and a valid non-negative count (corrupt lines have no id)."""
    return F.col("sensor_id").isNotNull() & parse_count("vehicle_count").isNotNull()


def clean_readings(bronze: DataFrame, strict: bool = False, keep: Iterable[str] = ()) -> DataFrame:
    """Bronze text readings to silver rows.

    `strict=True` fails the query on the first malformed value instead of
    nulling it. `keep` passes extra bronze columns through (for reports that
    need, say, `ingested_at` beside the typed reading).
    """
    kept = bronze.where(silver_keep_condition())
    cols = silver_projection(strict)
    if strict:
        # In strict mode every count must parse, negative ones included, before the sign filter.
        kept = bronze.where(F.col("sensor_id").isNotNull())
        typed = kept.select(*cols, *keep)
        return typed.where(F.col("vehicle_count") >= 0)
    return kept.select(*cols, *keep)


def rejection_reason() -> Column:
    """Why silver drops a bronze row; NULL for rows it keeps. The first matching reason wins."""
    count_raw = F.col("vehicle_count")
    # Only rows with an invalid count reach the pattern match below.
    value = F.regexp_extract(count_raw, INT_TEXT, 1).try_cast("decimal(38,0)")
    malformed = ~count_raw.rlike(INT_TEXT) | value.isNull() | (value > INT_MAX)
    return (F.when(F.col("_corrupt_record").isNotNull(), "corrupt_line")
            .when(F.col("sensor_id").isNull(), "missing_sensor_id")
            .when(count_raw.isNull(), "missing_count")
            .when(parse_count(count_raw).isNotNull(), F.lit(None))
            .when(malformed, "malformed_count")
            .otherwise("negative_count"))


def rejected_readings(bronze: DataFrame) -> DataFrame:
    """Bronze rows silver drops, every column unchanged, with the reason first."""
    reason = rejection_reason()
    return bronze.where(reason.isNotNull()).select(reason.alias("reason"), *bronze.columns)


def silver_select_sql(view: str) -> str:
    """The silver transform as one SQL statement over a (batch or streaming) view of bronze rows."""
    from roadair.functions.parsing import count_sql, event_date_sql, int_sql, number_sql, timestamp_sql
    return (f"SELECT upper(sensor_id) AS sensor_id,\n"
            f"  {timestamp_sql('timestamp')} AS event_timestamp,\n"
            f"  {count_sql('vehicle_count')} AS vehicle_count,\n"
            f"  {number_sql('average_speed_kmh')} AS average_speed_kmh,\n"
            f"  {int_sql('co2_level_ppm')} AS co2_level_ppm,\n"
            f"  {event_date_sql('timestamp')} AS event_date,\n"
            f"  current_timestamp() AS processed_at\n"
            f"FROM {view}\n"
            f"WHERE sensor_id IS NOT NULL AND ({count_sql('vehicle_count')}) IS NOT NULL")
