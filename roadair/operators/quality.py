"""Data-quality reports over raw and typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadair.functions.ids import silver_id
from roadair.functions.parsing import is_blank, parse_count, parse_int, parse_number, parse_timestamp
from roadair.operators.silver import silver_keep_condition
from roadair.sources.landing import CORRUPT, parse_lines

# Raw fields profiled, with the rule silver applies to read each (None: any text is accepted).
PROFILED_FIELDS = ("sensor_id", "timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm", "humidity_pct")
READING_FIELDS = ("sensor_id", "timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm")


def _parses(field: str) -> Column | None:
    raw = F.col(field)
    if field == "timestamp":
        return parse_timestamp(raw).isNotNull()
    if field in ("vehicle_count", "co2_level_ppm"):
        return parse_int(raw).isNotNull()
    if field in ("average_speed_kmh", "humidity_pct"):
        return parse_number(raw).isNotNull()
    return None


def _unparseable(field: str) -> Column:
    parses = _parses(field)
    if parses is None:
        return F.lit(False)
    raw = F.col(field)
    return raw.isNotNull() & ~is_blank(raw) & ~parses


def field_profile(readings: DataFrame, fields=PROFILED_FIELDS) -> DataFrame:
    """Per raw field: rows, nulls, blanks, values silver cannot parse, distinct values and longest value."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"),
                                         _unparseable(f).alias("bad")) for f in fields])).alias("cell")
    names = readings.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    found = (readings.select(cells).select("cell.*")
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count_if(F.col("value").isNotNull() & is_blank("value")).alias("blanks"),
                 F.count_if("bad").alias("unparseable"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.max(F.length("value")).alias("max_chars")))
    counts = ("rows", "nulls", "blanks", "unparseable", "distinct_values")
    return names.join(found, "field", "left").select(
        "field", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "max_chars")


def value_validation(readings: DataFrame) -> DataFrame:
    """Every raw value silver cannot read as its type, per field, with rows, files and first landing time.

    Negative counts are valid integers (silver drops them for their sign), so they are not listed.
    """
    fields = ("timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm")
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"),
                                         (F.col(f).isNotNull() & ~_parses(f)).alias("bad")) for f in fields]))
    return (readings.where(F.col("_corrupt_record").isNull())
            .select("source_file", "ingested_at", cells.alias("cell"))
            .where(F.col("cell.bad"))
            .groupBy(F.col("cell.field").alias("field"), F.col("cell.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"),
                 F.min("ingested_at").alias("first_ingested_at")))


def id_spellings(readings: DataFrame) -> DataFrame:
    """Raw id spellings that silver merges under one upper-cased id (ids with two or more spellings)."""
    spellings = (readings.where(F.col("sensor_id").isNotNull())
                 .groupBy(silver_id("sensor_id").alias("silver_id"), F.col("sensor_id").alias("raw_id"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    # One row per distinct spelling: small, and bounded by how many spellings an id has.
    per_id = Window.partitionBy("silver_id")
    return (spellings.withColumn("spellings", F.count(F.lit(1)).over(per_id))
            .where(F.col("spellings") >= 2).drop("spellings"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Per sensor: repeated readings, same-file repeats, re-sends to later files and extra rows."""
    reading = list(READING_FIELDS)
    per_file = (readings.where(F.col("_corrupt_record").isNull())
                .groupBy(*reading, "source_file").agg(F.count(F.lit(1)).alias("n")))
    per_reading = (per_file.groupBy(*reading)
                   .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"),
                        F.sum(F.col("n") - 1).alias("same_file")))
    return (per_reading.groupBy("sensor_id")
            .agg(F.count_if(F.col("rows") > 1).alias("repeated_readings"),
                 F.sum("same_file").cast("bigint").alias("same_file_repeats"),
                 F.sum(F.col("files") - 1).cast("bigint").alias("resends"),
                 F.sum(F.col("rows") - 1).cast("bigint").alias("extra_rows"))
            .where(F.col("repeated_readings") > 0))


def range_outliers(silver: DataFrame) -> DataFrame:
    """Silver readings with implausible values, per sensor and rule, with the worst offending value."""
    v, s, c = F.col("vehicle_count"), F.col("average_speed_kmh"), F.col("co2_level_ppm").cast("double")

    def hit(rule: str, broken: Column, value: Column, distance: Column) -> Column:
        return F.when(broken, F.struct(F.lit(rule).alias("rule"), value.cast("double").alias("value"),
                                       F.round(distance.cast("double"), 6).alias("distance")))  # 205.1 lies as far out as -5.1

    hits = F.array(
        hit("vehicles_over_500", v > 500, v, v - 500),
        hit("speed_out_of_range", (s < 0) | (s > 200), s, F.when(s < 0, -s).otherwise(s - 200)),
        hit("co2_out_of_range", (c < 250) | (c > 5000), c, F.when(c < 250, F.lit(250) - c).otherwise(c - 5000)),
    )
    return (silver.select("sensor_id", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("hit"))
            .groupBy("sensor_id", F.col("hit.rule").alias("rule"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(F.struct(F.col("hit.distance"), F.col("hit.value"))).alias("worst"))
            .select("sensor_id", "rule", "rows", F.col("worst.value").alias("worst")))


def window_coverage(gold: DataFrame, windows_per_day: int = 288) -> DataFrame:
    """Per sensor and UTC day: windows holding data, their share of the day, and vehicles."""
    from roadair.functions.timefmt import utc_day
    return (gold.groupBy("sensor_id", utc_day("window_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"), F.sum("total_vehicles").cast("bigint").alias("vehicles"))
            .select("sensor_id", "day", "windows", (F.col("windows") / F.lit(float(windows_per_day))).alias("coverage"),
                    "vehicles"))


def silence_gaps(silver: DataFrame, minutes: int = 30) -> DataFrame:
    """Every silence longer than `minutes` between consecutive readings of a sensor.

    Time is cut into buckets of exactly `minutes`. Two readings in one bucket
    are less than `minutes` apart, so every reportable gap runs from the last
    reading of a non-empty bucket to the first reading of the sensor's next
    non-empty bucket. That needs only the first and last time per (sensor,
    bucket), an aggregate combined map-side, however many readings a busy
    sensor sends, and then a scan over those per-bucket edges, which grow with
    the time span, not with the data.
    """
    bucket_us = minutes * 60_000_000
    edges = (silver.where(F.col("event_timestamp").isNotNull())
             .groupBy("sensor_id", F.floor(F.unix_micros("event_timestamp") / F.lit(bucket_us)).alias("bucket"))
             .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")))
    by_bucket = Window.partitionBy("sensor_id").orderBy("bucket")
    pairs = edges.select("sensor_id", F.lag("last").over(by_bucket).alias("gap_start"), F.col("first").alias("gap_end"))
    span = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (pairs.where(F.col("gap_start").isNotNull() & (span > bucket_us))
            .select("sensor_id", "gap_start", "gap_end", (span / F.lit(60_000_000.0)).alias("gap_minutes")))


def arrival_delays(silver_timed: DataFrame) -> DataFrame:
    """Adds ``delay_us``: landing time minus event time, in microseconds (needs ``ingested_at``)."""
    return silver_timed.withColumn("delay_us", F.unix_micros("ingested_at") - F.unix_micros("event_timestamp"))


def arrival_delay_report(delays: DataFrame) -> DataFrame:
    """Per sensor: readings, late by over 5 minutes and over 1 hour, early, and the largest delay in seconds."""
    d = F.col("delay_us")
    return (delays.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(d > 300_000_000).alias("late_5m"),
                 F.count_if(d > 3_600_000_000).alias("late_1h"),
                 F.count_if(d < 0).alias("early"),
                 F.max(d).alias("max_us"))
            .select("sensor_id", "readings", "late_5m", "late_1h", "early",
                    F.expr("max_us div 1000000").cast("bigint").alias("max_delay_s")))


def landing_reconciliation(files: DataFrame) -> DataFrame:
    """Per landing file, where its lines ended up: corrupt, rejected by silver, in silver, or in silver without a time.

    `files`: ``source_path`` and ``body``. A file without lines has a row of
    zeros. ``vehicles`` counts what the file adds to gold.
    """
    lines = files.select("source_path", F.explode(F.split("body", "\n", -1)).alias("line"))
    parsed = parse_lines(lines.withColumn("filled", ~is_blank("line")))
    count, timed = parse_count("vehicle_count"), parse_timestamp(F.col("timestamp")).isNotNull()
    corrupt, kept = F.col(CORRUPT).isNotNull(), silver_keep_condition()
    rows = parsed.select("source_path", "filled", (F.col("filled") & corrupt).alias("corrupt"), (F.col("filled") & kept).alias("kept"),
                         timed.alias("timed"), count.alias("vehicles"))
    return (rows.groupBy(F.col("source_path").alias("path"))
            .agg(F.count_if("filled").alias("lines"), F.count_if("corrupt").alias("corrupt"),
                 F.count_if(F.col("filled") & ~F.col("corrupt") & ~F.col("kept")).alias("rejected"),
                 F.count_if("kept").alias("silver"), F.count_if(F.col("kept") & ~F.col("timed")).alias("untimed"),
                 F.coalesce(F.sum(F.when(F.col("kept") & F.col("timed"), F.col("vehicles"))), F.lit(0)).cast("bigint").alias("vehicles")))
