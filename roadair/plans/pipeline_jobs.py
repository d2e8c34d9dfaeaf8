"""Jobs that run the layered pipeline over the tables of a data folder.

Each job works in a fresh folder under the shared work root (``spark.checkpoint.dir``)
with its own namespaces, so runs never collide; tables, checkpoints and the
saved schema all live there.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.operators.gold import GOLD_COLUMNS
from roadair.operators.silver import SILVER_COLUMNS
from roadair.plans.medallion import publish_gold, read_gold
from roadair.session import new_run_dir, use_utc
from roadair.sources import tables
from roadair.sources.layout import BATCH_COLUMN, Layout
from roadair.streaming.silver import run_silver, seed_silver


def fresh_layout(spark: SparkSession, name: str) -> Layout:
    """A new, empty deployment under the work root."""
    use_utc(spark)
    tag = uuid.uuid4().hex[:8]
    return Layout(root=new_run_dir(spark, name), prefix=f"{name}_{tag}_")


def readings_as_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze readings table as a stream of bronze-shaped rows."""
    stream = tables.stream_table(spark, data_dir, tables.READINGS)
    return stream.withColumnRenamed("source_file", "source_path").withColumn("line_no", F.lit(None).cast("int"))


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze readings into a new silver table (drain and stop), then read the table."""
    layout = fresh_layout(spark, "silver_transform")
    run_silver(spark, layout, bronze=readings_as_bronze(spark, data_dir))
    return spark.table(layout.silver_table).select(*SILVER_COLUMNS)


def silver_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into silver, keeping every dropped row in a quarantine table with its reason."""
    layout = fresh_layout(spark, "silver_rejects")
    run_silver(spark, layout, quarantine=True, bronze=readings_as_bronze(spark, data_dir))
    readings_cols = tables.readings(spark, data_dir).columns
    q = spark.table(layout.quarantine_table).withColumnRenamed("source_path", "source_file")
    return q.select("reason", *readings_cols)


def gold_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold view over a silver table holding the silver history plus the streamed readings."""
    layout = fresh_layout(spark, "gold_view")
    seed_silver(spark, layout, tables.silver_history(spark, data_dir))
    run_silver(spark, layout, bronze=readings_as_bronze(spark, data_dir))
    publish_gold(spark, layout)
    return read_gold(spark, layout)


def write_silver_by_date(spark: SparkSession, silver: DataFrame, layout: Layout) -> str:
    """Write silver as a table partitioned by event date (one folder per date, NULL dates in their own);
    a date-range read then scans only its folders. Returns the table name."""
    from roadair.sources.layout import ensure_layers
    ensure_layers(spark, layout, ("silver",))
    name = f"{layout.namespace('silver')}.traffic_by_date"
    (silver.hint("rebalance", "event_date").write.partitionBy("event_date").mode("overwrite")
     .option("path", layout.data_path("silver", "traffic_by_date")).saveAsTable(name))
    return name


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows written partitioned by event date (NULL dates in their own partition), read back per partition."""
    from roadair.plans.jobs import silver_from_readings
    layout = fresh_layout(spark, "silver_by_date")
    back = spark.table(write_silver_by_date(spark, silver_from_readings(spark, data_dir), layout))
    return (back.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("vehicle_count").cast("bigint").alias("vehicles"),
                 F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event")))


__all__ = ["silver_transform", "silver_rejects_quarantine", "gold_window_metrics", "silver_partitioned_write",
           "GOLD_COLUMNS"]


def audit_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that silver ``processed_at`` and gold ``updated_at`` stamps fall inside the run that made them."""
    layout = fresh_layout(spark, "audit")
    seed_silver(spark, layout, tables.silver_history(spark, data_dir))
    start = dt.datetime.now(dt.timezone.utc)
    run_silver(spark, layout, bronze=readings_as_bronze(spark, data_dir))
    publish_gold(spark, layout)
    gold = read_gold(spark, layout).select("updated_at").persist()
    gold.count()
    end = dt.datetime.now(dt.timezone.utc)
    written = spark.table(layout.silver_table).where(F.col(BATCH_COLUMN) != "history")

    def layer(name: str, df: DataFrame, stamp: str) -> DataFrame:
        inside = F.col(stamp).isNotNull() & F.col(stamp).between(F.lit(start), F.lit(end))
        return df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(inside).alias("stamped"), F.count_distinct(stamp).alias("distinct_stamps"))

    return layer("silver", written, "processed_at").unionByName(layer("gold", gold, "updated_at"))


def landing_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver history as JSON Lines landing files, ingest them back through bronze, and type them."""
    from roadair.functions.parsing import parse_int, parse_number
    from roadair.functions.timefmt import iso_millis
    from roadair.plans.medallion import export_json_lines
    from roadair.streaming.bronze import run_bronze
    layout = fresh_layout(spark, "export")
    out = f"{layout.root}/landing"
    silver = tables.silver_history(spark, data_dir)
    export_json_lines(silver.select("sensor_id", iso_millis("event_timestamp").alias("timestamp"), "vehicle_count",
                                    "average_speed_kmh", "co2_level_ppm"), out)
    run_bronze(spark, layout, out)
    back = spark.table(layout.bronze_table)
    return back.select("sensor_id", "timestamp", parse_int("vehicle_count").alias("vehicle_count"),
                       parse_number("average_speed_kmh").alias("average_speed_kmh"),
                       parse_int("co2_level_ppm").alias("co2_level_ppm"))


def silver_strict_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver over the readings with strict casts and report whether (and why) the batch failed.

    One row per mode: the strict run, which should stop at the first malformed
    value, and the lenient run for comparison, with the silver rows each left.
    """
    rows = []
    for mode, strict in (("strict", True), ("lenient", False)):
        layout = fresh_layout(spark, f"silver_{mode}")
        error = None
        try:
            run_silver(spark, layout, strict=strict, bronze=readings_as_bronze(spark, data_dir))
        except Exception as exc:
            text = str(exc)
            cause = re.search(r"malformed \w+ value: [^\n]*", text)
            error = (cause.group(0) if cause else (text.strip().splitlines() or [type(exc).__name__])[0])[:500]
        written = spark.table(layout.silver_table).count()
        rows.append((mode, error is not None, error, written))
    return spark.createDataFrame(rows, "mode string, failed boolean, error string, silver_rows bigint")


def _watermarked(spark: SparkSession, data_dir: str, name: str) -> Layout:
    from roadair.streaming.watermark import run_watermarked_gold
    layout = fresh_layout(spark, name)
    run_watermarked_gold(spark, layout, readings_as_bronze(spark, data_dir), lateness_minutes=10)
    return layout


def gold_streaming_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming gold over the readings, file by file, with ten minutes of allowed lateness."""
    from roadair.streaming.watermark import gold_stream_table
    layout = _watermarked(spark, data_dir, "gold_stream")
    return spark.table(gold_stream_table(layout)).select(*GOLD_COLUMNS)


def streaming_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical-CO2 windows as the streaming gold closes them, with the file that closed each."""
    from roadair.streaming.watermark import alert_table
    layout = _watermarked(spark, data_dir, "alert_feed")
    return spark.table(alert_table(layout)).select("sensor_id", "window_start", "window_end", "avg_co2_level",
                                                   "total_vehicles", "emitted_by")


def silver_stream_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written as SQL over a temp view of the bronze readings stream, then read from the table."""
    from roadair.streaming.silver import start_silver_sql
    layout = fresh_layout(spark, "silver_sql")
    query = start_silver_sql(spark, layout, bronze=readings_as_bronze(spark, data_dir))
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"silver stream failed: {query.exception()}")
    return spark.table(layout.silver_table).select(*SILVER_COLUMNS)


def silver_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a silver table that keeps each distinct reading once, with its first arrival."""
    from roadair.streaming.silver import once_table, run_silver_once
    layout = fresh_layout(spark, "silver_once")
    run_silver_once(spark, layout, bronze=readings_as_bronze(spark, data_dir))
    return spark.table(once_table(layout)).drop(BATCH_COLUMN)


def dashboard_live_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly trend that a stream of the readings has published: each closed hour once."""
    from roadair.streaming.trend import run_live_trend
    return run_live_trend(spark, fresh_layout(spark, "live_trend"), readings_as_bronze(spark, data_dir))


def gold_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and CO2 alerts of each city in the week from 3 March 2025, beside the week before."""
    from roadair.plans.periods import compare_periods
    layout = fresh_layout(spark, "periods")
    seed_silver(spark, layout, tables.silver_history(spark, data_dir))
    run_silver(spark, layout, bronze=readings_as_bronze(spark, data_dir))
    return compare_periods(spark, layout, dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 10))


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each gold window showed, with one run for the silver history and one for each day of arrivals."""
    from roadair.functions.timefmt import utc_day
    from roadair.operators.silver import clean_readings
    from roadair.streaming import history
    layout = fresh_layout(spark, "gold_history")
    history.record_run(spark, layout, tables.silver_history(spark, data_dir), 0)
    readings = tables.readings(spark, data_dir)
    arrival = utc_day("ingested_at")
    days = [r[0] for r in readings.select(arrival).distinct().orderBy(arrival).collect()]
    for run, day in enumerate(days, 1):
        history.record_run(spark, layout, clean_readings(readings.where(arrival == F.lit(day))), run)
    return history.gold_history(spark, layout)
