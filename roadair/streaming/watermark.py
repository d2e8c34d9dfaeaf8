"""Streaming gold with allowed lateness, where every landing file is one step of event time.

Readings arrive file by file (ordered by landing time, then path). The
watermark at a file is the largest event time of all earlier files minus the
allowed lateness; a reading whose window ends at or before that watermark is
dropped. A window is emitted, once and for good, as soon as the watermark after
some file reaches its end.

Spark's built-in watermark advances once per micro-batch, so its result would
depend on how files are grouped into micro-batches. This operator instead
computes the per-file watermarks inside each micro-batch (``foreachBatch``),
which makes the output independent of trigger sizes:

* steps (files) of a micro-batch get a running maximum of event time. Steps are
  cut into landing-hour chunks, so the running maximum is a windowed scan per
  chunk plus a small scan over chunk maxima, never one global sort;
* kept readings are pre-aggregated per (sensor, window) and merged with the
  open windows carried from the previous micro-batch;
* closed windows are appended to the gold table (and alerts to an alert table),
  each with the file whose step closed it; open windows and the running
  maximum are written as the next state version.

State versions and output partitions are keyed by micro-batch id, so a
micro-batch replayed after a failure rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadair.operators.gold import CO2_THRESHOLD, WINDOW, duration_micros, window_start
from roadair.operators.partials import added_up, measures, partial_sums
from roadair.operators.silver import clean_readings
from roadair.sources.layout import Layout, append_batch, delete_path, ensure_layers, path_exists, register_table
from roadair.sources.tables import spread

GOLD_STREAM_DDL = ("sensor_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, total_vehicles BIGINT, "
                   "avg_speed_kmh DOUBLE, avg_co2_level DOUBLE, is_critical_co2_alert INT, emitted_by STRING")
ALERT_DDL = ("sensor_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg_co2_level DOUBLE, "
             "total_vehicles BIGINT, emitted_by STRING")
DAY_MICROS = 86_400_000_000
CHUNK_MICROS = 3_600_000_000


def gold_stream_table(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_5min_stream"


def alert_table(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_co2_alerts"


def _step_maxima(steps: DataFrame, carry) -> DataFrame:
    """Per step: the running max of event time over earlier steps (``before_us``) and up to itself (``upto_us``)."""
    chunks = steps.groupBy("chunk").agg(F.max("step_max_us").alias("chunk_max_us"))
    chunk_order = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per landing hour of this micro-batch: a small, single-partition scan.
    prior = chunks.select("chunk", F.max("chunk_max_us").over(chunk_order).alias("prior_chunks_us"))
    in_chunk = Window.partitionBy("chunk").orderBy("ingested_at", "source_path")
    earlier = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (steps.join(prior, "chunk")
              .withColumn("earlier_us", F.max("step_max_us").over(earlier))
              .withColumn("order", F.row_number().over(in_chunk)))
    before = F.greatest(F.lit(carry).cast("long"), F.col("prior_chunks_us"), F.col("earlier_us"))
    return ranked.select("chunk", "order", "ingested_at", "source_path", "step_max_us",
                         before.alias("before_us"), F.greatest(before, F.col("step_max_us")).alias("upto_us"))


def _finish(windows: DataFrame, length_us: int, threshold: float) -> DataFrame:
    return windows.select("sensor_id", "window_start",
                          F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_us)).alias("window_end"),
                          *measures(threshold), "emitted_by")


class WatermarkedGold:
    """The per-file watermark operator; `process` is the ``foreachBatch`` function.

    `publish` takes the windows that a micro-batch closed.
    """

    name = "gold_stream"

    def __init__(self, layout: Layout, lateness_minutes: int = 10, duration: str = WINDOW,
                 threshold: float = CO2_THRESHOLD):
        self.layout = layout
        self.lateness_us = lateness_minutes * 60_000_000
        self.duration = duration
        self.length_us = duration_micros(duration)
        self.threshold = threshold
        self.state_root = layout.checkpoint(f"{self.name}_state")
        self.written: list[int] = []

    def _state(self, spark: SparkSession, batch_id: int):
        prev = f"{self.state_root}/v={batch_id - 1}"
        if batch_id == 0:
            return None, None
        if not path_exists(spark, f"{prev}/carry"):
            raise RuntimeError(f"the open windows of micro-batch {batch_id - 1} are missing: {prev}")
        carry = spark.read.parquet(f"{prev}/carry").first()["max_us"]
        return spark.read.parquet(f"{prev}/open"), carry

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        opened, carry = self._state(spark, batch_id)
        rows = (clean_readings(spread(batch), keep=("source_path", "ingested_at"))
                .where(F.col("event_timestamp").isNotNull())
                .select("sensor_id", "vehicle_count", "average_speed_kmh", "co2_level_ppm", "source_path",
                        "ingested_at", F.unix_micros("event_timestamp").alias("ts_us"),
                        window_start(F.col("event_timestamp"), self.duration).alias("window_start"))
                .persist())
        steps = (rows.groupBy("ingested_at", "source_path")
                 .agg(F.max("ts_us").alias("step_max_us"))
                 .withColumn("chunk", F.floor(F.unix_micros("ingested_at") / F.lit(CHUNK_MICROS))))
        steps = _step_maxima(steps, carry).persist()
        new_carry = steps.agg(F.max("upto_us")).first()[0]
        new_carry = carry if new_carry is None else max(new_carry, carry or new_carry)

        # Drop readings whose window is already closed at their file's step.
        window_end_us = F.unix_micros("window_start") + F.lit(self.length_us)
        kept = (rows.join(steps.select("ingested_at", "source_path", "before_us"), ["ingested_at", "source_path"])
                .where(F.col("before_us").isNull() | (window_end_us > F.col("before_us") - F.lit(self.lateness_us))))
        partial = partial_sums(kept, "sensor_id", "window_start")
        merged = added_up(partial if opened is None else partial.unionByName(opened), "sensor_id", "window_start").persist()

        watermark = None if new_carry is None else new_carry - self.lateness_us
        closes = F.lit(watermark is not None) & (window_end_us <= F.lit(watermark if watermark is not None else 0))
        closed = merged.where(closes)
        still_open = merged.where(~closes)

        # The step that closed each window: the first file after which the watermark reached its end.
        # Steps are matched with the window ends they pass day by day, within the days that hold such ends.
        ends = closed.select(window_end_us.alias("end_us")).distinct()
        span = ends.agg(F.min("end_us").alias("first"), F.max("end_us").alias("last"))
        day = lambda us: F.floor(us / F.lit(DAY_MICROS))
        passed = (steps.where(F.col("upto_us") > F.coalesce("before_us", F.lit(-(2 ** 62))))
                  .select("source_path", "chunk", "order", (F.col("upto_us") - F.lit(self.lateness_us)).alias("hi"),
                          (F.col("before_us") - F.lit(self.lateness_us)).alias("lo"))
                  .crossJoin(F.broadcast(span))  # span is a single row
                  .withColumn("lo", F.greatest(F.coalesce("lo", F.col("first") - 1), F.col("first") - 1))
                  .withColumn("until", F.least("hi", "last")).where("until > lo")
                  .select("source_path", "chunk", "order", "lo", "hi", F.explode(F.sequence(day(F.col("lo")), day(F.col("until")))).alias("day")))
        first_closer = (ends.withColumn("day", day(F.col("end_us"))).join(passed, "day")
                        .where((F.col("end_us") > F.col("lo")) & (F.col("end_us") <= F.col("hi")))
                        .groupBy("end_us").agg(F.min_by("source_path", F.struct("chunk", "order")).alias("emitted_by")))
        closed = closed.withColumn("end_us", window_end_us).join(first_closer, "end_us", "left").drop("end_us")

        gold = _finish(closed, self.length_us, self.threshold).persist()
        self.publish(gold, watermark, batch_id)
        here = f"{self.state_root}/v={batch_id}"
        still_open.write.mode("overwrite").parquet(f"{here}/open")
        spark.createDataFrame([(new_carry,)], "max_us long").write.mode("overwrite").parquet(f"{here}/carry")
        for df in (rows, steps, merged, gold):
            df.unpersist()
        # Keep the two newest state versions (a replayed micro-batch reads the one before it); older
        # versions this operator wrote in this run are superseded.
        self.written.append(batch_id)
        for old in [v for v in self.written if v < batch_id - 1]:
            delete_path(spark, f"{self.state_root}/v={old}")
            self.written.remove(old)

    def publish(self, closed: DataFrame, watermark: int | None, batch_id: int) -> None:
        tag = f"w{batch_id:09d}"
        append_batch(closed, gold_stream_table(self.layout), tag)
        append_batch(closed.where(F.col("is_critical_co2_alert") == 1)
                     .select("sensor_id", "window_start", "window_end", "avg_co2_level", "total_vehicles",
                             "emitted_by"), alert_table(self.layout), tag)


def start_watermarked_gold(spark: SparkSession, layout: Layout, readings_stream: DataFrame,
                           lateness_minutes: int = 10) -> StreamingQuery:
    """Run the operator over a stream of bronze-shaped readings carrying ``source_path`` and ``ingested_at``."""
    ensure_layers(spark, layout, ("gold",))
    register_table(spark, gold_stream_table(layout), GOLD_STREAM_DDL, layout.data_path("gold", "traffic_5min_stream"))
    register_table(spark, alert_table(layout), ALERT_DDL, layout.data_path("gold", "traffic_co2_alerts"))
    op = WatermarkedGold(layout, lateness_minutes)
    return (readings_stream.writeStream.foreachBatch(op.process)
            .option("checkpointLocation", layout.checkpoint("gold_stream"))
            .trigger(availableNow=True).start())


def run_watermarked_gold(spark: SparkSession, layout: Layout, readings_stream: DataFrame,
                         lateness_minutes: int = 10) -> None:
    query = start_watermarked_gold(spark, layout, readings_stream, lateness_minutes)
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"streaming gold failed: {query.exception()}")


def native_gold_table(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_5min_native"


def start_native_watermarked_gold(spark: SparkSession, layout: Layout, readings_stream: DataFrame,
                                  lateness_minutes: int = 10, duration: str = WINDOW) -> StreamingQuery:
    """Streaming gold with Spark's own watermark: window state in the checkpoint, closed windows appended once.

    The watermark advances once per micro-batch, so with one landing file per
    trigger this equals the per-file operator above; with larger micro-batches
    it keeps more late readings. Output goes through the file sink, whose
    commit log makes each window appear exactly once.
    """
    from roadair.operators.gold import window_metrics
    ensure_layers(spark, layout, ("gold",))
    silver = clean_readings(readings_stream).withWatermark("event_timestamp", f"{lateness_minutes} minutes")
    gold = window_metrics(silver, duration=duration)
    return (gold.writeStream.outputMode("append").format("parquet")
            .option("path", layout.data_path("gold", "traffic_5min_native"))
            .option("checkpointLocation", layout.checkpoint("gold_native"))
            .trigger(availableNow=True).toTable(native_gold_table(layout)))
