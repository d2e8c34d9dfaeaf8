"""The hourly trend, kept up to date while readings stream in.

Five-minute windows close as the watermark passes them, and are added to their
hour. An hour is published once, when the watermark has passed its end; until
then it is kept beside the open windows in the stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.functions.rounding import round_ratio
from roadair.operators.gold import window_start
from roadair.sources.layout import BATCH_COLUMN, Layout, append_batch, ensure_layers, register_table
from roadair.streaming.watermark import WatermarkedGold

TREND_DDL = "hour_start TIMESTAMP, total_vehicles BIGINT, mean_window_co2 DOUBLE, windows BIGINT, alert_windows BIGINT"
_SUMS = ["total_vehicles", "co2_sum", "co2_n", "windows", "alert_windows"]
HOUR_MICROS = 3_600_000_000


def trend_table(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_hourly_trend"


class LiveTrend(WatermarkedGold):
    """Adds closed windows to their hours and publishes the hours that are closed, too."""

    name = "live_trend"

    def publish(self, closed: DataFrame, watermark: int | None, batch_id: int) -> None:
        spark = closed.sparkSession
        hours = closed.groupBy(window_start(F.col("window_start"), "1 hour").alias("hour_start")).agg(
            F.sum("total_vehicles").alias("total_vehicles"), F.sum(F.col("avg_co2_level").cast("bigint")).alias("co2_sum"),
            F.count("avg_co2_level").alias("co2_n"), F.count("*").alias("windows"), F.sum("is_critical_co2_alert").alias("alert_windows"))
        if batch_id:
            hours = hours.unionByName(spark.read.schema(hours.schema).parquet(f"{self.state_root}/v={batch_id - 1}/hours"))
        hours = hours.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in _SUMS]).persist()
        over = F.lit(watermark is not None) & (F.unix_micros("hour_start") + HOUR_MICROS <= F.lit(watermark or 0))
        append_batch(hours.where(over).withColumn("mean_window_co2", round_ratio("co2_sum", "co2_n", 1)), trend_table(self.layout), f"h{batch_id:09d}")
        hours.where(~over).write.mode("overwrite").parquet(f"{self.state_root}/v={batch_id}/hours")
        hours.unpersist()


def run_live_trend(spark: SparkSession, layout: Layout, readings_stream: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """Publish every hour that the readings so far close, then return the trend table.

    The stream takes bronze-shaped readings with ``source_path`` and
    ``ingested_at``, and goes on from its checkpoint.
    """
    ensure_layers(spark, layout, ("gold",))
    register_table(spark, trend_table(layout), TREND_DDL, layout.data_path("gold", f"{layout.table}_hourly_trend"))
    trend = LiveTrend(layout, lateness_minutes)
    query = (readings_stream.writeStream.foreachBatch(trend.process).option("checkpointLocation", layout.checkpoint(trend.name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(trend_table(layout)).drop(BATCH_COLUMN)
