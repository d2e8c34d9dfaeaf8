"""Gold from stored partial sums: new silver rows are summed once, and no older row is read again.

Every micro-batch of silver adds one partition of five-minute sums. A
micro-batch that is delivered twice finds its partition and adds nothing. Gold
of any coarser grain is the same sums added up, so hourly and daily means are
means of readings. Late rows revise their periods like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.operators.gold import CO2_THRESHOLD, WINDOW, window_start
from roadair.operators.partials import PARTS, PARTS_SCHEMA, added_up, measures, partial_sums
from roadair.sources.layout import BATCH_COLUMN, Layout, append_batch, batch_tags, ensure_layers, register_table, replace_partitions

GRAINS = ("5 minutes", "1 hour", "1 day")


def sums_table(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_sums"


def prepare_sums(spark: SparkSession, layout: Layout) -> None:
    ensure_layers(spark, layout, ("gold",))
    register_table(spark, sums_table(layout), f"sensor_id STRING, window_start TIMESTAMP, {PARTS_SCHEMA}", layout.data_path("gold", f"{layout.table}_sums"))


def window_sums(silver: DataFrame) -> DataFrame:
    """Partial sums of silver rows per sensor and five-minute window; rows without a time have none."""
    timed = silver.where(F.col("event_timestamp").isNotNull())
    return partial_sums(timed, "sensor_id", window_start(F.col("event_timestamp"), WINDOW).alias("window_start"))


def add_sums(spark: SparkSession, layout: Layout, new_silver_rows: DataFrame, tag: str) -> None:
    """Add the sums of new silver rows as micro-batch ``tag``, once however often it is delivered."""
    append_batch(window_sums(new_silver_rows), sums_table(layout), tag, cluster_by="window_start")


def run_sums(spark: SparkSession, layout: Layout) -> None:
    """Add the sums of every silver row not summed yet, then return."""
    prepare_sums(spark, layout)
    query = (spark.readStream.table(layout.silver_table).writeStream
             .foreachBatch(lambda rows, batch: add_sums(rows.sparkSession, layout, rows, f"g{batch:09d}"))
             .option("checkpointLocation", layout.checkpoint("gold_sums")).trigger(availableNow=True).start())
    query.awaitTermination()


def merge_sums(spark: SparkSession, layout: Layout) -> int:
    """Add up the partitions of all micro-batches so far into one; run it between runs. Returns how many there were."""
    table = sums_table(layout)
    tags = batch_tags(spark, table)
    if len(tags) > 1:
        rows = added_up(spark.table(table), "sensor_id", "window_start")
        replace_partitions(spark, table, tags, rows.hint("rebalance", "window_start").sortWithinPartitions("window_start"))
    return len(tags)


def gold_of_grain(spark: SparkSession, layout: Layout, grain: str = WINDOW, threshold: float = CO2_THRESHOLD) -> DataFrame:
    """Gold per sensor and period of ``grain`` (a multiple of five minutes), from the stored sums alone."""
    stored = spark.table(sums_table(layout)).drop(BATCH_COLUMN)
    periods = added_up(stored, "sensor_id", window_start(F.col("window_start"), grain).alias("period_start"))
    return periods.select("sensor_id", "period_start", "readings", *measures(threshold))


def gold_of_all_grains(spark: SparkSession, layout: Layout, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Gold of several grains, told apart by the column ``grain``."""
    stored = spark.table(sums_table(layout))
    starts = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), window_start(F.col("window_start"), g).alias("period_start")) for g in grains]))
    periods = stored.select("sensor_id", *PARTS, starts.alias("p")).select("*", "p.grain", "p.period_start").drop("p")
    return added_up(periods, "grain", "sensor_id", "period_start").select("grain", "sensor_id", "period_start", "readings", *measures())
