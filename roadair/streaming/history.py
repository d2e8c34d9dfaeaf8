"""Every value that a gold window has ever shown, with the runs that showed it.

A run adds the sums of its new silver rows, computes gold for the windows they
fall into, and appends those that changed. Rows once written stay as they are:
the run that ended a value is the one before the window's next row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.operators.partials import added_up, measures
from roadair.operators.revisions import touched_windows
from roadair.sources.layout import BATCH_COLUMN, Layout, append_batch, register_table
from roadair.streaming.sums import add_sums, prepare_sums, sums_table

KEYS = ["sensor_id", "window_start"]
SHOWN = ["total_vehicles", "avg_speed_kmh", "avg_co2_level", "is_critical_co2_alert"]
HISTORY_DDL = ("sensor_id STRING, window_start TIMESTAMP, first_run INT, total_vehicles BIGINT, avg_speed_kmh DOUBLE, avg_co2_level DOUBLE, "
               "is_critical_co2_alert INT")


def history_table(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_history"


def record_run(spark: SparkSession, layout: Layout, new_silver_rows: DataFrame, run: int) -> None:
    """Note what gold shows after run ``run`` brought its silver rows; repeating a run changes nothing.

    Runs are numbered in order, and each one follows the run before it.
    """
    prepare_sums(spark, layout)
    register_table(spark, history_table(layout), HISTORY_DDL, layout.data_path("gold", f"{layout.table}_history"))
    tag = f"r{run:09d}"
    add_sums(spark, layout, new_silver_rows, tag)
    touched = touched_windows(new_silver_rows).persist()
    first, last = touched.agg(F.min("window_start"), F.max("window_start")).first()
    near = F.col("window_start").between(F.lit(first), F.lit(last))  # files hold rows of like times, so most are skipped
    sums = spark.table(sums_table(layout)).where(near & (F.col(BATCH_COLUMN) <= tag)).join(touched, KEYS, "left_semi")
    now = added_up(sums, *KEYS).select(*KEYS, *measures())
    shown = (spark.table(history_table(layout)).where(near & (F.col("first_run") < run)).join(touched, KEYS, "left_semi")
             .groupBy(*KEYS).agg(F.max_by(F.struct(*SHOWN), "first_run").alias("shown")))
    changed = now.join(shown, KEYS, "left").where(~F.struct(*SHOWN).eqNullSafe(F.col("shown")))
    append_batch(changed.withColumn("first_run", F.lit(run)), history_table(layout), tag, cluster_by="window_start")
    touched.unpersist()


def gold_history(spark: SparkSession, layout: Layout) -> DataFrame:
    """Each value with its ``first_run`` and ``last_run``; the latter is null while the value stands."""
    following = F.expr("lead(first_run) OVER (PARTITION BY sensor_id, window_start ORDER BY first_run)")
    return spark.table(history_table(layout)).select(*KEYS, "first_run", (following - 1).alias("last_run"), *SHOWN)


def gold_as_of(spark: SparkSession, layout: Layout, run: int) -> DataFrame:
    """Gold as it stood after a run."""
    known = spark.table(history_table(layout)).where(F.col("first_run") <= run)
    return known.groupBy(*KEYS).agg(F.max_by(F.struct(*SHOWN), "first_run").alias("shown")).select(*KEYS, "shown.*")
