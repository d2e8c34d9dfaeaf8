"""Carry overwritten landing files through the layers.

A file stream reads every path once, so a file that is overwritten later with
corrected content stays as it first was. Bronze and silver rows know the file
and the version they come from. A correction run lists the landing folder,
finds the files whose version isn't the one that bronze holds, deletes the rows
of the old version in both tables, and appends the new version to bronze. From
there the silver and gold streams take it like any new file.

Windows that lose rows would not be noticed by those streams, so they are noted
in a table of their own first, which a further stream merges into gold. A run
that stops half-way is completed by the next one: a file counts as outdated
until bronze holds its latest version.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.operators.gold import WINDOW
from roadair.operators.revisions import touched_windows
from roadair.operators.silver import LINEAGE, clean_readings
from roadair.operators.upsert import merge_gold_windows, run_gold_merge
from roadair.sources.files import list_files
from roadair.sources.landing import lines_of_files, parse_lines
from roadair.sources.layout import Layout, append_batch, delete_rows, ensure_layers, make_path, register_table
from roadair.streaming.bronze import bronze_fields, run_bronze
from roadair.streaming.silver import run_silver

CORRECTED_DDL = "sensor_id STRING, window_start TIMESTAMP"


def corrected_windows_table(layout: Layout) -> str:
    return f"{layout.namespace('gold')}.{layout.table}_corrected_windows"


def outdated_files(spark: SparkSession, layout: Layout, landing_root: str) -> DataFrame:
    """Landing files of which bronze holds another version, or no row at all, with the ``held_version``.

    Run it once bronze has ingested every path; a file without bronze rows had no line then.
    """
    spark.catalog.refreshTable(layout.bronze_table)
    held = spark.table(layout.bronze_table).select("source_path", F.col("file_version").alias("held_version")).distinct()
    found = list_files(spark, landing_root).join(held, "source_path", "left")
    version = F.when(F.col("bytes") > 0, F.col("file_version"))  # an empty file is as good as none
    return found.where(~version.eqNullSafe(F.col("held_version")))


def _new_version(spark: SparkSession, layout: Layout, files: DataFrame) -> DataFrame:
    lines = lines_of_files(files.drop("held_version").distinct())
    return parse_lines(lines, bronze_fields(spark, layout)).withColumn("ingested_at", F.current_timestamp())


def apply_corrections(spark: SparkSession, layout: Layout, landing_root: str, duration: str = WINDOW) -> int:
    """Replace the rows of every overwritten landing file in bronze, silver and the gold table; returns how many files.

    New files are ingested on the way. All other rows stay as they were written.
    Without an overwritten file nothing changes. Silver rows written before
    lineage was kept, or loaded from elsewhere, have no file and are never replaced.
    """
    run_bronze(spark, layout, landing_root)
    run_silver(spark, layout)
    ensure_layers(spark, layout, ("gold",))
    windows, folder = corrected_windows_table(layout), layout.data_path("gold", f"{layout.table}_corrected_windows")
    make_path(spark, folder)  # a stream can follow the empty table, too
    register_table(spark, windows, CORRECTED_DDL, folder)
    outdated = outdated_files(spark, layout, landing_root).persist()
    replaced = 0
    if not outdated.isEmpty():
        held = outdated.where(F.col("held_version").isNotNull()).select("source_path", F.col("held_version").alias("file_version"))
        fresh = _new_version(spark, layout, outdated).persist()
        replaced = held.select("source_path").union(fresh.select("source_path")).distinct().count()
        if replaced:
            tag = f"c{time.time_ns():020d}"
            old = spark.table(layout.silver_table).join(held, list(LINEAGE), "left_semi")
            touched = touched_windows(old, duration).union(touched_windows(clean_readings(fresh), duration)).distinct()
            append_batch(touched, windows, tag)
            delete_rows(spark, layout.silver_table, held, order_by="event_date")
            delete_rows(spark, layout.bronze_table, held)
            append_batch(fresh, layout.bronze_table, tag)
        fresh.unpersist()
    outdated.unpersist()
    run_silver(spark, layout)
    run_gold_merge(spark, layout)
    _merge_corrected(spark, layout, windows)
    return replaced


def _merge_corrected(spark: SparkSession, layout: Layout, windows: str) -> None:
    """Recompute the noted windows that no run has recomputed yet."""
    def merge(rows: DataFrame, batch: int) -> None:
        at_start = rows.select("sensor_id", F.col("window_start").alias("event_timestamp"))
        merge_gold_windows(rows.sparkSession, layout, at_start, wave=batch + 1)

    query = (spark.readStream.table(windows).writeStream.foreachBatch(merge)
             .option("checkpointLocation", layout.checkpoint("gold_corrections")).trigger(availableNow=True).start())
    query.awaitTermination()
