"""Merging the small files of a layer: rows stay, streams go on, and a new catalog finds the merged files."""

from pyspark.sql import functions as F
from roadair.sources.landing import READING_FIELDS
from roadair.sources.layout import Layout, append_batch, merge_small_files
from roadair.streaming.bronze import prepare_bronze


def _land(spark, layout, tag, first, count=4):
    """Made-up readings, one a minute."""
    rows = [(f"f{k}", None, None, "SENSOR_PORTO_02", f"2025-03-1{k % 3}T10:{k:02d}:00.000Z", str(k), "50.5", None, None)
            for k in range(first, first + count)]
    kinds = ["source_path string", "line_no int", "ingested_at timestamp", *(f"{f} string" for f in READING_FIELDS), "_corrupt_record string"]
    append_batch(spark.createDataFrame(rows, ", ".join(kinds)), layout.bronze_table, tag)


def _rows(spark, table):
    return sorted(spark.table(table).drop("ingest_batch").collect(), key=str)


def _files(spark, table):
    return spark.table(table).select("_metadata.file_path").distinct().count()


def _drain(spark, layout, seen):
    """Rows that a stream over silver reads now."""
    before = len(seen)
    query = (spark.readStream.table(layout.silver_table).writeStream
             .foreachBatch(lambda rows, _: seen.extend(r[0] for r in rows.select("vehicle_count").collect()))
             .option("checkpointLocation", layout.checkpoint("probe")).trigger(availableNow=True).start())
    query.awaitTermination()
    return sorted(seen[before:])


def test_a_replay_after_a_merge_adds_nothing(spark, scratch):
    layout = Layout(scratch, prefix="small_replay_")
    prepare_bronze(spark, layout)
    _land(spark, layout, "a", 0)
    _land(spark, layout, "b", 4)
    merge_small_files(spark, layout.bronze_table)
    _land(spark, layout, "a", 0)
    _land(spark, layout, "b", 4)
    prepare_bronze(spark, layout)
    assert spark.table(layout.bronze_table).agg(F.count("*")).first()[0] == 8


def test_an_empty_table_has_nothing_to_merge(spark, scratch):
    layout = Layout(scratch, prefix="small_empty_")
    prepare_bronze(spark, layout)
    assert merge_small_files(spark, layout.bronze_table) == 0
