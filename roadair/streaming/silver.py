"""Bronze to silver, as a drain-and-stop stream with a checkpoint.

The silver table is created on first use over its own folder; rows already in
it (history from earlier runs) stay. Each micro-batch gets one
``processed_at`` stamp. Rejected rows can be kept in a quarantine table
written by the same micro-batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadair.functions.parsing import parse_number
from roadair.operators.silver import (
    LINEAGE,
    LINEAGE_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    clean_readings,
    rejected_readings,
    silver_select_sql,
)
from roadair.sources.layout import BATCH_COLUMN, Layout, append_batch, ensure_columns, ensure_layers, register_table
from roadair.sources.seen import SeenKeys, by_day
from roadair.sources.tables import spread


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def prepare_silver(spark: SparkSession, layout: Layout, bronze_schema=None) -> None:
    """Namespaces and the silver table; with `bronze_schema`, also the quarantine table beside it."""
    ensure_layers(spark, layout)
    register_table(spark, layout.silver_table, f"{SILVER_SCHEMA}, {LINEAGE_SCHEMA}", layout.data_path("silver"))
    ensure_columns(spark, layout.silver_table, dict(f.split() for f in LINEAGE_SCHEMA.split(", ")))
    layout.created.update({layout.data_path("silver"), layout.checkpoint("silver_traffic")})
    if bronze_schema is not None:
        cols = [f for f in bronze_schema.fields if f.name != BATCH_COLUMN]
        ddl = "reason STRING, " + _ddl(type(bronze_schema)(cols))
        register_table(spark, layout.quarantine_table, ddl, layout.data_path("silver", "traffic_rejects"))
        layout.created.add(layout.data_path("silver", "traffic_rejects"))


def seed_silver(spark: SparkSession, layout: Layout, history: DataFrame, tag: str = "history") -> None:
    """Load silver rows made by earlier runs (for example when moving a deployment)."""
    prepare_silver(spark, layout)
    append_batch(history.select(*SILVER_COLUMNS), layout.silver_table, tag, cluster_by="event_date")


def _writer(layout: Layout, strict: bool, quarantine: bool, tag_prefix: str, measures: Sequence[str] = ()):
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"{tag_prefix}{batch_id:09d}"
        batch = spread(batch)
        if quarantine:
            batch = batch.persist()
        typed = batch.withColumns({m: parse_number(f"`{m}`") for m in measures})
        kept = [*[c for c in LINEAGE if c in batch.columns], *measures]
        append_batch(clean_readings(typed, strict=strict, keep=kept), layout.silver_table, tag, cluster_by="event_date")
        if quarantine:
            rejects = rejected_readings(batch.drop(BATCH_COLUMN))
            append_batch(rejects, layout.quarantine_table, tag)
            batch.unpersist()
    return write


# Bronze files per micro-batch of silver (each bronze micro-batch writes a few files).
MAX_BRONZE_FILES_PER_TRIGGER = 10_000


def bronze_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    """The bronze table as a stream, in bounded micro-batches."""
    return spark.readStream.option("maxFilesPerTrigger", str(MAX_BRONZE_FILES_PER_TRIGGER)).table(layout.bronze_table)


def _append_typed(layout: Layout, tag_prefix: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, layout.silver_table, f"{tag_prefix}{batch_id:09d}", cluster_by="event_date")
    return write


def start_silver_sql(spark: SparkSession, layout: Layout, bronze: DataFrame | None = None,
                     tag_prefix: str = "q") -> StreamingQuery:
    """The silver stream written as SQL: the bronze stream is named as a temp view and queried.

    The result of the query is itself a stream; it is appended like the
    DataFrame form, one partition per micro-batch.
    """
    if bronze is None:
        bronze = bronze_stream(spark, layout)
    prepare_silver(spark, layout)
    view = f"bronze_stream_{uuid.uuid4().hex[:8]}"
    bronze.createOrReplaceTempView(view)
    typed = spark.sql(silver_select_sql(view))
    return (typed.writeStream.foreachBatch(_append_typed(layout, tag_prefix))
            .option("checkpointLocation", layout.checkpoint("silver_traffic"))
            .trigger(availableNow=True).start())


def start_silver(spark: SparkSession, layout: Layout, strict: bool = False, quarantine: bool = False,
                 tag_prefix: str = "s", bronze: DataFrame | None = None, measures: Sequence[str] = ()) -> StreamingQuery:
    """Start the bronze-to-silver stream; it stops by itself once bronze is drained.

    `measures` are further bronze fields that silver has a DOUBLE column for.

    `bronze` may be any streaming DataFrame of bronze-shaped rows; by default it
    is the bronze table of the layout.
    """
    if bronze is None:
        bronze = bronze_stream(spark, layout)
    prepare_silver(spark, layout, bronze.schema if quarantine else None)
    return (bronze.writeStream.foreachBatch(_writer(layout, strict, quarantine, tag_prefix, measures))
            .option("checkpointLocation", layout.checkpoint("silver_traffic"))
            .trigger(availableNow=True).start())


def run_silver(spark: SparkSession, layout: Layout, strict: bool = False, quarantine: bool = False,
               bronze: DataFrame | None = None, measures: Sequence[str] = ()) -> None:
    """Move every bronze row not yet moved into silver, then return."""
    query = start_silver(spark, layout, strict, quarantine, bronze=bronze, measures=measures)
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"silver stream failed: {query.exception()}")


READING = ["sensor_id", "event_timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm"]
ONCE_SCHEMA = ("sensor_id STRING, event_timestamp TIMESTAMP, vehicle_count INT, average_speed_kmh DOUBLE, co2_level_ppm INT, "
               "event_date DATE, first_file STRING, first_ingested_at TIMESTAMP")


def once_table(layout: Layout) -> str:
    return f"{layout.namespace('silver')}.{layout.table}_once"


def seen_readings(layout: Layout) -> SeenKeys:
    """Readings that the table holds, by the day of their time: copies share it, and new readings are mostly of the last days."""
    return SeenKeys(f"{layout.root}/_index/readings_once", READING, by_day("event_timestamp", *READING))


def _append_new(layout: Layout, tag_prefix: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tag, seen, table = f"{tag_prefix}{batch_id:09d}", seen_readings(layout), once_table(layout)
        arrival = F.struct("ingested_at", "source_path", F.col("event_date").isNull().alias("undated"), "event_date")
        firsts = (clean_readings(spread(batch), keep=("ingested_at", "source_path")).groupBy(*READING).agg(F.min(arrival).alias("a"))
                  .select(*READING, "a.event_date", F.col("a.source_path").alias("first_file"), F.col("a.ingested_at").alias("first_ingested_at"))
                  .persist())
        append_batch(seen.unseen(firsts, tag), table, tag)
        seen.add(batch.sparkSession.table(table).where(F.col(BATCH_COLUMN) == tag), tag)
        firsts.unpersist()
    return write


def run_silver_once(spark: SparkSession, layout: Layout, bronze: DataFrame | None = None, tag_prefix: str = "o",
                    checkpoint: str = "silver_once") -> None:
    """Append every reading not seen before to a silver table that holds each one once, then return.

    Readings are equal when their typed values are, null included, however they
    were written. A copy is recognised by a stored index of readings, so
    neither its delay nor a restart matters, and a micro-batch reads only the
    index of the days that its own readings are of. Micro-batches must come in
    order of arrival for ``first_file`` to be the first.
    """
    if bronze is None:
        bronze = bronze_stream(spark, layout)
    ensure_layers(spark, layout)
    register_table(spark, once_table(layout), ONCE_SCHEMA, layout.data_path("silver", "traffic_once"))
    query = (bronze.writeStream.foreachBatch(_append_new(layout, tag_prefix))
             .option("checkpointLocation", layout.checkpoint(checkpoint)).trigger(availableNow=True).start())
    query.awaitTermination()
