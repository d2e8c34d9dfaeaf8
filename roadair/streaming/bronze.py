"""Landing folder to bronze, as a drain-and-stop stream with a checkpoint.

A run first lists the landing folder and adds the paths that are new to a list
of arrivals. The stream follows that list, so a rerun reads only new paths, and
a path overwritten after it was read is not read again. Listing, comparing and
reading are all spread over the cluster, however many files there are. Each
micro-batch is parsed and appended to the bronze table.

With ``evolve=True`` each micro-batch first looks at the top-level keys of its
own parseable lines; keys that are not yet columns (compared without case)
become new text columns of the table and of the saved schema, and older rows
read them as NULL. There is no replay and no restart.

With ``rescue=True`` values that match no column are kept beside their row, in
a map. With ``learn_types=True`` each micro-batch also counts which types the
values of every field fit.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadair.sources.files import FILES_DDL, list_files, plain_root
from roadair.sources.json_values import FIELD_TYPES_DDL, field_types, other_values
from roadair.sources.landing import CORRUPT, MAX_FILE_AGE, READING_FIELDS, column_of, key_of, lines_of_files, parse_lines
from roadair.sources.layout import (BATCH_COLUMN, Layout, append_batch, delete_path, ensure_columns, ensure_layers, make_path, move_path, path_exists,
                                    register_table)

BRONZE_META = ("source_path", "line_no", "file_version", "ingested_at")
RESCUED = "rescued_values"
BRONZE_DDL = ("source_path STRING, line_no INT, file_version TIMESTAMP, ingested_at TIMESTAMP, "
              + ", ".join(f"{f} STRING" for f in READING_FIELDS) + f", {CORRUPT} STRING")


def _quoted(name: str) -> str:
    """A column name as a quoted SQL identifier (keys may hold any character)."""
    return "`" + name.replace("`", "``") + "`"


def saved_fields(spark: SparkSession, layout: Layout) -> list[str] | None:
    """Reading fields of the saved bronze schema, or None when no schema is saved yet."""
    if not path_exists(spark, layout.schema_path):
        return None
    text = spark.read.text(layout.schema_path).first()
    return json.loads(text[0])["fields"] if text else None


def merged_columns(keys: list[str]) -> list[str]:
    """Bronze columns for JSON keys: names that differ only in case share one, spelled as a reading field if it is one."""
    by_name = {f.lower(): f for f in READING_FIELDS}
    for key in keys:
        by_name.setdefault(column_of(key).lower(), column_of(key))
    return list(by_name.values())


def save_fields(spark: SparkSession, layout: Layout, fields: list[str]) -> None:
    """Save the bronze reading fields where later runs read them."""
    payload = json.dumps({"fields": fields})
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("overwrite").text(layout.schema_path)


def bronze_fields(spark: SparkSession, layout: Layout) -> list[str]:
    """Reading fields of the bronze table as the catalog holds it now (another session may have widened it)."""
    spark.catalog.refreshTable(layout.bronze_table)
    cols = spark.table(layout.bronze_table).columns
    skip = set(BRONZE_META) | {CORRUPT, BATCH_COLUMN, RESCUED}
    return [c for c in cols if c not in skip]


def prepare_bronze(spark: SparkSession, layout: Layout) -> None:
    """Namespaces, the bronze table (registered over its folder) and the saved schema."""
    ensure_layers(spark, layout)
    fields = saved_fields(spark, layout) or list(READING_FIELDS)
    extra = [f for f in fields if f not in READING_FIELDS]
    ddl = BRONZE_DDL + "".join(f", {_quoted(f)} STRING" for f in extra)
    register_table(spark, layout.bronze_table, ddl, layout.data_path("bronze"))
    ensure_columns(spark, layout.bronze_table, {"file_version": "TIMESTAMP", **dict.fromkeys(fields, "STRING")})
    save_fields(spark, layout, bronze_fields(spark, layout))
    layout.created.update({layout.data_path("bronze"), layout.schema_path, layout.checkpoint("bronze_traffic")})


def _evolve(batch: DataFrame, layout: Layout) -> list[str]:
    spark = batch.sparkSession
    current = bronze_fields(spark, layout)
    known = {c.lower() for c in current} | {CORRUPT.lower()}
    objects = parse_lines(batch.withColumn("text", F.col("line")), ()).where(F.col(CORRUPT).isNull())
    keys = objects.select(F.explode(F.json_object_keys("text")).alias("k")).distinct()
    # Distinct key names of one micro-batch: bounded by the width of the records, not by their number.
    new = [c for c in merged_columns([k for (k,) in keys.orderBy("k").collect()]) if c.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {layout.bronze_table} ADD COLUMNS (" + ", ".join(f"{_quoted(k)} STRING" for k in new)
                  + ")")
        current = bronze_fields(spark, layout)
        save_fields(spark, layout, current)
    return current


# Files of the list of arrivals that make a micro-batch.
LISTS_PER_TRIGGER = 16


def _arrivals(layout: Layout) -> str:
    return f"{layout.root}/_index/arrivals"


def note_arrivals(spark: SparkSession, layout: Layout, landing_root: str, files_per_list: int) -> None:
    """Add the landing files whose path is new to the list of arrivals, which the bronze stream follows."""
    home, key = _arrivals(layout), ["landing_root", "source_path"]
    earlier = f"{home}_before"
    if not path_exists(spark, home) and path_exists(spark, layout.checkpoint("bronze_traffic")):
        # Bronze was filled before arrivals were listed.
        held = spark.table(layout.bronze_table).select(F.lit(plain_root(landing_root)).alias("landing_root"), "source_path").distinct()
        held.write.mode("overwrite").parquet(earlier)
    make_path(spark, home)
    known = (spark.read.schema(FILES_DDL).option("recursiveFileLookup", "true")
             .parquet(*[f for f in (home, earlier) if path_exists(spark, f)]).select(*key))
    staging = f"{layout.root}/_staging/arrivals-{uuid.uuid4().hex}"
    new = list_files(spark, landing_root).join(known, key, "left_anti")
    new.hint("rebalance").write.option("maxRecordsPerFile", str(files_per_list)).parquet(staging)
    if spark.read.schema(FILES_DDL).parquet(staging).isEmpty():
        delete_path(spark, staging)
    else:
        move_path(spark, staging, f"{home}/{time.time_ns():020d}")


def field_types_table(layout: Layout) -> str:
    return f"{layout.namespace('bronze')}.{layout.table}_field_types"


def _writer(layout: Layout, evolve: bool, tag_prefix: str, rescue: bool = False, learn_types: bool = False):
    def write(arrived: DataFrame, batch_id: int) -> None:
        spark, batch = arrived.sparkSession, lines_of_files(arrived, numbered=rescue)
        tag = f"{tag_prefix}{batch_id:09d}"
        if evolve or learn_types:
            # Read twice (keys, then rows), so keep the micro-batch meanwhile.
            batch = batch.persist()
        fields = _evolve(batch, layout) if evolve else bronze_fields(spark, layout)
        if learn_types:
            append_batch(field_types(batch), field_types_table(layout), tag)
        given = batch.withColumn(RESCUED, other_values(F.col("line"), [key_of(f) for f in fields])) if rescue else batch
        rows = parse_lines(given, fields).withColumn("ingested_at", F.current_timestamp())
        if rescue:
            rows = rows.withColumn(RESCUED, F.when(F.col(CORRUPT).isNull(), F.col(RESCUED)))
        append_batch(rows, layout.bronze_table, tag)
        if evolve or learn_types:
            batch.unpersist()
    return write


# Files per micro-batch: only their lines' size matters, as no list of them is ever held in one place.
MAX_FILES_PER_TRIGGER = 2_000_000


def start_bronze(spark: SparkSession, layout: Layout, landing_root: str, evolve: bool = False,
                 max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, tag_prefix: str = "b", rescue: bool = False,
                 learn_types: bool = False) -> StreamingQuery:
    """Start the landing-to-bronze stream; it stops by itself once the files present are ingested.

    With `rescue`, rows also get their line number, for which files are read whole.
    """
    prepare_bronze(spark, layout)
    if learn_types:
        register_table(spark, field_types_table(layout), FIELD_TYPES_DDL, layout.data_path("bronze", f"{layout.table}_field_types"))
    if rescue:
        ensure_columns(spark, layout.bronze_table, {RESCUED: "MAP<STRING, STRING>"})
    lists = min(LISTS_PER_TRIGGER, max_files_per_trigger)
    note_arrivals(spark, layout, landing_root, max_files_per_trigger // lists)
    arrivals = (spark.readStream.schema(FILES_DDL).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
                .option("maxFilesPerTrigger", str(lists)).parquet(_arrivals(layout)))
    return (arrivals.writeStream.foreachBatch(_writer(layout, evolve, tag_prefix, rescue, learn_types))
            .option("checkpointLocation", layout.checkpoint("bronze_traffic"))
            .trigger(availableNow=True).start())


def run_bronze(spark: SparkSession, layout: Layout, landing_root: str, evolve: bool = False,
               max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, rescue: bool = False, learn_types: bool = False) -> None:
    """Ingest every landing file not yet ingested, then return."""
    query = start_bronze(spark, layout, landing_root, evolve, max_files_per_trigger, rescue=rescue, learn_types=learn_types)
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"bronze stream failed: {query.exception()}")
