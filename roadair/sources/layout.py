"""Where the layers live: namespaces, table names, data folders, saved schema and checkpoints.

Every table gets an explicit folder, so a new session (or a new application with
an empty catalog) can register it again over the existing data.

Layer tables are appended to by streams through ``foreachBatch``: each
micro-batch lands in its own ``ingest_batch`` partition, which appears whole or
not at all. A micro-batch replayed after a failure finds its partition and
leaves it alone, so streams that read the table never see its rows again under
new file names.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "ingest_batch"
#: Merged files lie beside a table's folder, in a folder with this ending.
MERGED = "_merged"
#: A refresh starts a new folder of this name below the root.
GENERATION = "/generation-"


@dataclass
class Layout:
    """Folders and catalog names of one deployment of the pipeline.

    `prefix` is prepended to the namespace names (``bronze``, ``silver``,
    ``gold``), so several deployments can share one catalog. `fresh` is set by
    the first use: whether the root folder was made by this run.
    """

    root: str
    prefix: str = ""
    table: str = "traffic"
    gold_name: str = "traffic_metrics_5min"
    created: set[str] = field(default_factory=set)
    fresh: bool | None = None

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    @property
    def bronze_table(self) -> str:
        return f"{self.namespace('bronze')}.{self.table}"

    @property
    def silver_table(self) -> str:
        return f"{self.namespace('silver')}.{self.table}"

    @property
    def gold_view(self) -> str:
        return f"{self.namespace('gold')}.{self.gold_name}"

    @property
    def quarantine_table(self) -> str:
        return f"{self.namespace('silver')}.{self.table}_rejects"

    def data_path(self, layer: str, name: str | None = None) -> str:
        return f"{self.root}/{layer}/{name or self.table}"

    @property
    def schema_path(self) -> str:
        return f"{self.root}/_schemas/{self.table}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_checkpoints/{stream}"


def ensure_layers(spark: SparkSession, layout: Layout, layers=("bronze", "silver", "gold")) -> None:
    """Create the layer namespaces if missing (idempotent)."""
    if layout.fresh is None:
        layout.fresh = not path_exists(spark, layout.root)
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layout.namespace(layer)} LOCATION '{layout.root}/{layer}.db'")


def register_table(spark: SparkSession, name: str, ddl: str, path: str, partitioned: bool = True) -> None:
    """Register an existing (or future) table folder under `name` and pick up its partitions, merged ones included."""
    known = spark.catalog.tableExists(name)
    parts = f" PARTITIONED BY ({BATCH_COLUMN})" if partitioned else ""
    cols = f"{ddl}, {BATCH_COLUMN} STRING" if partitioned else ddl
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")
    if not partitioned or not path_exists(spark, path):
        return
    if known:
        # Partitions that another application published. Those in the catalog stay where it says, as they may be merged.
        found = {n.split("=", 1)[1] for n in child_names(spark, path) if n.startswith(f"{BATCH_COLUMN}=")}
        for tag in sorted(found - set(batch_tags(spark, name))):
            _add_partition(spark, name, tag)
    else:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for merge in sorted(child_names(spark, path + MERGED)):
            _point_to_merge(spark, name, f"{path}{MERGED}/{merge}")


def ensure_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> None:
    """Add the columns (name to type) that a table doesn't have yet; rows already written read them as NULL."""
    spark.catalog.refreshTable(table)
    present = {c.lower() for c in spark.table(table).columns}
    missing = [f"{_quoted(name)} {kind}" for name, kind in columns.items() if name.lower() not in present]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")


def _add_partition(spark: SparkSession, table: str, tag: str) -> None:
    # Some catalogs move a partition back to its first folder when it is added again, so look first.
    if not spark.sql(f"SHOW PARTITIONS {table} PARTITION ({BATCH_COLUMN} = '{tag}')").take(1):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = '{tag}')")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def make_path(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def move_path(spark: SparkSession, source: str, target: str) -> None:
    fs, hpath = _fs_path(spark, source)
    if not fs.rename(hpath, _fs_path(spark, target)[1]):
        raise RuntimeError(f"could not move {source} to {target}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder on the cluster file system (callers pass only folders they created)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return rows["data_type"].rstrip("/")


def append_batch(df: DataFrame, table: str, tag: str, cluster_by: str | None = None) -> None:
    """Publish one micro-batch as a partition of `table`; if the tag is already there, it is kept as it is.

    The files are written to a hidden folder first and put in place by a single rename. Columns that the rows lack are NULL.
    Rows with like values of `cluster_by` lie together, so that reads which filter on it skip most of the files.
    """
    spark = df.sparkSession
    spark.catalog.refreshTable(table)
    location = table_location(spark, table)
    target = f"{location}/{BATCH_COLUMN}={tag}"
    if not path_exists(spark, target):
        given = {c.lower() for c in df.columns}
        columns = [(F.col(_quoted(f.name)) if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in spark.table(table).schema if f.name != BATCH_COLUMN]
        # REBALANCE lets adaptive execution write files of the advisory size instead of one small file
        # per input task (a micro-batch of many small landing files would otherwise stay many small files).
        staging = f"{location}/_staging-{uuid.uuid4().hex}"
        rows = df.select(*columns)
        rows = rows.hint("rebalance", cluster_by).sortWithinPartitions(cluster_by) if cluster_by else rows.hint("rebalance")
        rows.write.parquet(staging)
        move_path(spark, staging, target)
    _add_partition(spark, table, tag)
    spark.catalog.refreshTable(table)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def batch_tags(spark: SparkSession, table: str) -> list[str]:
    """Partition tags present in a layer table (one per micro-batch written)."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return sorted(r[0].split("=", 1)[1] for r in rows)


def merge_small_files(spark: SparkSession, table: str, file_bytes: int = 128 << 20, order_by: tuple[str, ...] = ()) -> int:
    """Merge the partitions of a layer table whose files are small into files of about `file_bytes`; returns how many.

    Run it while nothing writes to the table. Batch reads find the merged files
    through the catalog. Streams list the table's own folder, which keeps the
    files as their micro-batches wrote them: a stream goes on from its
    checkpoint, reads nothing twice and misses nothing, however far behind it
    is. A retention job may remove those files once every stream has read them.

    All rows keep their values, but ``ingest_batch`` becomes the last of the
    merged partitions. Rows of like `order_by` values lie together. With fewer
    than two small files there is nothing to do.
    """
    _finish_replacement(spark, table)
    rows = spark.table(table)
    files = rows.select(BATCH_COLUMN, "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy(BATCH_COLUMN).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    # One row per micro-batch since the last merge.
    small = sizes.where(F.col("bytes") < F.col("files") * (file_bytes / 2)).orderBy(BATCH_COLUMN).collect()
    if sum(r.files for r in small) < 2:
        return 0
    tags = [r[BATCH_COLUMN] for r in small]
    parts = -(-sum(r.bytes for r in small) // file_bytes)
    chosen = rows.where(F.col(BATCH_COLUMN).isin(tags)).drop(BATCH_COLUMN)
    spread = chosen.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by) if order_by else chosen.repartition(parts)
    replace_partitions(spark, table, tags, spread)
    return len(tags)


def delete_rows(spark: SparkSession, table: str, gone: DataFrame, order_by: str | None = None) -> int:
    """Delete the rows of a layer table that match `gone` in all of its columns (null equal to null).

    Only partitions that hold such rows are written again; returns how many.
    As with merged files, batch reads find the new files through the catalog,
    and streams still find the rows as their micro-batches wrote them.
    """
    _finish_replacement(spark, table)
    rows = spark.table(table)
    keys = gone.distinct().select(*[F.col(c).alias(f"gone_{c}") for c in gone.columns])
    same = [F.col(c).eqNullSafe(F.col(f"gone_{c}")) for c in gone.columns]
    tags = [r[0] for r in rows.join(keys, same, "left_semi").select(BATCH_COLUMN).distinct().orderBy(BATCH_COLUMN).collect()]
    if tags:
        left = rows.where(F.col(BATCH_COLUMN).isin(tags)).join(keys, same, "left_anti").drop(BATCH_COLUMN)
        replace_partitions(spark, table, tags, left.hint("rebalance", order_by).sortWithinPartitions(order_by) if order_by else left.hint("rebalance"))
    return len(tags)


def _finish_replacement(spark: SparkSession, table: str) -> None:
    """Complete a replacement that was stopped while it switched partitions."""
    home = table_location(spark, table) + MERGED
    earlier = child_names(spark, home)
    if earlier:
        _point_to_merge(spark, table, f"{home}/{max(earlier)}")
    spark.catalog.refreshTable(table)


def replace_partitions(spark: SparkSession, table: str, tags: list[str], rows: DataFrame) -> None:
    """Let `rows`, written beside the table's folder, stand for all rows of the given partitions."""
    home = table_location(spark, table) + MERGED
    staging, merge = f"{home}-staging/{uuid.uuid4().hex}", f"{home}/{time.time_ns():020d}"
    rows.write.parquet(f"{staging}/rows")
    spark.createDataFrame([(tag,) for tag in tags], "tag string").coalesce(1).write.text(f"{staging}/tags")
    make_path(spark, f"{staging}/none")
    make_path(spark, home)
    move_path(spark, staging, merge)
    _point_to_merge(spark, table, merge)


def _point_to_merge(spark: SparkSession, table: str, merge: str) -> None:
    """Let the last merged partition stand for all of them; repeating it changes nothing."""
    *others, last = sorted(r[0] for r in spark.read.text(f"{merge}/tags").collect())
    for tag, folder in [*((tag, "none") for tag in others), (last, "rows")]:
        spark.sql(f"ALTER TABLE {table} PARTITION ({BATCH_COLUMN} = '{tag}') SET LOCATION '{merge}/{folder}'")
    spark.catalog.refreshTable(table)
