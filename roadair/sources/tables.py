"""Read the telemetry tables of a data folder (one Parquet dataset per table, ``<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
SILVER_HISTORY = "silver_traffic"
LANDING_FILES = "landing_files"
EVENTS = "events"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Use every core when input arrives in fewer splits than the cluster runs tasks at once.

    A table written as one row group scans as one task, which would leave text
    parsing to a single core; such input is dealt out round-robin first. Large
    tables already scan as many splits and pass through unchanged.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, name)))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings as bronze holds them: every reading field as text, plus file and landing time."""
    return read_table(spark, data_dir, READINGS)


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings appended to silver by earlier runs."""
    return read_table(spark, data_dir, SILVER_HISTORY)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of landing JSON files: path, modification time and body."""
    return read_table(spark, data_dir, LANDING_FILES)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the data folder as a streaming source (a folder of Parquet files, or a single file)."""
    from roadair.sources.layout import _fs_path
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = _fs_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
