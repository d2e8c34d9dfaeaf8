"""Intermediate tables in the shared work folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadair.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder, and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
