"""Carry further measures of newer sensors from the landing files through bronze and silver into gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadair.operators.gold import gold_view_sql
from roadair.sources.layout import Layout, ensure_columns, ensure_layers
from roadair.streaming.bronze import bronze_fields, prepare_bronze, run_bronze, save_fields
from roadair.streaming.silver import prepare_silver, run_silver


def add_measures(spark: SparkSession, layout: Layout, measures: list[str]) -> None:
    """Give bronze a text column and silver a DOUBLE column for each measure; rows already written read them as NULL."""
    prepare_bronze(spark, layout)
    prepare_silver(spark, layout)
    for table, kind in ((layout.bronze_table, "STRING"), (layout.silver_table, "DOUBLE")):
        ensure_columns(spark, table, dict.fromkeys(measures, kind))
    save_fields(spark, layout, bronze_fields(spark, layout))


def run_with_measures(spark: SparkSession, layout: Layout, landing_root: str, measures: list[str]) -> DataFrame:
    """Landing to bronze, bronze to silver and the gold view, with the mean of each measure as ``avg_<measure>``.

    Measures are read like speeds: text that is no finite number is NULL and
    drops no row.
    """
    add_measures(spark, layout, measures)
    run_bronze(spark, layout, landing_root)
    run_silver(spark, layout, measures=measures)
    ensure_layers(spark, layout, ("gold",))
    spark.sql(f"CREATE OR REPLACE VIEW {layout.gold_view} AS\n{gold_view_sql(layout.silver_table, means=measures)}")
    return spark.table(layout.gold_view)
