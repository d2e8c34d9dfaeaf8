"""The silver rules written as SQL equal the DataFrame form, in batch and over a stream."""

from collections import Counter

from roadair.operators.silver import SILVER_COLUMNS, clean_readings, silver_select_sql
from roadair.plans import pipeline_jobs
from roadair.sources import tables


def _bag(df):
    return Counter(tuple(r) for r in df.drop("processed_at").collect())


def test_sql_equals_dataframe(spark, data_root):
    for sf in ("sf0.01", "odd"):
        readings = tables.readings(spark, f"{data_root}/{sf}")
        readings.createOrReplaceTempView("readings_for_sql")
        assert _bag(spark.sql(silver_select_sql("readings_for_sql"))) == _bag(clean_readings(readings)), sf


def test_sql_over_stream(spark, sf0001):
    got = pipeline_jobs.silver_stream_sql(spark, sf0001)
    assert got.columns == SILVER_COLUMNS
    assert _bag(got) == _bag(clean_readings(tables.readings(spark, sf0001)))
