"""Physical plans: Python stays out, gold shuffles once, filters and column pruning reach the scan."""

import re
from roadair.operators.silver import clean_readings
from roadair.plans import jobs
from roadair.plans.pipeline_jobs import fresh_layout
from roadair.sources import tables


def _plan(spark, df):
    utils = spark.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def _exchanges(plan):
    """Shuffles by key; a round-robin spread of single-split input is not counted."""
    return len(re.findall(r"^Arguments: hashpartitioning\(", plan, flags=re.M))


def test_gold_from_readings_plan(spark, sf0001):
    plan = _plan(spark, jobs.gold_from_readings(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _exchanges(plan) == 1
    assert "PushedFilters: [IsNotNull(sensor_id)]" in plan
    schema = re.search(r"ReadSchema: (.*)", plan).group(1)
    for unused in ("humidity_pct", "source_file", "ingested_at", "_corrupt_record"):
        assert unused not in schema
    # The event time is parsed once per reading, not again inside a pushed-down filter.
    assert plan.count("RLIKE(timestamp") == 1


def test_silver_is_a_narrow_transform(spark, sf0001):
    plan = _plan(spark, clean_readings(tables.readings(spark, sf0001)))
    assert _exchanges(plan) == 0 and "EvalPython" not in plan


def test_reports_stay_in_the_jvm(spark, sf0001):
    for name in ("dashboard_alert_kpis", "gold_daily_city_rollup", "sensor_silence_gaps", "co2_anomaly_readings",
                 "duplicate_readings_report", "bronze_field_profile"):
        plan = _plan(spark, getattr(jobs, name)(spark, sf0001))
        assert "EvalPython" not in plan, name
