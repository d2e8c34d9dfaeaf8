"""Gold kept from partial sums, its history, time ranges, the live trend and further measures. Small rows are made up for the tests."""

import datetime as dt
import json
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadair.operators.drift import co2_drift
from roadair.operators.gold import GOLD_COLUMNS, window_metrics
from roadair.operators.silver import SILVER_SCHEMA, clean_readings
from roadair.plans import jobs, pipeline_jobs
from roadair.plans import reference_sql as R
from roadair.plans.measures import run_with_measures
from roadair.plans.periods import compare_periods, gold_between, publish_gold_between
from roadair.sources import tables
from roadair.sources.layout import Layout
from roadair.streaming import history, sums
from roadair.streaming.silver import run_silver, seed_silver
from roadair.streaming.trend import run_live_trend
from tests import compare


@pytest.fixture()
def layout(scratch):
    return Layout(root=f"{scratch}/wh", prefix=f"kept_{time.time_ns()}_")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def silver(spark, rows):
    """Rows of sensor, minute of the day, count, speed and CO2."""
    day = dt.datetime(2025, 3, 10)
    return spark.createDataFrame([(s, None if m is None else day + dt.timedelta(minutes=m), c, v, p, None, day) for s, m, c, v, p in rows], SILVER_SCHEMA)


@pytest.mark.parametrize("speeds, mean", [
    ([50.04999999999999], 50.0), ([50.05], 50.1), ([0.1 + 0.2, -0.05], 0.1), ([1e300, 2.0], 5e299), ([None, float("nan")], None), ([9e15] * 20, 9e15)])
def test_means_are_exact_for_any_number_of_decimals(spark, layout, speeds, mean):
    rows = silver(spark, [("S", 1, 1, v, None) for v in speeds])
    assert window_metrics(rows).first()["avg_speed_kmh"] == mean
    sums.prepare_sums(spark, layout)
    sums.add_sums(spark, layout, rows, "a")
    assert sums.gold_of_grain(spark, layout).first()["avg_speed_kmh"] == mean


def test_sums_too_large_to_be_exact_are_not_left_out(spark, layout):
    sums.prepare_sums(spark, layout)
    sums.add_sums(spark, layout, silver(spark, [("S", 1, 1, 9e15, None)] * 20_000), "large")
    sums.add_sums(spark, layout, silver(spark, [("S", 1, 1, 2.0, None)] * 20_000), "small")
    assert sums.gold_of_grain(spark, layout).first()["avg_speed_kmh"] == pytest.approx(4.5e15)


def test_sums_of_waves_equal_gold(spark, layout, sf001):
    everything = jobs.silver_all(spark, sf001)
    parts = [everything.where(F.pmod(F.xxhash64("sensor_id", "event_timestamp"), F.lit(3)) == k) for k in range(3)]
    sums.prepare_sums(spark, layout)
    for k in (0, 1, 1, 2, 0):
        sums.add_sums(spark, layout, parts[k], f"part{k}")
    want = compare.duck(sf001).execute(R.PARTIAL_SUMS_SQL).df()
    assert compare.diff(sums.gold_of_all_grains(spark, layout).toPandas(), want) is None
    assert sums.merge_sums(spark, layout) == 3
    assert compare.diff(sums.gold_of_all_grains(spark, layout).toPandas(), want) is None
    sums.add_sums(spark, layout, parts[1], "part1")
    fives = sums.gold_of_grain(spark, layout).select("sensor_id", F.col("period_start").alias("window_start"), *history.SHOWN)
    assert bag(fives) == bag(window_metrics(everything).select("sensor_id", "window_start", *history.SHOWN))


def test_sums_follow_the_silver_table(spark, layout):
    for wave in ([("S", 1, 5, 40.0, 400), ("S", None, 9, 1.0, 1)], [("S", 2, 6, 50.0, None), ("T", 70, 1, None, 500)]):
        seed_silver(spark, layout, silver(spark, wave), tag=str(len(wave[0][0]) + wave[0][1]))
        sums.run_sums(spark, layout)
        sums.run_sums(spark, layout)
    found = {(r.sensor_id, r.readings, r.total_vehicles, r.avg_speed_kmh, r.avg_co2_level) for r in sums.gold_of_grain(spark, layout, "1 hour").collect()}
    assert found == {("S", 2, 11, 45.0, 400.0), ("T", 1, 1, None, 500.0)}


def test_history_holds_every_state_of_gold(spark, layout):
    runs = [[("S", 1, 5, 40.0, 400), ("T", 1, 5, 40.0, 400)], [("S", 2, 0, 40.0, 400)], [("S", 3, 1, 40.0, None), ("U", 1, 1, None, None)],
            [("T", None, 1, 1.0, 1)], [("S", 4, 1, 90.0, 900), ("T", 2, 0, None, None)]]
    states = []
    for run, rows in enumerate(runs):
        for _ in range(2):  # a repeated run changes nothing
            history.record_run(spark, layout, silver(spark, rows), run)
        states.append(bag(window_metrics(silver(spark, sum(runs[:run + 1], []))).select(*history.KEYS, *history.SHOWN)))
    found = history.gold_history(spark, layout)
    for run, state in enumerate(states):
        assert bag(history.gold_as_of(spark, layout, run)) == state
        assert bag(found.where(f"first_run <= {run} AND coalesce(last_run, 99) >= {run}").select(*history.KEYS, *history.SHOWN)) == state
    assert {(r.sensor_id, r.first_run, r.last_run) for r in found.collect()} == {("S", 0, 1), ("S", 2, 3), ("S", 4, None), ("T", 0, None), ("U", 2, None)}


def test_period_comparison_matches_reference(spark, sf001):
    got = pipeline_jobs.gold_period_comparison(spark, sf001)
    assert compare.diff(got.toPandas(), compare.duck(sf001).execute(R.PERIOD_COMPARISON_SQL).df()) is None


def test_gold_of_a_time_range(spark, layout):
    seed_silver(spark, layout, silver(spark, [("SENSOR_A_1", m, 1, None, None) for m in range(0, 60, 2)] + [("x", 11, 1, None, None)]))
    publish_gold_between(spark, layout)
    ranged = gold_between(spark, layout, dt.datetime(2025, 3, 10, 0, 10), dt.datetime(2025, 3, 10, 0, 20))
    assert sorted((r.sensor_id, r.window_start.minute, r.total_vehicles) for r in ranged.collect()) == [("SENSOR_A_1", 10, 3), ("SENSOR_A_1", 15, 2), ("x", 10, 1)]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_timestamp,2025-03-10" in plan and "LessThan(event_timestamp,2025-03-10" in plan
    with pytest.raises(Exception, match="range_start is not on a window boundary"):
        gold_between(spark, layout, dt.datetime(2025, 3, 10, 0, 11), dt.datetime(2025, 3, 10, 0, 20)).collect()
    with pytest.raises(ValueError):
        compare_periods(spark, layout, dt.datetime(2025, 3, 10, 0, 1), dt.datetime(2025, 3, 11))
    both = {r.city: r for r in compare_periods(spark, layout, dt.datetime(2025, 3, 10, 0, 30), dt.datetime(2025, 3, 10, 1)).collect()}
    assert (both["A"].windows, both["A"].previous_windows, both["A"].vehicles_ratio) == (6, 6, 1.0)
    assert (both[None].windows, both[None].vehicles_ratio, both[None].alert_share) == (0, 0.0, None)


def test_drift_matches_reference(spark, sf001):
    got = jobs.sensor_co2_drift(spark, sf001).toPandas()
    assert len(got) > 10 and compare.diff(got, compare.duck(sf001).execute(R.CO2_DRIFT_SQL).df(), rel=1e-6) is None


def test_drift_of_a_small_city(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [(f"SENSOR_A_{s}", day + dt.timedelta(days=d), 400.0 + 10 * s + (3 * d if s == 3 else 0)) for d in range(4) for s in (1, 2, 3)]
    rows += [("SENSOR_B_1", day, 1.0), ("SENSOR_B_2", day, 9.0), ("x", day, 5.0), ("SENSOR_A_4", day, 425.0), ("SENSOR_A_5", day, None)]
    found = {r.sensor_id: r for r in co2_drift(spark.createDataFrame(rows, "sensor_id string, hour_start timestamp, avg_co2_level double")).collect()}
    assert set(found) == {f"SENSOR_A_{k}" for k in (1, 2, 3, 4)}
    assert (found["SENSOR_A_4"].hours, found["SENSOR_A_4"].mean_offset, found["SENSOR_A_4"].drift_per_day) == (1, 2.5, None)
    assert (found["SENSOR_A_3"].hours, found["SENSOR_A_3"].mean_offset) == (4, 13.875)
    assert found["SENSOR_A_3"].drift_per_day == pytest.approx(3.75) and found["SENSOR_A_1"].drift_per_day == pytest.approx(0.75)


def _trend_by_brute_force(windows, watermark):
    hours = {}
    for w in windows:
        hours.setdefault(w.window_start.replace(minute=0), []).append(w)
    found = set()
    for hour, members in hours.items():
        if hour + dt.timedelta(hours=1) <= watermark:
            levels = [int(w.avg_co2_level) for w in members if w.avg_co2_level is not None]
            mean = (20 * sum(levels) + len(levels)) // (2 * len(levels)) / 10 if levels else None
            found.add((hour, sum(w.total_vehicles for w in members), mean, len(members), sum(w.is_critical_co2_alert for w in members)))
    return found


def test_live_trend_publishes_closed_hours_once(spark, layout, sf0001, scratch):
    closed = pipeline_jobs.gold_streaming_watermark(spark, sf0001).collect()
    latest = clean_readings(tables.readings(spark, sf0001)).agg(F.max("event_timestamp")).first()[0]
    want = _trend_by_brute_force(closed, latest - dt.timedelta(minutes=10))
    whole = [tuple(r) for r in pipeline_jobs.dashboard_live_trend(spark, sf0001).collect()]
    assert len(want) > 20 and len(whole) == len(want) and set(whole) == want

    readings = tables.readings(spark, sf0001).withColumnRenamed("source_file", "source_path")
    os.makedirs(f"{scratch}/stream")
    cuts = [dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 5, 3), dt.datetime(2025, 3, 5, 3, 30), dt.datetime(2025, 3, 8), dt.datetime(2026, 1, 1)]
    for start, end in zip(cuts, cuts[1:]):
        readings.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end))).coalesce(1).write.mode("append").parquet(f"{scratch}/stream")
        found = run_live_trend(spark, layout, spark.readStream.schema(readings.schema).parquet(f"{scratch}/stream"))
    assert bag(found) == Counter(whole)


def test_new_measures_reach_gold(spark, layout, scratch):
    os.makedirs(f"{scratch}/landing")
    base = {"sensor_id": "S", "timestamp": "2025-03-10T10:00:00Z", "vehicle_count": 1}
    lines = [base | {"noise_db": 50.05}, base | {"noise_db": "61.0", "Noise_DB": 1}, base | {"noise_db": "loud", "humidity_pct": 3}, base]
    with open(f"{scratch}/landing/1.json", "w", encoding="utf-8") as out:
        out.write("\n".join(json.dumps(x) for x in lines))
    old = silver(spark, [("S", 600, 10, 40.0, 400)])
    seed_silver(spark, layout, old)
    gold = run_with_measures(spark, layout, f"{scratch}/landing", ["humidity_pct", "noise_db", "pm25_ugm3"])
    (row,) = gold.collect()
    assert (row.total_vehicles, row.avg_humidity_pct, row.avg_noise_db, row.avg_pm25_ugm3) == (14, 3.0, 55.5, None)
    assert gold.columns == [*GOLD_COLUMNS, "avg_humidity_pct", "avg_noise_db", "avg_pm25_ugm3", "updated_at"]
    run_silver(spark, layout)
    assert gold.count() == 1
