"""Streaming gold with allowed lateness against a direct file-by-file replay in plain Python."""

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from roadair.operators.silver import clean_readings
from roadair.plans import pipeline_jobs
from roadair.sources import tables

LATE = dt.timedelta(minutes=10)
FIVE = dt.timedelta(minutes=5)


def _replay(rows):
    """rows: (ingested_at, source_file, sensor_id, ts, vehicles, speed, co2), silver rules already applied."""
    steps = defaultdict(list)
    for r in rows:
        steps[(r[0], r[1])].append(r)
    seen_max, windows, closer = None, {}, {}
    for key in sorted(steps):
        wm = None if seen_max is None else seen_max - LATE
        for r in steps[key]:
            start = dt.datetime.fromtimestamp((int(r[3].timestamp()) // 300) * 300, dt.timezone.utc)
            if wm is not None and start + FIVE <= wm:
                continue
            windows.setdefault((r[2], start), []).append(r)
        step_max = max(r[3] for r in steps[key])
        seen_max = step_max if seen_max is None else max(seen_max, step_max)
        for w in windows:
            if w not in closer and w[1] + FIVE <= seen_max - LATE:
                closer[w] = key[1]
    out = {}
    for (sensor, start), rs in windows.items():
        if start + FIVE > seen_max - LATE:
            continue
        speeds = [Decimal(repr(r[5])) for r in rs if r[5] is not None]
        co2 = [r[6] for r in rs if r[6] is not None]
        mean_speed = (float((sum(speeds) / len(speeds)).quantize(Decimal("0.1"), ROUND_HALF_UP))
                      if speeds else None)
        mean_co2 = (float((Decimal(sum(co2)) / len(co2)).quantize(Decimal("1"), ROUND_HALF_UP)) if co2 else None)
        alert = 1 if co2 and sum(co2) > 450 * len(co2) else 0
        out[(sensor, start.replace(tzinfo=None))] = (sum(r[4] for r in rs), mean_speed, mean_co2, alert,
                                                     closer[(sensor, start)])
    return out


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    silver = clean_readings(tables.readings(spark, sf0001), keep=("ingested_at", "source_file"))
    rows = (silver.where(F.col("event_timestamp").isNotNull())
            .select("ingested_at", "source_file", "sensor_id", "event_timestamp", "vehicle_count",
                    "average_speed_kmh", "co2_level_ppm").collect())
    utc = dt.timezone.utc
    return _replay([(r[0], r[1], r[2], r[3].replace(tzinfo=utc) if r[3].tzinfo is None else r[3], *r[4:])
                    for r in rows])


def test_streaming_gold_matches_replay(spark, sf0001, expected):
    got = {(r.sensor_id, r.window_start.replace(tzinfo=None)):
           (r.total_vehicles, r.avg_speed_kmh, r.avg_co2_level, r.is_critical_co2_alert)
           for r in pipeline_jobs.gold_streaming_watermark(spark, sf0001).collect()}
    assert got == {k: v[:4] for k, v in expected.items()}


def test_alert_feed_names_closing_file(spark, sf0001, expected):
    got = {(r.sensor_id, r.window_start.replace(tzinfo=None)): r.emitted_by
           for r in pipeline_jobs.streaming_alert_feed(spark, sf0001).collect()}
    want = {k: v[4] for k, v in expected.items() if v[3] == 1}
    assert got == want


def test_same_result_over_several_micro_batches(spark, sf0001, expected, scratch):
    import os

    from roadair.plans.pipeline_jobs import fresh_layout
    from roadair.streaming.watermark import gold_stream_table, run_watermarked_gold
    readings = tables.readings(spark, sf0001)
    cuts = list(readings.selectExpr("percentile_approx(ingested_at, array(0.25, 0.5, 0.75))").first()[0])
    bounds = [None, *cuts, None]
    folder = f"{scratch}/readings"
    for i in range(len(bounds) - 1):
        part = readings
        if bounds[i] is not None:
            part = part.where(F.col("ingested_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("ingested_at") < F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{scratch}/part{i}")
        src = [f for f in os.listdir(f"{scratch}/part{i}") if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.replace(f"{scratch}/part{i}/{src}", f"{folder}/part{i}.parquet")
        os.utime(f"{folder}/part{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    stream = (spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", "1").parquet(folder)
              .withColumnRenamed("source_file", "source_path").withColumn("line_no", F.lit(None).cast("int")))
    layout = fresh_layout(spark, "wm_batches")
    run_watermarked_gold(spark, layout, stream)
    got = {(r.sensor_id, r.window_start.replace(tzinfo=None)):
           (r.total_vehicles, r.avg_speed_kmh, r.avg_co2_level, r.is_critical_co2_alert, r.emitted_by)
           for r in spark.table(gold_stream_table(layout)).collect()}
    assert len(set(spark.table(gold_stream_table(layout)).select("ingest_batch").toPandas().ingest_batch)) > 1
    assert got == expected


def test_spark_watermark_matches_per_file_operator_with_one_file_per_trigger(spark, scratch):
    import os

    from roadair.operators.gold import GOLD_COLUMNS
    from roadair.plans.pipeline_jobs import fresh_layout
    from roadair.sources.landing import read_landing_lines
    from roadair.streaming.bronze import run_bronze
    from roadair.streaming.watermark import (gold_stream_table, native_gold_table, run_watermarked_gold,
                                             start_native_watermarked_gold)
    # Made-up readings in five files landing in order; the fourth holds one reading 40 minutes late.
    files = [
        [("S_A", "2025-03-10T10:00:10Z", 3, 451), ("S_B", "2025-03-10T10:01:00Z", 2, 400)],
        [("S_A", "2025-03-10T10:06:00Z", 1, 460)],
        [("S_A", "2025-03-10T10:17:00Z", 4, 300), ("S_B", "2025-03-10T10:03:00Z", 5, 500)],
        [("S_A", "2025-03-10T09:37:00Z", 9, 700), ("S_B", "2025-03-10T10:29:00Z", 1, 420)],
        [("S_A", "2025-03-10T10:41:00Z", 2, 455)],
    ]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, rows in enumerate(files):
        body = "\n".join(json.dumps({"sensor_id": s, "timestamp": t, "vehicle_count": v, "co2_level_ppm": c})
                         for s, t, v, c in rows)
        path = f"{landing}/f{i}.json"
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    layout = fresh_layout(spark, "native_wm")
    run_bronze(spark, layout, landing)
    stream = (read_landing_lines(spark, landing, streaming=True, max_files_per_trigger=1)
              .withColumn("ingested_at", F.current_timestamp()))
    from roadair.sources.landing import parse_lines
    q = start_native_watermarked_gold(spark, layout, parse_lines(stream))
    q.awaitTermination()
    native = {tuple(r) for r in spark.table(native_gold_table(layout)).select(*GOLD_COLUMNS).collect()}
    # The per-file operator over the same files, each its own step in landing order.
    bronze = spark.table(layout.bronze_table)
    steps = bronze.withColumn("ingested_at", F.timestamp_seconds(
        F.lit(1_700_000_000) + 60 * F.regexp_extract("source_path", r"f(\d)\.json", 1).cast("int")))
    per_file_layout = fresh_layout(spark, "per_file_wm")
    steps.write.parquet(f"{scratch}/steps")
    stream2 = spark.readStream.schema(steps.schema).parquet(f"{scratch}/steps")
    run_watermarked_gold(spark, per_file_layout, stream2)
    per_file = {tuple(r) for r in spark.table(gold_stream_table(per_file_layout)).select(*GOLD_COLUMNS).collect()}
    assert native == per_file
    assert {(r[0], r[1].hour, r[1].minute) for r in native} >= {("S_A", 10, 0), ("S_B", 10, 0)}
    assert not any(r[1].hour == 9 for r in native)
