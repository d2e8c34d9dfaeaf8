"""Landing folder to bronze to silver to gold, on small landing folders the tests write themselves."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F
from roadair.sources.landing import READING_FIELDS
from roadair.sources.layout import Layout, batch_tags
from roadair.streaming.bronze import bronze_fields, run_bronze
from roadair.streaming.silver import run_silver

# Made-up landing files: one object per file, JSON Lines with blank lines, junk and a truncated line.
FILES = {
    "json_stream/b00/traffic_1_0000001.json":
        '{"sensor_id": "SENSOR_PORTO_02", "timestamp": "2025-03-10T10:00:01.000Z", "vehicle_count": 4, '
        '"average_speed_kmh": 50.5, "co2_level_ppm": 455}',
    "json_stream/b00/traffic_2_0000002.json":
        '{"sensor_id": "sensor_porto_02", "timestamp": "2025-03-10T10:01:00.000Z", "vehicle_count": "3", '
        '"average_speed_kmh": null, "co2_level_ppm": 440, "humidity_pct": 55.5}\n'
        '\n'
        '   \n'
        '{"Sensor_ID": "SENSOR_LISBOA_03", "timestamp": "2025-03-10T10:02:00.000Z", "vehicle_count": 1}\n'
        '{"sensor_id": "SENSOR_LISBOA_03", "timestamp": "2025-03-10T10:02:00.000Z", "vehicle_count": -1, '
        '"location": {"lat": 1.5, "lon": -8.25}}\n'
        '{"sensor_id": "SENSOR_LISBOA_03", "time\n'
        '42\n',
    "json_stream/b01/traffic_3_0000003.json": "",
}


def _write(root, files, mtime=None):
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        tmp = path + ".tmp"
        with open(tmp, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
        os.replace(tmp, path)
        if mtime is not None:
            os.utime(path, (mtime, mtime))


def _expected_bronze(files):
    rows = []
    for rel, body in files.items():
        for line in body.split("\n"):
            if not line.strip():
                continue
            try:
                obj = json.loads(line)
            except ValueError:
                obj = None
            if isinstance(obj, dict):
                vals = []
                for f in READING_FIELDS:
                    v = obj.get(f)
                    vals.append(v if v is None or isinstance(v, str) else json.dumps(v))
                rows.append((rel, *vals, None))
            else:
                rows.append((rel, None, None, None, None, None, line))
    return sorted(rows, key=repr)


def _layout(scratch, name):
    return Layout(root=f"{scratch}/wh", prefix=f"{name}_{int(time.time() * 1000) % 10**9}_")


def test_bronze_matches_plain_json_reading(spark, scratch):
    landing = f"{scratch}/landing"
    _write(landing, FILES)
    layout = _layout(scratch, "ingest")
    run_bronze(spark, layout, landing)
    got = spark.table(layout.bronze_table).select("source_path", *READING_FIELDS, "_corrupt_record").collect()
    assert sorted(map(tuple, got), key=repr) == _expected_bronze(FILES)


def test_idle_rerun_and_overwrite_and_old_files(spark, scratch):
    landing = f"{scratch}/landing"
    _write(landing, FILES)
    layout = _layout(scratch, "resume")
    run_bronze(spark, layout, landing)
    first = spark.table(layout.bronze_table).count()
    run_bronze(spark.newSession(), layout, landing)
    assert spark.table(layout.bronze_table).count() == first
    # Overwrite an ingested path, and land a new file last modified 40 days ago.
    newer = {"json_stream/b00/traffic_1_0000001.json": '{"sensor_id": "CHANGED"}'}
    _write(landing, newer)
    old = {"json_stream/b02/traffic_4_0000004.json": '{"sensor_id": "SENSOR_OLD_01", "vehicle_count": 2}'}
    _write(landing, old, mtime=time.time() - 40 * 86400)
    run_bronze(spark.newSession(), layout, landing)
    bronze = spark.table(layout.bronze_table)
    assert bronze.count() == first + 1
    assert bronze.where("sensor_id = 'CHANGED'").count() == 0
    assert bronze.where("sensor_id = 'SENSOR_OLD_01'").count() == 1


def test_schema_evolution_adds_columns_without_replay(spark, scratch):
    landing = f"{scratch}/landing"
    _write(landing, {"a/one.json": '{"sensor_id": "S", "vehicle_count": 1}'})
    layout = _layout(scratch, "evolve")
    run_bronze(spark, layout, landing, evolve=True)
    assert bronze_fields(spark, layout) == list(READING_FIELDS)
    _write(landing, {"a/two.json": '{"sensor_id": "S", "vehicle_count": 2, "pm25_ugm3": 7, "SENSOR_ID": "x"}'})
    run_bronze(spark.newSession(), layout, landing, evolve=True)
    assert bronze_fields(spark, layout) == [*READING_FIELDS, "pm25_ugm3"]
    rows = {r.vehicle_count: r.pm25_ugm3 for r in spark.table(layout.bronze_table).collect()}
    assert rows == {"1": None, "2": "7"}
    assert len(batch_tags(spark, layout.bronze_table)) == 2


def test_strict_silver_fails_on_malformed(spark, scratch):
    _write(f"{scratch}/landing", {"x.json": '{"sensor_id": "S", "timestamp": "2025-03-10T10:00:00Z", '
                                            '"vehicle_count": "abc"}'})
    layout = _layout(scratch, "strict")
    run_bronze(spark, layout, f"{scratch}/landing")
    with pytest.raises(Exception):
        run_silver(spark, layout, strict=True)


def test_partitioned_silver_prunes_by_date(spark, sf0001):
    from roadair.plans import jobs, pipeline_jobs
    silver = jobs.silver_from_readings(spark, sf0001)
    name = pipeline_jobs.write_silver_by_date(spark, silver, pipeline_jobs.fresh_layout(spark, "by_date"))
    table = spark.table(name)
    parts = {r.event_date: r.n for r in table.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(parts.values()) == silver.count() and None in parts
    day = sorted(d for d in parts if d is not None)[0]
    one = table.where(F.col("event_date") == F.lit(day))
    assert one.count() == parts[day]
    assert "PartitionFilters: [isnotnull(event_date" in one._jdf.queryExecution().executedPlan().toString()
