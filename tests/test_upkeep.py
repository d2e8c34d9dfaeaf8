"""Corrected, archived and cleaned-up layers, on small landing folders that the tests write. All readings are made up."""

import json
import os
import time
from collections import Counter

import pytest
from roadair.sources.layout import BATCH_COLUMN, Layout
from roadair.streaming.archive import replay_archive, run_archived_bronze


def reading(sensor, minute, count, co2=400, day=10):
    return json.dumps({"sensor_id": sensor, "timestamp": f"2025-03-{day}T10:{minute:02d}:00.000Z", "vehicle_count": count,
                       "average_speed_kmh": 50.5, "co2_level_ppm": co2})


@pytest.fixture()
def layout(scratch):
    return Layout(root=f"{scratch}/wh", prefix=f"upkeep_{time.time_ns()}_")


def write(root, version, files):
    """Files modified at second `version` of some day."""
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines))
        os.utime(path, (1_741_600_000 + version,) * 2)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_archived_files_are_read_once(spark, layout, scratch):
    landing, archive = f"{scratch}/landing", f"{scratch}/archive"
    write(landing, 1, {"a/1.json": [reading("S1", 1, 5)], "a/empty.json": [], "2.json": [reading("S2", 1, 7), "junk"]})
    (first,) = run_archived_bronze(spark, layout, landing, archive)
    assert os.listdir(landing) == []
    write(landing, 2, {"a/1.json": [reading("S1", 1, 99)], "a/empty.json": [reading("S1", 1, 98)], "a/3.json": [reading("S3", 1, 8)]})
    (second,) = run_archived_bronze(spark, layout, landing, archive)
    rows = {(r.source_path, r[BATCH_COLUMN], r.vehicle_count) for r in spark.table(layout.bronze_table).collect()}
    assert rows == {("a/1.json", first, "5"), ("2.json", first, "7"), ("2.json", first, None), ("a/3.json", second, "8")}
    assert run_archived_bronze(spark, layout, landing, archive) == []
    assert sorted(os.listdir(archive)) == [first, second]

    other = Layout(root=f"{scratch}/replayed", prefix=f"{layout.prefix}replayed_")
    replay_archive(spark, other, archive)
    columns = ["source_path", "sensor_id", "vehicle_count", "_corrupt_record", BATCH_COLUMN]
    assert bag(spark.table(other.bronze_table).select(*columns)) == bag(spark.table(layout.bronze_table).select(*columns))


def test_a_claim_left_by_a_stopped_run_is_finished(spark, layout, scratch):
    landing, archive = f"{scratch}/landing", f"{scratch}/archive"
    write(f"{layout.root}/_claimed/a00000000000000000001", 1, {"x/1.json": [reading("S1", 1, 5)]})
    write(landing, 1, {"x/1.json": [reading("S1", 1, 6)], "x/2.json": [reading("S1", 1, 7)]})
    assert len(run_archived_bronze(spark, layout, landing, archive)) == 2
    assert sorted(r.vehicle_count for r in spark.table(layout.bronze_table).collect()) == ["5", "7"]
