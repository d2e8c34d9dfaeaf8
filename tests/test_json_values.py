"""Values kept beside their row, and field types, against plain JSON. All lines are made up for the tests."""

import json
import os
import time
from roadair.sources.layout import Layout
from roadair.streaming.bronze import RESCUED, run_bronze

LINES = [
    '{"sensor_id": "S1", "Sensor_ID": "x", "n": 12.50, "big": 1e2, "gone": null, "b": true}',
    '{"n": 1, "n": 2, "deep": {"lat": 1.50, "s": "a b"}, "list": [1, 2], "text": "\\u00e9 \\" }"}',
    '{"sensor_id": null}', '{}', '{"n": 3} {"n": 4}', 'junk', '[1]', '{"": "", "a.b": "c"}',
]


def test_rescued_values_lie_beside_their_row(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/1.json", "w", encoding="utf-8") as out:
        out.write("\n\n".join(LINES))
    layout = Layout(root=f"{scratch}/wh", prefix=f"rescued_{time.time_ns()}_")
    run_bronze(spark, layout, f"{scratch}/landing", rescue=True)
    rows = {r.line_no: r for r in spark.table(layout.bronze_table).collect()}
    assert sorted(rows) == [1, 3, 5, 7, 9, 11, 13, 15]
    assert rows[1].sensor_id == "S1" and rows[1][RESCUED]["Sensor_ID"] == "x"
    assert rows[9][RESCUED] is None and rows[9]._corrupt_record == LINES[4]
