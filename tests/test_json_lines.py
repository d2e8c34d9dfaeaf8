"""Which landing lines count as one JSON object: the same answer as Python's json module (lines made up)."""

import json

from roadair.sources.landing import parse_lines

LINES = ['{"sensor_id": "a"}', '{"sensor_id": "a"} junk', '{"a":1} {"b":2}', '{"a":1}{"b":2}', '{"a":1},',
         "{'sensor_id': 'x'}", '{"loc": {"lat": 1}, "sensor_id": "n"}', '{"loc": {"lat": 1}} x', '42', '"s"',
         '[{"a":1}]', 'null', '{"a": NaN}', '{"sensor_id": "e\\u00e9"}  ', '  {"x": [1, {"y": 2}]}', '{"a":1}}',
         '{"a": "}"}', '{"a": "} x"}', '{"a":1} // c', '{"sensor_id": "x", "sensor_id": "y"}']


def _refuse(constant):
    raise ValueError(f"{constant} is not JSON")


def _is_object(line):
    try:
        return isinstance(json.loads(line, parse_constant=_refuse), dict)
    except ValueError:
        return False


def test_object_lines_match_json_module(spark):
    df = spark.createDataFrame([(line, line) for line in LINES], "src string, line string")
    rows = parse_lines(df).collect()
    got = {r.src: r._corrupt_record is None for r in rows}
    assert got == {line: _is_object(line) for line in LINES}
    last = {r.src: r.sensor_id for r in rows}
    assert last['{"sensor_id": "x", "sensor_id": "y"}'] == "y"
    assert all(r._corrupt_record == r.src for r in rows if not got[r.src])


def test_numbers_keep_their_text(spark):
    numbers = ["12.50", "1e2", "-0", "0.0001", "12345678.9", "100.0", "7", "-3.25", "123456789012345678901", "0.12345678901234567890"]
    lines = [f'{{"sensor_id": "n 1.50, 2.0", "vehicle_count": {n}, "timestamp": {{"at": [{n}, "x 1.0"]}}}}' for n in numbers]
    rows = parse_lines(spark.createDataFrame(list(zip(numbers, lines)), "n string, line string")).collect()
    assert {r.n: r.vehicle_count for r in rows} == {n: n for n in numbers}
    assert {r.n: r.timestamp for r in rows} == {n: f'{{"at":[{n},"x 1.0"]}}' for n in numbers}
    assert {r.sensor_id for r in rows} == {"n 1.50, 2.0"}
