"""Landing folders are listed and read by tasks: every line once, and nothing per file on the driver. All lines are made up."""

import gzip
import json
import os
from collections import Counter

from roadair.sources.files import list_files, read_lines
from roadair.sources.layout import Layout
from roadair.streaming.bronze import run_bronze

BODIES = {"a/1.json": b"one\ntwo\r\n\n last", "a/b c%20+.json": "é\n\nü\n".encode(), "=x/_k=1/2.json": b"\xef\xbb\xbfmarked\n", "empty.json": b"",
          "long.json": b"".join(b"%d\n" % (n ** 3) for n in range(200)), "p.json.gz": gzip.compress(b"packed\nlines\n")}
HIDDEN = {"_x/3.json": b"no", ".y.json": b"no", "a/4._COPYING_": b"no"}


def _write(root, files):
    for name, body in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.write(body)


def test_every_line_is_read_once(spark, scratch):
    _write(scratch, BODIES | HIDDEN)
    files = list_files(spark, f"file://{scratch}/")
    assert {(r.source_path, r.bytes) for r in files.collect()} == {(n, len(b)) for n, b in BODIES.items()}
    texts = {n: (gzip.decompress(b) if n.endswith("gz") else b).decode().removesuffix("\n") for n, b in BODIES.items() if b}
    want = Counter((n, line) for n, text in texts.items() for line in text.removeprefix("\ufeff").split("\n"))
    for piece_bytes in (1, 7, 64, 1 << 20):
        found = Counter((r.source_path, r.line) for r in read_lines(files, piece_bytes=piece_bytes).collect())
        assert found == want
    numbered = {(r.source_path, r.line_no): r.line for r in read_lines(files, numbered=True, piece_bytes=7).collect()}
    assert numbered == {(n, no): line for n, text in texts.items() for no, line in enumerate(text.split("\n"), 1)}


def test_the_stream_does_not_remember_every_file(spark, scratch):
    layout = Layout(root=f"{scratch}/wh", prefix="many_files_")
    _write(f"{scratch}/landing", {f"{n}.json": b'{"sensor_id": "S"}' for n in range(300)})
    run_bronze(spark, layout, f"{scratch}/landing")
    assert spark.table(layout.bronze_table).select("source_path").distinct().count() == 300
    remembered = spark.read.text(f"{layout.checkpoint('bronze_traffic')}/sources/0").where("value LIKE '{%'").collect()
    assert 0 < len([json.loads(r.value) for r in remembered]) < 20
