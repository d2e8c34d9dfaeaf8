"""Folders of very many files, listed and read by tasks.

Spark's file readers first gather the status of every file on the driver, which
limits a folder to what the driver can hold. Here every task walks the names of
the folder and looks up its own share of them, and files are opened by the task
that reads them. Folders may lie on a file system that all machines mount, or
in a store that ``pyarrow.fs`` knows (``hdfs://``, ``s3://`` and others).

As in Spark's readers, names that begin with ``_`` or ``.`` are left out, and
files with an ending such as ``.gz`` are unpacked.
"""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_DDL = "landing_root string, source_path string, file_version timestamp, bytes bigint"
PACKED = r"\.(gz|bz2|zst|lz4)$"
#: Larger files are read in pieces of this size, by several tasks.
PIECE_BYTES = 64 << 20
#: Files looked up at once, and lines or bytes handed on at once.
LOOKED_UP, LINES, LINE_BYTES = 1_000, 10_000, 8 << 20
_LINES_DDL = "source_path string, file_version timestamp, line_no int, line binary"
_MARK = b"\xef\xbb\xbf"


def plain_root(root: str) -> str:
    """A folder's one spelling: local ones without a scheme, none with a slash at the end."""
    return re.sub("^file:/+", "/", root).rstrip("/")


def _hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _children(store: fs.FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Names in a folder, each with whether it is a folder itself."""
    if isinstance(store, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                yield entry.name, entry.is_dir()
    else:
        for info in store.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, info.type == fs.FileType.Directory


def _walk(store: fs.FileSystem, top: str) -> Iterator[str]:
    """Paths of all files below `top`, relative to it."""
    folders = [""]
    while folders:
        folder = folders.pop()
        for name, is_folder in _children(store, f"{top}/{folder}"):
            if not _hidden(name):
                if is_folder:
                    folders.append(f"{folder}{name}/")
                else:
                    yield folder + name


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below `root`: ``landing_root``, ``source_path`` (relative), ``file_version`` (when it was last modified), ``bytes``."""
    root, shares = plain_root(root), 2 * spark.sparkContext.defaultParallelism

    def look_up(batches):
        store, top = fs.FileSystem.from_uri(root)
        for share in (s for batch in batches for s in batch.column(0).to_pylist()):
            own = (p for p in _walk(store, top) if crc32(os.fsencode(p)) % shares == share)
            while paths := list(islice(own, LOOKED_UP)):
                infos = zip(paths, store.get_file_info([f"{top}/{p}" for p in paths]))
                # A file may be gone by now.
                found = [(p, i.mtime_ns // 1_000_000 * 1_000, i.size) for p, i in infos if i.type == fs.FileType.File]
                names, times, sizes = zip(*found) if found else ((), (), ())
                yield pa.record_batch([pa.array([root] * len(found), pa.string()), pa.array(names, pa.string()),
                                       pa.array(times, pa.int64()).cast(pa.timestamp("us", "UTC")), pa.array(sizes, pa.int64())],
                                      ["landing_root", "source_path", "file_version", "bytes"])

    return spark.range(0, shares, 1, shares).mapInArrow(look_up, FILES_DDL)


def _lines_of(store: fs.FileSystem, path: str, start: int | None, piece_bytes: int) -> Iterator[bytes]:
    """Lines of a whole file, or those that begin in the piece at `start`."""
    if start is None:
        with io.BufferedReader(store.open_input_stream(path)) as file:
            yield from file
        return
    with io.BufferedReader(store.open_input_file(path)) as file:
        at = start
        if start:
            file.seek(start - 1)
            at += len(file.readline()) - 1
        while at < start + piece_bytes and (line := file.readline()):
            yield line
            at += len(line)


def _read(numbered: bool, piece_bytes: int):
    def read(batches):
        stores, rows, held = {}, [], 0
        for batch in batches:
            for file in batch.to_pylist():
                root = file["landing_root"]
                store, top = stores.get(root) or stores.setdefault(root, fs.FileSystem.from_uri(root))
                for no, line in enumerate(_lines_of(store, f"{top}/{file['source_path']}", file["start"], piece_bytes), 1):
                    if no == 1 and not numbered and not file["start"]:
                        line = line.removeprefix(_MARK)
                    rows.append((file["source_path"], file["file_version"], no if numbered else None, line.removesuffix(b"\n")))
                    held += len(line)
                    if len(rows) >= LINES or held >= LINE_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)
    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.timestamp("us", "UTC"), pa.int32(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["source_path", "file_version", "line_no", "line"])


def read_lines(files: DataFrame, numbered: bool = False, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Lines (ending at ``\\n`` only) of the files that :func:`list_files` found.

    Columns: ``source_path``, ``file_version``, ``line_no``, ``line``. Line numbers are NULL
    unless `numbered`, for which a file is read by one task, line by line. Otherwise files
    larger than `piece_bytes` are shared out.
    """
    whole = F.lit(numbered) | (F.col("bytes") <= piece_bytes) | F.col("source_path").rlike(PACKED)
    at_each = F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(piece_bytes).cast("bigint"))
    starts = F.when(whole, F.array(F.lit(None).cast("bigint"))).otherwise(at_each)
    pieces = files.where("bytes > 0").select("landing_root", "source_path", "file_version", F.explode(starts).alias("start"))
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    lines = pieces.repartition(tasks, "source_path", "start").mapInArrow(_read(numbered, piece_bytes), _LINES_DDL)
    return lines.withColumn("line", F.col("line").cast("string"))
