"""Judge URLs by rules and a block list kept as sorted digest arrays.

An array file holds the 64-bit xxHash of every entry's text in order, beside
the text itself and its verdict. Executors fetch the file once and map it into
memory, so their workers share its pages. All host endings and path beginnings
of a batch of URLs are looked up together by binary search, and a digest that
is found counts only if the stored text is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.session import new_run_dir
from roadair.sources.layout import _fs_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def digest_array(rules: Iterable[UrlRule]) -> pa.Table:
    """The rules sorted by the digest of host and path; of rules for the same place the last one counts."""
    texts = {rule.host.translate(str.maketrans(UPPER, LOWER)) + "\n" + rule.path: rule for rule in rules}
    entries = sorted((xxhash.xxh64_intdigest(text.encode()), text, rule.verdict) for text, rule in texts.items())
    digests, keys, verdicts = zip(*entries) if entries else ((), (), ())
    lengths = ",".join(str(n) for n in sorted({len(rule.path) for rule in texts.values()}))
    schema = pa.schema([("digest", pa.uint64()), ("key", pa.large_string()), ("verdict", pa.string())], {"path_lengths": lengths})
    return pa.table([pa.array(digests, pa.uint64()), pa.array(keys, pa.large_string()), pa.array(verdicts, pa.string())], schema=schema)


def publish(spark: SparkSession, table: pa.Table, name: str) -> str:
    """Write the array to the shared work folder and have executors fetch it; returns the file's name there."""
    path = new_run_dir(spark, name) + ".arrow"
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    fs, target = _fs_path(spark, path)
    stream = fs.create(target, False)
    stream.write(bytearray(sink.getvalue().to_pybytes()))
    stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


class DigestArray:
    """A published array, mapped into memory."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        self.lengths = [int(n) for n in table.schema.metadata[b"path_lengths"].decode().split(",") if n]
        empty = not table.num_rows
        self.digests = np.empty(0, np.uint64) if empty else table["digest"].chunk(0).to_numpy()
        self.keys, self.verdicts = table["key"], table["verdict"]

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """For each URL the longest fitting entry, as its host and path in one, and its verdict."""
        rows, texts = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            endings = [host]
            while "." in endings[-1]:
                endings.append(endings[-1].split(".", 1)[1])
            for length in self.lengths:
                if length <= len(path):
                    for ending in endings:
                        rows.append(row)
                        texts.append(ending + "\n" + path[:length])
        found: list[tuple[str, str] | None] = [None] * len(hosts)
        if not texts or not len(self.digests):
            return found
        digests = np.fromiter((xxhash.xxh64_intdigest(t.encode()) for t in texts), np.uint64, len(texts))
        places = np.searchsorted(self.digests, digests)
        for k in np.flatnonzero(self.digests[np.minimum(places, len(self.digests) - 1)] == digests):
            place = int(places[k])
            while place < len(self.digests) and self.digests[place] == digests[k]:  # entries whose digests collide
                if self.keys[place].as_py() == texts[k]:
                    text = texts[k].replace("\n", "", 1)
                    if found[rows[k]] is None or len(text) > len(found[rows[k]][0]):
                        found[rows[k]] = text, self.verdicts[place].as_py()
                place += 1
        return found


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], blocked: Iterable[UrlRule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Each page's id, ``host``, ``path``, the ``rule`` that decided or null, and the ``verdict``.

    The longest fitting rule decides. Where none fits, a URL is blocked if the
    block list holds its host or a domain above it (and the path's beginning,
    for entries with a path), and allowed otherwise; so is a null URL.
    """
    host, path = url_parts(F.col(url))
    spark = pages.sparkSession
    given = pages.select(F.col(page_id).alias("page"), host.alias("host"), path.alias("path"))
    files = publish(spark, digest_array(rules), "url-rules"), publish(spark, digest_array(blocked), "url-blocked")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, listed = (DigestArray(SparkFiles.get(name)) for name in files)
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            decided, blocks = own.longest(hosts, paths), listed.longest(hosts, paths)
            names = [d[0] if d else None for d in decided]
            verdicts = [d[1] if d else "block" if b else "allow" for d, b in zip(decided, blocks)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                                             ["page", "host", "path", "rule", "verdict"])

    kind = given.schema["page"].dataType.simpleString()
    return given.mapInArrow(judge, f"page {kind}, host string, path string, rule string, verdict string").withColumnRenamed("page", page_id)
