"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; documents are near duplicates when theirs differ in
at most ``radius`` bits. Every bit position gets a non-zero vector of
``radius + 1`` bits, and every non-zero vector v makes a mask of the positions
whose vector has odd parity with v. Any ``radius`` positions leave some v
orthogonal to all of them, so two fingerprints within the radius agree under at
least one mask: no pair is missed.

Equal fingerprints are merged before any search, so exact copies cost nothing.
A bucket with more than ``BUCKET_LIMIT`` different fingerprints is dealt out
again by masks over the bits its own mask left free. For a radius of 3 that
leaves at most ``FREE_BITS`` bits free, which bounds a bucket's size however
many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadair.llm.components import components
from roadair.llm.stored import stored

HASH_SEED = 42
BUCKET_LIMIT = 1 << 14
FREE_BITS = 16
_LOWER = bytes(range(256)).lower()
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is set when over half of the shingle hashes have it; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle + 1)
    joined = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in joined), ">u8", runs)
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((by_byte @ _BITS_OF_BYTE) * 2 > runs).tobytes(), "big", signed=True)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Signed 64-bit masks over ``positions``, one of which avoids any ``radius`` of them."""
    vectors = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << p for k, p in enumerate(positions) if (v & (1 + k % vectors)).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def fingerprints(docs: DataFrame, text: str, shingle: int, keep: dict[str, Column]) -> DataFrame:
    """``keep``'s columns of every document and its ``fingerprint``."""
    given = docs.select(*[c.alias(name) for name, c in keep.items()], F.col(text).alias("text"))
    names = [*keep, "fingerprint"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(t.as_py(), shingle) for t in batch.column(len(names) - 1)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], names)

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema[:-1])
    return given.mapInArrow(digest, fields + "fingerprint bigint")


def _forest(prints: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what the fingerprints within ``radius`` of each other connect, one per fingerprint at most."""
    left, right = [], []
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            seed = reached.pop()
            near = np.bitwise_count((rest ^ seed).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), seed))
                right.append(found)
                reached += list(found)
                rest = rest[~near]
    return left, right


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
            left, right = [], []
            for start, end in zip(ends, ends[1:]):
                a, b = _forest(values[start:end], radius)
                left += a
                right += b
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return buckets.mapInArrow(link, "a bigint, b bigint")


def near_links(prints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints whose components are those of all pairs within ``radius``."""
    everywhere = list(range(64))
    masks = covering_masks(everywhere, radius)
    free = [[p for p in everywhere if not mask >> p & 1] for mask in masks]
    finer = [[mask | m for m in covering_masks(positions, radius)] for mask, positions in zip(masks, free)]
    deal = lambda choices: F.posexplode(F.array(*[F.lit(m) for m in choices]))
    keys = prints.select("fingerprint", deal(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"))
    sizes = keys.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keys.join(sizes, ["mask", "key"])
    plain = shared.where(F.col("size") <= bucket_limit).select("fingerprint", "mask", "key")
    again = F.array(*[F.array(*[F.lit(m) for m in row]) for row in finer])
    large = (shared.where(F.col("size") > bucket_limit)
             .select("fingerprint", "mask", F.posexplode(again[F.col("mask")]).alias("part", "bits"))
             .select("fingerprint", (F.col("mask") + len(masks) * (F.col("part") + 1)).alias("mask"),
                     F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key")))
    gathered = plain.union(large).groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("prints"))
    return _links(gathered.where(F.size("prints") > 1).select("prints"), radius)


def _first_of_groups(prints: DataFrame, order: list[str], radius: int) -> DataFrame:
    """For each fingerprint its group and the group's first row, as a struct ``first`` of the ``order`` columns.

    Rows are compared column by column; a null comes after every value.
    """
    ranked = F.struct(*[c for name in order for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name).alias(name))])
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(ranked).alias("first")), "fingerprints-distinct")
    roots = components(near_links(distinct, radius))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group"), "first")
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first"))
    return grouped.drop("first").join(firsts, "group")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``radius`` differing bits. Null and empty texts have fingerprint zero.
    A document with a null id counts as a link and never gives its id, unless
    nothing else is in its group. Repeated rows each keep their row.
    """
    prints = stored(fingerprints(docs, text, shingle, {"id": F.col(doc_id)}), "fingerprints")
    groups = _first_of_groups(prints, ["id"], radius)
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first")["id"].alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, all columns as they are.

    Rows that share id and text count as one document, of which one row stays;
    a null id comes after every other.
    """
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    prints = stored(fingerprints(docs, text, shingle, {"id": F.col(doc_id), "text_key": key}), "fingerprints")
    groups = _first_of_groups(prints, ["id", "text_key"], radius)
    stay = groups.select("group", "first").distinct().select(F.struct("first.id", "first.text_key").alias("stays"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.struct(F.col(doc_id).alias("id"), key.alias("text_key")).alias("own"))
    found = whole.join(stay, F.col("own").eqNullSafe(F.col("stays")))
    once = found.withColumn("copy", F.row_number().over(Window.partitionBy("own").orderBy(F.lit(0))))
    return once.where("copy = 1").select("row.*")
