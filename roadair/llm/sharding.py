"""Assign documents to shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until the table is full,
so each owns nearly the same number of slots, and adding or removing a shard
moves few documents. A document's hash picks its slot. The table has a fixed
size, so every task can hold it and placing a document takes one look-up.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime well above a hundred times the usual number of shards, which keeps shards within about 1% of each other.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Position in ``shards`` of the owner of each slot; ``size`` is a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need different names, at least one and no more than the table has slots")
    places = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    skips = [1 + xxhash.xxh64_intdigest(name, 2) % (size - 1) for name in shards]
    owners, left = [-1] * size, size
    while True:
        for shard, skip in enumerate(skips):
            while owners[places[shard]] >= 0:
                places[shard] = (places[shard] + skip) % size
            owners[places[shard]] = shard
            left -= 1
            if not left:
                return owners


def slot_of(keys: list[Column], size: int = TABLE_SIZE, seed: int = 3) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(size)).cast("int")


def assign_shards(docs: DataFrame, shards: list[str], doc_id: str = "doc_id", text: str = "text",
                  column: str = "shard", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the name of each document's shard in ``column``, replacing a column of that name.

    A document is placed by its id, so that it stays put when its text changes;
    documents without an id are spread by their text. Rows that share an id share a shard.
    """
    table = docs.sparkSession.createDataFrame([(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))],
                                              "slot int, name string")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != column.lower()]
    slot = F.when(F.col(doc_id).isNotNull(), slot_of([F.col(doc_id)], size)).otherwise(slot_of([F.lit(None), F.col(text)], size))
    placed = docs.select(F.struct(*kept).alias("row"), slot.alias("slot"))
    return placed.join(F.broadcast(table), "slot", "left").select("row.*", F.col("name").alias(column))


def write_shards(docs: DataFrame, path: str, column: str = "shard", parts: int = 1) -> None:
    """Write a folder per shard below ``path``, each by ``parts`` tasks."""
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(parts))
    docs.repartition(F.col(column), salt).write.partitionBy(column).parquet(path)
