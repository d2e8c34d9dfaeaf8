"""An index of what has been seen, in parts, so that a micro-batch reads only the parts its own rows fall into.

The caller says which part a row belongs to. Times make good parts where copies
share them, since new rows are mostly of the last days; a hash spreads keys
that have no order. What a micro-batch adds to a part is one folder, written
again if the micro-batch is repeated, and never read by that micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.functions.timefmt import utc_day
from roadair.sources.layout import child_names

PART, BATCH = "part", "batch"
HASH_PARTS = 64


def by_hash(*columns: str, parts: int = HASH_PARTS) -> Column:
    """Deal keys out evenly."""
    return F.format_string("h%04d", F.pmod(F.xxhash64(*columns), F.lit(parts)))


def by_day(timestamp: str, *columns: str) -> Column:
    """The UTC day of a time; rows without one are dealt out by a hash of `columns`."""
    return F.coalesce(utc_day(timestamp).cast("string"), by_hash(*columns))


class SeenKeys:
    """Keys of rows seen so far, stored under `path`."""

    def __init__(self, path: str, columns: list[str], part: Column):
        self.path, self.columns, self.part = path, columns, part

    def unseen(self, rows: DataFrame, tag: str) -> DataFrame:
        """Rows whose key no other micro-batch than `tag` has added (null equals null)."""
        spark = rows.sparkSession
        known = self._parts_of(spark, rows)
        if not known:
            return rows
        fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in self.columns)
        seen = (spark.read.schema(f"{fields}, {BATCH} string, {PART} string").option("basePath", self.path)
                .parquet(*[f"{self.path}/{PART}={p}" for p in known]).where(F.col(BATCH) != tag)
                .select(F.col(PART).alias("seen_part"), *[F.col(c).alias(f"seen_{c}") for c in self.columns]))
        same = [F.col("own_part") == F.col("seen_part"), *[F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in self.columns]]
        return rows.withColumn("own_part", self.part).join(seen, same, "left_anti").drop("own_part")

    def _parts_of(self, spark: SparkSession, rows: DataFrame) -> list[str]:
        stored = {n.split("=", 1)[1] for n in child_names(spark, self.path) if n.startswith(f"{PART}=")}
        if not stored:
            return []
        # One name per day or hash part: bounded by the calendar, not by the rows.
        touched = {r[0] for r in rows.select(self.part.alias(PART)).distinct().collect()}
        return sorted(stored & touched)

    def add(self, rows: DataFrame, tag: str) -> None:
        """Remember the keys of `rows` as those of micro-batch `tag`; repeating it changes nothing."""
        keys = rows.select(*self.columns, self.part.alias(PART), F.lit(tag).alias(BATCH)).hint("rebalance", PART)
        (keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART, BATCH).parquet(self.path))
