"""Exact deduplication over an extendible-hash index kept on shared files.

A text is keyed by 64 bits of its SHA-256 digest. A directory over the leading
key bits says which bucket holds a key; while a bucket holds more texts than
fit, the directory doubles and that bucket splits. Every document sends its
entry to the task that owns its bucket. There equal keys are chained, and the
digests' bytes tell apart the texts that share a key. Documents then look up
their own text in the index.

Copies are counted before they are sent to their owner, so a text repeated by a
third of all documents costs one row per task. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadair.llm.stored import stored
from roadair.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
BUCKET_ENTRIES = 1_000_000
MAX_DEPTH = 40


def normalised(text: Column) -> Column:
    """The text without white space (U+0009 to U+000D and U+0020); null as empty."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.coalesce(text, F.lit(""))


def _leading_bits(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("bigint")


def directory(rows: DataFrame, bucket_entries: int) -> DataFrame:
    """Buckets of the index: ``depth`` leading bits of the key and their value ``prefix``.

    Starts with one bucket and doubles while any holds over about
    ``bucket_entries`` different keys. The counts per prefix stay in Spark; only
    whether any is overfull reaches the driver.
    """
    found, depth = None, 0
    open_keys = rows.select("key")
    while True:
        counts = open_keys.groupBy(_leading_bits(F.col("key"), depth).alias("prefix")).agg(F.approx_count_distinct("key").alias("entries"))
        counts = stored(counts.withColumn("depth", F.lit(depth)), "exact-directory")
        full = counts.where(F.col("entries") > bucket_entries)
        done = depth == MAX_DEPTH or full.isEmpty()
        settled = counts if done else counts.where(F.col("entries") <= bucket_entries)
        found = settled if found is None else found.union(settled)
        if done:
            return found
        open_keys = open_keys.join(full.select("prefix"), _leading_bits(F.col("key"), depth) == F.col("prefix"), "left_semi")
        depth += 1


def _in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Adds the ``bucket`` that holds each row's key."""
    depths = sorted(r.depth for r in buckets.select("depth").distinct().collect()) or [0]  # one number per doubling, at most MAX_DEPTH
    own = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _leading_bits(F.col("key"), d).alias("prefix")) for d in depths]))
    return (rows.select("*", own.alias("at")).select(*rows.columns, "at.*").join(buckets.select("depth", "prefix"), ["depth", "prefix"])
            .select(*rows.columns, F.concat_ws("-", F.col("depth").cast("string"), F.col("prefix").cast("string")).alias("bucket")))


def build_index(rows: DataFrame, path: str) -> DataFrame:
    """Write an entry for every different text to ``path``, one folder per bucket, and read the index back.

    ``rows``: ``id``, ``points`` (code points of the original text), ``digest``,
    ``key`` and ``bucket``. An entry has ``bucket``, ``key``, ``digest``,
    ``keep_id`` and ``group_size``.
    """
    best = F.min(F.struct((-F.col("points")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id")))
    counted = (rows.groupBy("bucket", "key", "digest", F.spark_partition_id().alias("task"))
               .agg(best.alias("best"), F.count("*").alias("copies")).drop("task"))
    # Within a bucket's owner, equal keys lie together and are told apart by the whole digest.
    owned = counted.repartition("bucket").groupBy("bucket", "key", "digest").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    entries = owned.select("key", "digest", F.col("best")["id"].alias("keep_id"), "group_size", "bucket")
    entries.sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path)
    return rows.sparkSession.read.schema(entries.schema).parquet(path)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal when they are the same without white space. Of equal texts
    the one with the most code points stays, then the one with the smallest
    id; a null id comes last. A null text counts as empty. Rows that repeat the
    id that stays are all marked as kept if their texts are equally long.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(doc_id).alias("id"), F.char_length(body).alias("points"),
                              F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"))
                  .withColumn("key", F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("bigint")), "exact-rows")
    placed = _in_buckets(rows, directory(rows, bucket_entries))
    index = build_index(placed, new_run_dir(docs.sparkSession, "exact-index"))
    return placed.join(index, ["bucket", "key", "digest"]).select(
        F.col("id").alias(doc_id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
