"""Landing files to bronze, each moved to an archive once bronze holds it.

A file stream remembers every path it ever read and lists the whole landing
folder each time. Here a run claims what the folder holds by moving it aside,
ingests the claimed files, and then moves them into the archive. So a run lists
and keeps in memory only new files, however long the history. Whether a path
was ingested before is answered by an index of paths, of which only the parts
that the new paths fall into are read.

Claims and archived runs bear the name of the micro-batch that bronze gets from
them. A run that stops half-way leaves its claim, and the next run finishes it;
nothing is written twice. Moving must be a rename, as on HDFS.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roadair.sources.files import list_files
from roadair.sources.landing import lines_of_files, parse_lines
from roadair.sources.layout import Layout, append_batch, child_names, make_path, move_path
from roadair.sources.seen import SeenKeys, by_hash
from roadair.streaming.bronze import bronze_fields, prepare_bronze


def known_paths(layout: Layout) -> SeenKeys:
    return SeenKeys(f"{layout.root}/_index/landing_paths", ["source_path"], by_hash("source_path"))


def claims_folder(layout: Layout) -> str:
    return f"{layout.root}/_claimed"


def ingest_folder(spark: SparkSession, layout: Layout, folder: str, tag: str) -> None:
    """Append the files of a folder to bronze as micro-batch ``tag``, but for paths that another micro-batch brought.

    Files without a line are known from then on, too. Repeating it changes nothing.
    """
    known = known_paths(layout)
    new = known.unseen(list_files(spark, folder), tag).persist()
    rows = parse_lines(lines_of_files(new), bronze_fields(spark, layout)).withColumn("ingested_at", F.current_timestamp())
    append_batch(rows, layout.bronze_table, tag)
    known.add(new, tag)
    new.unpersist()


def run_archived_bronze(spark: SparkSession, layout: Layout, landing_root: str, archive_root: str) -> list[str]:
    """Ingest the files that the landing folder holds and move them to the archive; returns the micro-batches written.

    A path that was ingested once is never read again; a file that arrives under
    such a path is archived beside the new ones. Files that land while a run
    works stay for the next one.
    """
    prepare_bronze(spark, layout)
    claims = claims_folder(layout)
    names = child_names(spark, landing_root)
    if names:
        claim = f"{claims}/a{time.time_ns():020d}"
        make_path(spark, claim)
        for name in names:
            move_path(spark, f"{landing_root}/{name}", f"{claim}/{name}")
    make_path(spark, archive_root)
    done = []
    for tag in sorted(child_names(spark, claims)):
        ingest_folder(spark, layout, f"{claims}/{tag}", tag)
        move_path(spark, f"{claims}/{tag}", f"{archive_root}/{tag}")
        done.append(tag)
    return done


def replay_archive(spark: SparkSession, layout: Layout, archive_root: str) -> None:
    """Fill a new bronze table from the archive, run by run, as the landing folder once filled the old one."""
    prepare_bronze(spark, layout)
    for tag in sorted(child_names(spark, archive_root)):
        ingest_folder(spark, layout, f"{archive_root}/{tag}", tag)
