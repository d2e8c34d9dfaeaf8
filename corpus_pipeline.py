"""Prepare a training corpus: good documents, without near duplicates and benchmark items, mixed and sharded.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept. ``run`` writes every stage's result as Parquet in the
shared work folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadair.llm.decontamination import drop_contaminated
from roadair.llm.mixing import mix_sources, repetition_rates, tempered_weights
from roadair.llm.quality import keep_good, train_quality
from roadair.llm.queries import SHARDS, table
from roadair.llm.sharding import assign_shards
from roadair.llm.simhash import drop_near_duplicates
from roadair.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return keep_good(docs, train_quality(docs, table(spark, data_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out sources so that their shares follow the square root of their sizes."""
    return mix_sources(docs, repetition_rates(docs, tempered_weights(docs)))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; the documents that remain, each with its ``shard``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
