"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.llm import quality, toxicity
from roadair.llm.decontamination import contained_items
from roadair.llm.exact import exact_duplicates
from roadair.llm.languages import identified, train_languages
from roadair.llm.licenses import license_notices
from roadair.llm.linear_text import LinearTextModel, scored
from roadair.llm.mixing import mix_sources, repetition_rates, tempered_weights
from roadair.llm.sharding import assign_shards
from roadair.llm.simhash import near_duplicates
from roadair.llm.substrings import remove_repeated_runs
from roadair.llm.urls import UrlRule, judge_urls
from roadair.sources.tables import table_path

SHARDS = [f"shard-{k:03d}" for k in range(64)]
URL_RULES = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"),
             UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block")]
#: Spam sites; each runs under several endings.
BLOCKED_SITES = [UrlRule(f"{site}.example.{end}", "", "block")
                 for site in ("adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm") for end in ("com", "net", "org")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from its id's CRC-32."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def _classified(docs: DataFrame, model: LinearTextModel, held_out: Column, threshold: float) -> DataFrame:
    scores = scored(docs, model, {"doc_id": F.col("doc_id"), "held_out": F.coalesce(held_out, F.lit(False))})
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out from training."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality.train_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return _classified(docs, model, held_out, quality.THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 2 of 4 is held out from training."""
    docs, held_out = table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return _classified(docs, model, held_out, toxicity.THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many documents as there are, mixed so that a source's share follows the square root of its size."""
    docs = table(spark, data_dir, "documents")
    return mix_sources(docs, repetition_rates(docs, tempered_weights(docs)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the text that remains without passages that earlier ones hold."""
    return remove_repeated_runs(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_notices(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the shard it belongs to."""
    return assign_shards(table(spark, data_dir, "documents"), SHARDS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES, BLOCKED_SITES)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from training."""
    docs, held_out = table(spark, data_dir, "documents"), F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return identified(docs, train_languages(docs.where(~held_out)), {"doc_id": F.col("doc_id"), "held_out": held_out})
