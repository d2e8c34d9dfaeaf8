"""Source mixing, sharding, URL rules and the corpus pipeline. All rows are made up for the tests."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadair.llm import urls
from roadair.llm.mixing import mix_sources, poisson_steps, repetition_rates, tempered_weights
from roadair.llm.sharding import assign_shards, lookup_table, write_shards
from roadair.llm.urls import UrlRule, judge_urls

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 900.0])
def test_steps_are_the_cumulative_poisson_distribution(spark, rate):
    steps = spark.range(1).select(poisson_steps(F.lit(rate))).first()[0]
    total = 0.0
    for k, step in enumerate(steps):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        assert step == pytest.approx(total, abs=1e-9)
    assert steps[-1] == pytest.approx(1, abs=1e-9)


def test_shares_follow_the_weights(spark):
    rows = [(k, f"t{k}", "en", "big" if k % 10 else None, 2) for k in range(20_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("x"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, repetition_rates(docs, weights, total=40_000))
    assert mixed.schema == docs.schema
    found = [tuple(r) for r in mixed.collect()]
    counts = Counter(r[3] for r in found)
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts[None] == pytest.approx(30_000, rel=0.05)
    assert Counter(found) == Counter(tuple(r) for r in mix_sources(docs, repetition_rates(docs, weights, total=40_000)).collect())
    copies = Counter(r[0] for r in found if r[3] is None)
    assert sum(1 for k in range(0, 20_000, 10) if copies[k] == 15) / 2000 == pytest.approx(0.1024, abs=0.03)


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0)], DOCS)
    assert mix_sources(docs, repetition_rates(docs, tempered_weights(docs), total=300)).count() > 100
    assert mix_sources(docs, repetition_rates(docs, tempered_weights(docs).where("false"))).count() == 0
    empty = docs.where("false")
    assert mix_sources(empty, repetition_rates(empty, tempered_weights(empty))).count() == 0


def test_documents_without_an_id_draw_for_themselves(spark):
    docs = spark.createDataFrame([(None, f"text {k}", "en", "a", 1) for k in range(4000)], DOCS)
    copies = Counter(r.text for r in mix_sources(docs, repetition_rates(docs, tempered_weights(docs))).collect())
    assert sum(copies.values()) == pytest.approx(4000, rel=0.1)
    assert (4000 - len(copies)) / 4000 == pytest.approx(math.exp(-1), abs=0.04)


def test_slots_are_even_and_few_move():
    names = [f"s{k}" for k in range(20)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.2 * len(before)
    with pytest.raises(ValueError):
        lookup_table(["a", "a"])


def test_documents_are_spread_and_written_by_shard(spark, scratch):
    docs = spark.createDataFrame([(k if k % 3 else None, f"t{k}", "en", None, 1) for k in range(6000)], DOCS).withColumn("Shard", F.lit(1))
    names = ["a", "b", "c"]
    placed = assign_shards(docs, names)
    assert placed.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    counts = Counter(r.shard for r in placed.select("shard").collect())
    assert set(counts) == set(names) and min(counts.values()) > 1800
    write_shards(placed, f"{scratch}/shards", parts=2)
    assert Counter(r.shard for r in spark.read.parquet(f"{scratch}/shards").select("shard").collect()) == counts
    assert assign_shards(docs.where("false"), names).count() == 0


RULES = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("com", "/fr/", "allow"), UrlRule("com", "/f", "block")]


def test_urls_are_judged_by_the_longest_rule(spark):
    cases = [
        ("https://a.example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("x://b.com/fr/a://c", "b.com", "/fr/a://c", "com/fr/", "allow"),
        ("x://b.com/fr", "b.com", "/fr", "com/f", "block"),
        ("http://w.spam.net/a\nb", "w.spam.net", "/a\nb", None, "block"),
        ("http://spam.net", "spam.net", "", None, "block"),
        ("http://xspam.net/", "xspam.net", "/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("://#f", "", "", None, "allow"), ("http://é.org/" + "p" * 50_000, "é.org", "/" + "p" * 50_000, "org/", "allow"),
    ]
    pages = spark.createDataFrame([(k, c[0], "r") for k, c in enumerate(cases)] + [(None, None, None)], "page_id bigint, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, [UrlRule("Spam.net", "", "block")]).collect()}
    assert found == {k: c[1:] for k, c in enumerate(cases)} | {None: ("", "", None, "allow")}
    assert judge_urls(pages.where("false"), [], []).count() == 0


def test_colliding_digests_are_told_apart_by_text(spark, monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda _: 5)
    table = urls.digest_array(RULES)
    name = urls.publish(spark, table, "collisions")
    from pyspark import SparkFiles
    array = urls.DigestArray(SparkFiles.get(name))
    assert array.longest(["x.org", "b.com", "c.net"], ["/es/", "/fr/1", "/"]) == [("org/", "allow"), ("com/fr/", "allow"), None]


def test_pipeline_keeps_columns_and_adds_the_shard(spark, data_root):
    import corpus_pipeline
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "shard"]
    assert 0 < found.count() and found.join(docs, docs.columns, "left_anti").count() == 0


def test_pipeline_stages_take_empty_and_odd_documents(spark, data_root):
    import corpus_pipeline
    odd = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "x " * 30_000, None, "b", 1)]
    for rows in ([], odd):
        docs = spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS + ", score int, shard int")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, f"{data_root}/sf0.001")
            assert out.columns == docs.columns and out.count() <= 20
        assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/sf0.001").count() == len(rows)
