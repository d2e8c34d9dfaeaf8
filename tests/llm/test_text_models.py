"""Word hashing and the text classifiers. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadair.llm import quality, queries, toxicity, words
from roadair.llm.linear_text import scored
from roadair.llm.words import byte_classes, hashed_words, shingle_hashes

DOCS = "doc_id bigint, text string, score double, row string"


def test_equal_words_hash_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 40)
    texts = ["one two", None, "", "Two one é three", "x" * 100 + " one", " \t", "two"]
    seen, by_hash = {}, {}
    for piece in hashed_words(pa.array(texts), byte_classes("part"), lower=True):
        for h, row in zip(piece.hashes.tolist(), piece.rows.tolist()):
            seen.setdefault(row, []).append(h)
    for row, text in enumerate(texts):
        own = (text or "").lower().split()
        assert len(own) == len(seen.get(row, []))
        for word, h in zip(own, seen.get(row, [])):
            assert by_hash.setdefault(word, h) == h
    assert len(set(by_hash.values())) == len(by_hash)


def test_shingles_stay_within_their_text():
    piece = next(hashed_words(pa.array(["a b c", "a b", "b c a b"]), byte_classes("gap"), lower=False))
    hashes, rows = shingle_hashes(piece, 2)
    assert rows.tolist() == [0, 0, 1, 2, 2, 2]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3


def made_up(insults):
    random.seed(3)
    vocabulary = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(600):
        text = [random.choice(vocabulary) for _ in range(random.randrange(5, 60))]
        if k % 3 == 0:
            text.insert(random.randrange(len(text)), random.choice(insults))
        rows.append((k, " ".join(text), 0.5, "r", int(k % 3 == 0)))
    return rows


def test_toxicity_is_learned_and_odd_rows_get_a_score(spark):
    rows = made_up(["dolt!", "DOLT", "nitwit,", "nitwits"])
    docs = spark.createDataFrame([r[:4] for r in rows] + [(None, None, None, None), (900, "", None, None), (901, "dolt " * 50_000, 0.0, "")], DOCS)
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] < 400] + [(None, 1), (900, None), (901, 7)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    found = scored(docs, model, {"doc_id": F.col("doc_id")}).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    held_out = [(r.score >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in found if r.doc_id and 400 <= r.doc_id < 600]
    assert np.mean(held_out) > 0.97
    assert {r.doc_id: r.score for r in found}[901] > 0.5
    assert len(model.numbers) < 2000


def test_quality_keeps_good_documents_whole(spark):
    good = [(k, f"The river ran past house {k} and on to the sea.", None, "r") for k in range(200)]
    bad = [(k, f"BUY!!! {k} NOW!!! BUY!!! cheap cheap cheap", None, "r") for k in range(200, 400)]
    docs = spark.createDataFrame(good + bad, DOCS)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    kept = quality.keep_good(docs, quality.train_quality(docs, labels))
    assert kept.schema == docs.schema
    assert sorted(tuple(r) for r in kept.collect()) == sorted(good)


@pytest.mark.parametrize("rows", [[], [(1, "a text", None, None)]])
def test_without_labels_every_text_scores_one_half(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r.score for r in scored(docs, model, {"doc_id": F.col("doc_id")}).collect()] == [0.5] * len(rows)


@pytest.mark.parametrize("job, label, recall, precision", [(queries.document_quality, "quality", 0.97, 0.97), (queries.document_toxicity, "toxic", 0.85, 0.95)])
def test_held_out_recall_and_precision(spark, data_root, job, label, recall, precision):
    folder = f"{data_root}/sf0.1"
    found = job(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").where("held_out").groupBy("predicted", label).count().collect()
    counts = {(r[0], r[1]): r[2] for r in found}
    right = counts[1, 1]
    assert right >= recall * (right + counts.get((0, 1), 0)) and right >= precision * (right + counts.get((1, 0), 0))


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(k, f"word{k % 2} text", k, k, k) for k in range(60)], "doc_id bigint, text string, _id int, _label int, _own int")
    model = quality.train_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 quality"))
    assert quality.keep_good(docs, model).columns == docs.columns
