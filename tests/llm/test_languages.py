"""Language identification on held-out texts and odd rows. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from roadair.llm.languages import PIECE_BYTES, duels, identified, train_languages

SYLLABLES = {
    "de": "sch ung keit ein der und ber zu ch ge ü", "en": "th ing ly ed wh er on sh ea tion ou",
    "fr": "eau oux ique des é ère ou tion ment qu", "es": "ción ado ll que ar os ña mente la y",
    "ja": "あ い う え お か",
}


def _text(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(k, _text(rng, lang, rng.randint(8, 60)), lang, "x") for k in range(400) for lang in SYLLABLES]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, _text string").repartition(4)


def test_duels_follow_the_families():
    assert duels(["de", "en", "es", "fr", "ja"]) == [
        ("*germanic", "*ja"), ("*germanic", "*romance"), ("*ja", "*romance"), ("de", "en"), ("es", "fr")]


def test_held_out_texts_get_their_language(spark, docs):
    model = train_languages(docs.where("doc_id % 4 != 2"), per_language=150)
    found = identified(docs.where("doc_id % 4 = 2"), model, {"lang": F.col("lang")}).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark, docs):
    model = train_languages(docs, per_language=60)
    rng = random.Random(4)
    long = _text(rng, "de", PIECE_BYTES // 4)
    rows = [(1, None), (2, ""), (3, "12 + 3 = ?!"), (4, long), (5, "\n\n" + _text(rng, "es", 30)), (5, _text(rng, "fr", 30)), (None, _text(rng, "en", 30))]
    given = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = [(r.doc_id, r.lang_pred) for r in identified(given, model, {"doc_id": F.col("doc_id")}).collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (5, "es"), (5, "fr"), (None, "en")]
    assert identified(given.where("false"), model, {"doc_id": F.col("doc_id")}).count() == 0


def test_few_or_no_labels(spark, docs):
    none = train_languages(docs.where("false"))
    assert {(r.lang_pred, r.score) for r in identified(docs, none, {}).collect()} == {("und", 0.0)}
    one = train_languages(docs.withColumn("lang", F.when(F.col("lang") == "de", "de")))
    assert {r.lang_pred for r in identified(docs, one, {}).collect()} == {"de"}
