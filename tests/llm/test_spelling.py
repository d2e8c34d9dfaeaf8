"""Spelling variants against a search over all pairs of words. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from roadair.llm.spelling import spelling_variants


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(texts, shortest, least, dominance):
    lowered = [re.sub("[A-Z]", lambda m: m.group().lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= dominance * counts[w]:
            forms[w] = best
    def root(w):
        return root(forms[w]) if w in forms else w
    return {(w, forms.get(w), root(w), n, len(near[w]), counts[forms[w]] if w in forms else None) for w, n in counts.items()}


def _texts(seed):
    """Words of few different letters, so that most have near words, and repeated letters that can be deleted in several places."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aabé") for _ in range(rng.randint(7, 10))) for _ in range(250)]
    texts = []
    for k in range(60):
        chosen = [words[min(int(rng.expovariate(0.03)), 249)] for _ in range(60)]
        texts.append((" " if k % 2 else "-7\n").join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in chosen))
    return texts


@pytest.mark.parametrize("index_words, most_words", [(10_000, 10_000), (40, 10_000), (60, 25)])
def test_variants_equal_a_search_over_all_pairs(spark, index_words, most_words):
    texts = _texts(index_words) + [None, "", "short words only", "x" * 3000 + " " + "x" * 3000 + " " + "x" * 2999 + "y", "x" * 2999 + "y"]
    docs = spark.createDataFrame([(t, "z") for t in texts], "text string, word string").repartition(3)
    found = spelling_variants(docs, dominance=3, index_words=index_words, most_words=most_words)
    assert {tuple(r) for r in found.collect()} == _expected(texts, 7, 2, 3)


def test_forms_lead_to_the_last_one(spark):
    text = " ".join(["abcdefgh"] * 1000 + ["abcdefgx"] * 100 + ["abcdefyx"] * 10 + ["abcdezyx"])
    docs = spark.createDataFrame([(text,)], "text string")
    found = {r.word: r for r in spelling_variants(docs, least=1).collect()}
    assert found["abcdezyx"].root == "abcdefgh" and found["abcdezyx"].form == "abcdefyx"
    assert found["abcdefgh"].root == "abcdefgh" and found["abcdefgh"].form is None


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("1234567 ...",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.where("false")).count() == 0
