"""Repeated passages, benchmark items and licence notices. All texts are made up for the tests."""

import random

import pytest

from roadair.llm import substrings
from roadair.llm.decontamination import contained_items, drop_contaminated, exact_shingles, plain_words
from roadair.llm.licenses import TEMPLATES, license_notices
from roadair.llm.queries import repeated_passages, table
from roadair.llm.substrings import remove_repeated_runs, run_hashes, sentences

DOCS = "doc_id bigint, text string, doc string, item int"


def prose(seed, count, stop=9):
    random.seed(seed)
    words = [f"{random.choice('abcdefgh')}{random.randrange(900)}" for _ in range(count)]
    return " ".join(w + "." * (k % stop == stop - 1) for k, w in enumerate(words)) + "."


def test_sentences_make_up_the_text_again():
    for text in ["", "One. Two!  Three?\n\nFour", " lead. x", "no stops " * 50, prose(1, 300), "é. ü.\n", "a" * 5000]:
        assert "".join(sentences(text)) == text
        assert all(len(s.split()) <= 12 for s in sentences(text))


@pytest.mark.parametrize("stop", [4, 9, 17, 26, 200])
def test_passages_are_removed_from_all_but_the_first_document(spark, stop):
    passage = prose(7, 60, stop)
    rows = [(k, f"{prose(100 + k, 80)}\n{passage}\n{prose(200 + k, 80)}") for k in range(6)]
    rows += [(50, prose(50, 200)), (51, None), (52, ""), (53, "Yes. No. Yes. No."), (54, "Yes. No. Yes. No."), (None, prose(60, 40))]
    docs = spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)
    found = {r.doc_id: r for r in remove_repeated_runs(docs).collect()}
    given = dict(rows)
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if r.text != given[i]} == {1, 2, 3, 4, 5}
    for k in range(1, 6):
        assert passage not in found[k].text and found[k].first_ids == [0]
        assert found[k].text.startswith(prose(100 + k, 80)) and found[k].text.endswith(prose(200 + k, 80))
    assert {r.doc_id for r in remove_repeated_runs(docs, changed_only=True).collect()} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("stop", [9, 17, 200])
def test_passages_inside_other_sentences_are_removed(spark, stop):
    passages = [prose(300 + n, 60, stop).rstrip(".") for n in range(20)]
    rows = [(20 * k + n, f"{prose(900 + 20 * k + n, 41 + k)[:-1]} {passage} and {prose(500 + 20 * k + n, 30)}")
            for k in range(4) for n, passage in enumerate(passages)]
    found = {r.doc_id: r.text for r in remove_repeated_runs(spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)).collect()}
    for i, text in rows:
        words = passages[i % 20].split()
        left = sum(" ".join(words[k:k + 5]) in found[i] for k in range(56))
        assert (found[i] == text) if i < 20 else left < 40


@pytest.mark.parametrize("stop", [1, 3])
@pytest.mark.parametrize("mark", [".", "\n", "\n \n"])
def test_passages_of_short_sentences_are_removed_whole(spark, stop, mark):
    passage = prose(7, 60, stop).replace(".", mark)
    mixed = f"{prose(8, 12, 12)} Yes. No. Well."
    rows = [(0, passage), (1, f"{prose(1, 80)}\n{passage}\n{prose(2, 80)}"), (2, passage), (3, mixed), (4, mixed), (5, prose(5, 11, 1)), (6, prose(5, 11, 1))]
    found = {r.doc_id: r.text for r in remove_repeated_runs(spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)).collect()}
    assert found[1].split() == f"{prose(1, 80)} {prose(2, 80)}".split()
    assert found == dict(rows) | {1: found[1], 2: "", 4: ""}


def test_texts_without_an_id_or_under_one_id_are_told_apart(spark):
    known, shared = prose(1, 60), prose(2, 60)
    rows = [(1, known), (None, f"{known}\n{prose(3, 60)}"), (None, prose(4, 120)), (7, f"{known}\n{prose(5, 60)}"), (7, prose(6, 120)),
            (None, f"{shared}\n{prose(8, 60)}"), (None, f"{shared}\n{prose(9, 60)}")]
    found = [(r.doc_id, r.text) for r in remove_repeated_runs(spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)).collect()]
    assert len(found) == len(rows)
    assert {(1, known), (None, prose(3, 60)), (None, prose(4, 120)), (7, prose(5, 60)), (7, prose(6, 120))} <= set(found)
    assert sum(shared in text for _, text in found) == 1
    assert all(any(text.endswith(prose(k, 60)) for _, text in found) for k in (8, 9))


def test_documents_without_repeats_come_back_too(spark, sf0001):
    given = {r.doc_id: r.text for r in table(spark, sf0001, "documents").collect()}
    found = {r.doc_id: r for r in repeated_passages(spark, sf0001).collect()}
    assert found.keys() == given.keys()
    assert {r.removed_sentences > 0 for r in found.values()} == {True, False}
    assert all(r.text == given[i] for i, r in found.items() if not r.removed_sentences)


def test_removal_equals_brute_force(spark, monkeypatch):
    random.seed(5)
    lines = [prose(k, random.randrange(3, 15)) for k in range(30)]
    rows = [(k, "\n".join(random.choice(lines) for _ in range(random.randrange(1, 25)))) for k in range(40)]
    seen, expected = set(), {}
    holders = {}
    for i, text in rows:
        for _, _, digest in run_hashes(text):
            holders[digest] = min(i, holders.get(digest, i))
    for i, text in rows:
        covered = set()
        for place, length, digest in run_hashes(text):
            if holders[digest] != i or (i, digest) in seen:
                covered.update(range(place, place + length))
            seen.add((i, digest))
        expected[i] = "".join(s for k, s in enumerate(sentences(text)) if k not in covered)
    docs = spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)
    for common_copies in (100_000, 3):
        monkeypatch.setattr(substrings, "COMMON_COPIES", common_copies)
        assert {r.doc_id: r.text for r in remove_repeated_runs(docs).collect()} == expected


def benchmark_rows():
    items = [(k, prose(1000 + k, 12 + 5 * k)) for k in range(12)] + [(50, None), (51, ""), (52, "too short here"), (3, prose(1003, 27))]
    docs = [(k, f"{prose(k, 500)}\n{items[k][1].upper()}\n{prose(k + 300, 3000 * (k % 2))}") for k in range(12)]
    docs += [(30, prose(30, 900)), (31, None), (32, ""), (33, " ".join(items[9][1].split()[:52])), (34, " ".join(items[9][1].split()[:30])),
             (35, "It is Too short, here."), (36, "short here too")]
    return docs, items


@pytest.mark.parametrize("slice_bytes", [1 << 20, 200])
def test_benchmark_items_equal_brute_force(spark, slice_bytes):
    rows, given = benchmark_rows()
    docs = spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)
    items = spark.createDataFrame(given, "item_id bigint, text string")
    expected = []
    for i, text in rows:
        for item, wanted in given:
            length = min(5, len(plain_words(wanted or "")))
            held, own = (exact_shingles(plain_words(t or ""), length) if length else set() for t in (text, wanted))
            if own and len(own & held) / len(own) >= 0.8:
                expected.append((i, item))
    found = contained_items(docs, items, slice_bytes=slice_bytes).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    assert {33, 35} <= {i for i, _ in expected} and 34 not in {i for i, _ in expected}
    clean = drop_contaminated(docs, items, slice_bytes=slice_bytes)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id for r in clean.collect()) == [30, 31, 32, 34, 36]


def test_items_are_found_at_low_thresholds_too(spark):
    item = prose(7, 200)
    docs = spark.createDataFrame([(k, " ".join([prose(k, 300), *item.split()[k % 150:k % 150 + 26], prose(k + 900, 300)]), "d", 1) for k in range(150)], DOCS)
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert contained_items(docs, items, threshold=0.1).count() == 150


def test_licence_notices_are_found_in_long_texts(spark):
    notices = [(name, notice) for name, own in TEMPLATES.items() for notice in own]
    rows = [(k, f"{prose(k, 37 * k)} {notice} {prose(k + 100, 900)}") for k, (_, notice) in enumerate(notices)]
    rows += [(90, None), (91, ""), (92, prose(92, 5000)), (93, "this program is free software they said")]
    found = license_notices(spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)).collect()
    pairs = {(r.doc_id, r.license) for r in found}
    assert pairs == {(k, name) for k, (name, _) in enumerate(notices)}


def test_licence_notices_equal_a_search_at_every_word(spark):
    notices = [notice for own in TEMPLATES.values() for notice in own]
    rows = [(k, f"{prose(k, 300)} {a} {prose(k + 50, 200)} {b.replace(' this ', ' our ')} {prose(k + 90, 20)}")
            for k, (a, b) in enumerate(zip(notices, notices[9:] + notices[:9]))]
    rows.append((99, f"{prose(5, 40)} Licensed under CC BY-SA 4.0. Released under the MIT License. {prose(6, 40)}"))
    found = {(r.doc_id, r.license) for r in license_notices(spark.createDataFrame([(*r, "d", 1) for r in rows], DOCS)).collect()}
    for doc, text in rows:
        held = exact_shingles(plain_words(text), 5)
        shares = {}
        for name, own in TEMPLATES.items():
            for notice in own:
                wanted = exact_shingles(plain_words(notice), 5)
                shares[name] = max(shares.get(name, 0), len(wanted & held) / len(wanted))
        names = {name for d, name in found if d == doc}
        assert names <= {name for name, share in shares.items() if share >= 0.8}
        assert names and all(name in names for name, share in shares.items() if share == 1 and name in ("MIT", "ISC", "MPL-2.0", "Apache-2.0"))
    assert {name for d, name in found if d == 99} == {"CC-BY-SA-4.0", "MIT"}


@pytest.mark.parametrize("operator", [
    remove_repeated_runs, license_notices,
    lambda docs: contained_items(docs, docs.selectExpr("doc_id item_id", "text")),
    lambda docs: drop_contaminated(docs, docs.selectExpr("doc_id item_id", "text"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
