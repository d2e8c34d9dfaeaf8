"""Near and exact duplicates against brute force, and graph components against union-find.

All texts are made up for the tests.
"""

import hashlib
import random
import re

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from roadair.llm import simhash as module
from roadair.llm.components import components
from roadair.llm.exact import directory, exact_duplicates
from roadair.llm.simhash import covering_masks, drop_near_duplicates, near_duplicates, near_links, simhash

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_simhash(text, shingle=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[k:k + shingle]) for k in range(len(words) - shingle + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abAB \t\n\x0b\u00a0é.", max_size=60))
def test_fingerprint_equals_its_definition(text):
    assert simhash(text, 3) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_avoids_any_few_bits(radius):
    masks = covering_masks(list(range(64)), radius)
    random.seed(radius)
    for _ in range(3000):
        changed = sum(1 << b for b in random.sample(range(64), radius))
        assert any(not mask & changed for mask in masks)


def test_components_of_chains_stars_and_loops(spark):
    random.seed(4)
    pairs = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    pairs += [(random.randrange(400, 480), random.randrange(400, 480)) for _ in range(50)]
    random.shuffle(pairs)
    expected = {n: r for n, r in roots({n for p in pairs for n in p}, pairs).items() if n != r}
    assert {r.node: r.root for r in components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()} == expected


@pytest.mark.parametrize("bucket_limit", [1 << 14, 3])
def test_near_links_join_all_pairs_within_the_radius(spark, bucket_limit):
    random.seed(9)
    prints = set()
    for _ in range(40):
        centre = random.getrandbits(64)
        for _ in range(12):
            prints.add(centre ^ sum(1 << b for b in random.sample(range(64), random.randrange(5))))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = roots(signed, [(a, b) for i, (p, a) in enumerate(zip(prints, signed)) for q, b in zip(prints[:i], signed[:i])
                              if (p ^ q).bit_count() <= 3])
    links = near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint bigint"), 3, bucket_limit).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 3 for a, b in links)
    assert roots(signed, links) == expected


def odd_documents():
    random.seed(2)
    words = [f"w{k}" for k in range(500)]
    rows = []
    for group in range(12):
        text = [random.choice(words) for _ in range(300)]
        for copy in range(4):
            changed = list(text)
            if copy > 1:
                changed[random.randrange(300)] = "other"
            rows.append((group * 10 + copy, " ".join(changed).upper() if copy == 1 else " ".join(changed), "en", "a", 1))
    rows += [(500, None, None, None, None), (501, "", "en", "a", 0), (502, " \t\n", "en", "a", 3), (503, "One two", "en", "b", 7),
             (504, "one  TWO", "en", "b", 8), (505, "x " * 40_000, "en", "b", 80_000), (None, "one two", None, None, None),
             (None, "only here", None, None, None)]
    return rows


def test_near_duplicates_equal_brute_force(spark):
    rows = odd_documents()
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    prints = {r[0]: plain_simhash(r[1]) for r in rows if r[0] is not None}
    expected = roots(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {
        n: (f"{prints[n]:016x}", root) for n, root in expected.items()}
    assert {r.component_id for r in found if r.doc_id is None} == {503, None}


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rows = odd_documents()
    rows += [rows[0], rows[0], (None, None, "de", "c", 5)]
    schema = DOCS + ", row string, copy int, fingerprint string"
    docs = spark.createDataFrame([(*r, "r", 1, "f") for r in rows], schema)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    expected = sorted({c for _, c in groups if c is not None})
    found = kept.collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == expected
    assert [r.text for r in found if r.doc_id is None] == ["only here"]


def test_exact_duplicates_equal_brute_force(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, ""), (6, " \x0b"), (7, "a\u00a0b"), (8, "A b"), (9, "a\t\nb"), (10, "é" * 9000),
            (11, "é" * 9000), (None, "a    b"), (None, "alone"), (12, "\u2003"), (13, "a\x1fb")]
    found = exact_duplicates(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, digest int")).collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(plain(t), []).append((-len(t or ""), i is None, i or 0, i))
    expected = sorted(((i, min(groups[plain(t)])[3], len(groups[plain(t)]), i == min(groups[plain(t)])[3],
                        hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows), key=str)
    assert sorted((tuple(r) for r in found), key=str) == expected


def test_full_buckets_split_until_entries_fit(spark):
    random.seed(1)
    keys = [random.getrandbits(64) - (1 << 63) for _ in range(500)] + [random.getrandbits(40) for _ in range(50)]
    found = directory(spark.createDataFrame([(k,) for k in keys], "key bigint"), 60).collect()
    held = lambda r: sum(1 for k in keys if (k % (1 << 64)) >> (64 - r.depth) == r.prefix)
    assert sum(held(r) for r in found) == len(keys)
    assert all(held(r) <= 66 for r in found) and len({r.depth for r in found}) > 1  # different keys are counted approximately


def test_exact_duplicates_over_many_small_buckets(spark):
    rows = [(k, f"text {k % 700 if k % 3 else 0}") for k in range(3000)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), bucket_entries=20).collect()
    first, sizes = {}, {}
    for k, text in rows:
        first.setdefault(text, k)
        sizes[text] = sizes.get(text, 0) + 1
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {(k, first[t], sizes[t], first[t] == k) for k, t in rows}


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates, exact_duplicates])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_second_masks_leave_few_bits_free():
    for mask in covering_masks(list(range(64)), 3):
        free = [p for p in range(64) if not mask >> p & 1]
        for finer in covering_masks(free, 3):
            assert len(free) - (finer % (1 << 64)).bit_count() <= module.FREE_BITS
