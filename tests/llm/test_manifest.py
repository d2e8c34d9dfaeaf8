"""The dataset manifest against a tree built in plain Python. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from roadair.llm.manifest import COLUMNS, folded, leaf_digest, manifest, proof_digest

DOCS = "n_chars bigint, doc_id bigint, text string, lang string, source string, tree string, size int"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """Root of the nodes, and the siblings of each one level by level."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for leaf in members[at + k]:
                    proofs[leaf] += run[:k] + run[k + 1:]
            parents.append(_h("".join(run)))
            merged.append(sum(members[at:at + 3], []))
        nodes, members = parents, merged
    return nodes[0], proofs


def _expected(rows):
    leaves = {}
    for row in rows:
        values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
        leaf = _h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        order = (row["doc_id"] is not None, row["doc_id"] or 0, leaf)
        leaves.setdefault((row["source"] is not None, (row["source"] or "").encode()), []).append((order, row["doc_id"], leaf))
    groups = sorted(leaves)
    trees = [_tree([leaf for _, _, leaf in sorted(leaves[g])]) for g in groups]
    root, upper = _tree([t[0] for t in trees])
    return sorted((str(doc), leaf, subroot, root, _h("".join(proof + above)))
                  for g, (subroot, proofs), above in zip(groups, trees, upper)
                  for (_, doc, leaf), proof in zip(sorted(leaves[g]), proofs))


@pytest.mark.parametrize("sizes", [[1], [3], [4], [1, 1, 28, 5], [10, 9, 3, 2, 81]])
def test_manifest_equals_a_plain_tree(spark, sizes):
    names = [None, "", "ä", "z", "\U0001F600"]
    rows = [dict(zip(("n_chars", "doc_id", "text", "lang", "source", "tree", "size"), (k, 1000 * s + 7 * k % 101, f"é\n{k}", "en", names[s], "x", 1)))
            for s, size in enumerate(sizes) for k in range(size)]
    rows[0].update(text=None, lang=None, n_chars=None)
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], DOCS).repartition(3)
    found = manifest(docs).withColumn("digest", proof_digest(F.col("proof"))).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in found)
    assert sorted((str(r.doc_id), r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.digest) for r in found) == _expected(rows)


def test_changed_documents_do_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(1, k, f"line\nline {k}", "en", "s", "t", 0) for k in range(30)], DOCS)
    copy = [F.when(F.col(c) == "line\nline 7", "line 7").otherwise(F.col(c)) if c == "text" else F.col(c) for c in COLUMNS]
    found = manifest(docs, keep={"copy": leaf_digest(copy)}).where(folded(F.col("copy"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [7]


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None, None)] * 3 + [(1, 5, "", "en", "s", "t", 1)] * 4 + [(1, 5, "x" * 300_000, "en", "s", "t", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    names = DOCS.replace(",", "").split()[::2]
    found = manifest(docs).withColumn("digest", proof_digest(F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.digest) for r in found) == \
        _expected([dict(zip(names, r)) for r in rows])
    assert manifest(docs.where("false")).count() == 0
