"""A Merkle tree over a dataset: one root stands for every document, and each document can prove that it belongs.

Every document is a leaf; leaves are ordered within their group (the source),
and every few neighbours are hashed into a parent, up to one subroot per
group. The subroots are hashed together in the same way into the root.

Nodes are labelled with the interval of leaf ranks they cover, so that no node
needs to know its children or parent by name: on each level the intervals fall
into buckets of equal length, a join within the bucket finds the ancestor whose
interval contains a node's own, and a node's siblings are what its parent's
interval holds beside the node's. Every level is a shuffle of a third of the
rows below it, and a group with most of the documents is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadair.llm.stored import stored

FAN = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hashed(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a document's values in turn: ``-`` for null, else the UTF-8 length, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return _hashed(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place in its ``tree`` as the interval ``lo`` to ``hi``, and the tree's ``size``.

    Rows are sorted over all tasks; a place is the place within the task plus the rows of the tasks before it.
    """
    keys = ["tree", *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()),
                    "manifest-order")
    task = F.shiftright("at", 33)
    parts = placed.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("tree").alias("of"), "task", (F.col("first") - F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("start"),
                          F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    lo = F.col("at") - F.col("start")
    return placed.join(starts, (F.col("tree") == F.col("of")) & (task == F.col("task"))).select(
        *rows.columns, "size", lo.alias("lo"), (lo + 1).alias("hi"))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The levels above the leaves, lowest first: every node with its interval, its children (``run``) and its digest."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below, width = [], leaves, 1
    while width < largest:
        unfinished = below.where(F.col("size") > width)
        width *= FAN
        runs = unfinished.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("slot")).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("run"))  # at most FAN children
        below = stored(runs.select("tree", "size", "slot", F.col("run")[0]["lo"].alias("lo"), F.element_at("run", -1)["hi"].alias("hi"), "run",
                                   _hashed(F.array_join(F.transform("run", lambda x: _hex(x["digest"])), "")).alias("digest")), "manifest-level")
        levels.append(below)
    return levels


def _joined(nodes: Column) -> Column:
    return F.aggregate(nodes, F.unhex(F.lit("")), lambda all_, x: F.concat(all_, x["digest"]))


def _proven(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Adds ``proof``: the digests ``before`` and ``after`` each of a leaf's ancestors, the leaf's own level first."""
    none = F.array().cast("array<struct<before:binary,after:binary>>")
    if not levels:
        return leaves.withColumn("proof", none)
    nodes = levels[-1].withColumn("proof", none)
    for level in range(len(levels) - 1, -1, -1):
        parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in ("tree", "slot", "lo", "hi", "run", "proof")])
        below = levels[level - 1] if level else leaves
        inside = ((F.col("tree") == F.col("parent_tree")) & (F.floor(F.col("lo") / FAN ** (level + 1)) == F.col("parent_slot"))
                  & (F.col("lo") >= F.col("parent_lo")) & (F.col("hi") <= F.col("parent_hi")))
        siblings = F.struct(_joined(F.filter("parent_run", lambda x: x["hi"] <= F.col("lo"))).alias("before"),
                            _joined(F.filter("parent_run", lambda x: x["lo"] >= F.col("hi"))).alias("after"))
        proof = F.when(F.col("parent_tree").isNull(), none).otherwise(F.concat(F.array(siblings), F.col("parent_proof")))
        nodes = below.join(parents, inside, "left").select(*below.columns, proof.alias("proof"))
    return nodes


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The node of each tree that covers all its leaves."""
    found = leaves.where(F.col("size") == 1).select("tree", "digest")
    for level in levels:
        found = found.union(level.where((F.col("lo") == 0) & (F.col("hi") == F.col("size"))).select("tree", "digest"))
    return found


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the proof of its place lead to."""
    return F.aggregate(proof, leaf, lambda node, x: _hashed(F.concat(_hex(x["before"]), _hex(node), _hex(x["after"]))))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, in hexadecimal."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(_hex(x["before"]), _hex(x["after"]))), "").cast("binary"), 256)


def manifest(docs: DataFrame, keep: dict[str, Column] | None = None, doc_id: str = "doc_id", group: str = "source",
             columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """One row per document: its id, ``leaf``, its group's ``subroot``, the ``root`` (all binary) and its ``proof``.

    ``folded(leaf, proof)`` gives the root for exactly the documents that are as
    they were. ``keep`` names further columns to carry along, such as the leaf
    digest of a copy to be checked. A null id sorts first in its group, and
    documents without a group form the first one. Rows that repeat an id are
    leaves of their own, ordered by their digests. An empty table has no rows
    and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    given = {name: column for name, column in (keep or {}).items()}
    rows = stored(docs.select(tree.alias("tree"), F.col(doc_id).alias("id"), leaf_digest([F.col(c) for c in columns]).alias("digest"),
                              F.struct(F.lit(0).alias("none"), *[c.alias(n) for n, c in given.items()]).alias("kept")), "manifest-leaves")
    leaves = _ranked(rows, ["id", "digest"])
    levels = _grown(leaves)
    groups = _ranked(_tops(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), ["id"])
    above = _grown(groups)
    roots = _tops(groups, above).select(F.col("digest").alias("root"))
    upper = _proven(groups, above).select(F.col("id").alias("of"), F.col("digest").alias("subroot"), F.col("proof").alias("upper")).crossJoin(roots)
    return _proven(leaves, levels).join(upper, F.col("tree") == F.col("of")).select(
        F.col("id").alias(doc_id), F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "upper").alias("proof"),
        *[F.col("kept")[n].alias(n) for n in given])
