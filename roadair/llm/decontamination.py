"""Find benchmark items inside documents by MinHash containment search.

An item is short and a document may be long, so their similarity says little;
what counts is how much of the item the document contains. Items are divided
by size. Each keeps a sketch of its smallest shingle hashes, and every shingle
of every document is looked up among the sketches. A sketch has so many hashes
that a document holding the wanted share of an item must meet at least one:
one more than the item's shingles that may be missing. Sketches of large items
stop where a miss is less likely than one in 10**16. An item with fewer words
than a shingle is looked for as a whole.

Every item found this way is checked by counting its exact shingles in the
document. Documents stay where they are; nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roadair.llm.words import byte_classes, hashed_words, shingle_hashes

SHINGLE = 5
THRESHOLD = 0.8
MISS = 1e-16
#: Items are searched for in slices of about this many bytes of text, which bounds what is sent to each task.
SLICE_BYTES = 16 << 20
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: str) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return text.encode().translate(_PLAIN).split()


def exact_shingles(words: list[bytes], size: int) -> set[bytes]:
    return {b" ".join(words[k:k + size]) for k in range(len(words) - size + 1)}


@dataclass
class ItemSketches:
    """Items with their exact shingles, and the sorted sketch hashes that lead to them, by shingle length."""

    threshold: float
    ids: list = field(default_factory=list)
    shingles: list = field(default_factory=list)
    sketches: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list[tuple[object, str]], size: int, threshold: float) -> ItemSketches:
        search = cls(threshold)
        lengths = [min(size, len(plain_words(text))) for _, text in rows]
        most = math.ceil(math.log(MISS) / math.log(1 - threshold)) if 0 < threshold < 1 else 1
        for length in sorted(set(lengths) - {0}):
            own_rows = [row for row, n in zip(rows, lengths) if n == length]
            chosen, owners = [], []
            for words in hashed_words(pa.array([text for _, text in own_rows], pa.large_string()), byte_classes("gap"), True):
                hashes, places = shingle_hashes(words, length)
                for row in np.unique(places):
                    own = np.unique(hashes[places == row])
                    largest = 1 << (len(own) - 1).bit_length()  # items of one size class have sketches of one size
                    chosen.append(own[:min(int(largest * (1 - threshold) + 1e-9) + 1, most)])
                    owners.append(np.full(len(chosen[-1]), len(search.ids)))
                    search.ids.append(own_rows[row][0])
                    search.shingles.append(exact_shingles(plain_words(own_rows[row][1]), length))
            hashes, items = np.concatenate(chosen), np.concatenate(owners)
            order = np.argsort(hashes, kind="stable")
            search.sketches[length] = hashes[order], items[order]
        return search

    def found_in(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Row, item and contained share, for each item of which a text holds the wanted share."""
        if not self.sketches:
            return
        for words in hashed_words(texts, byte_classes("gap"), True):
            for length, (sketch, items) in self.sketches.items():
                hashes, rows = shingle_hashes(words, length)
                first = np.searchsorted(sketch, hashes)
                hit = sketch[np.minimum(first, len(sketch) - 1)] == hashes
                pairs = set()
                for value, row in set(zip(hashes[hit].tolist(), rows[hit].tolist())):
                    a, b = np.searchsorted(sketch, np.uint64(value)), np.searchsorted(sketch, np.uint64(value), "right")
                    pairs.update((row, item) for item in items[a:b].tolist())
                held, at = set(), None
                for row, item in sorted(pairs):
                    if row != at:
                        held, at = exact_shingles(plain_words(texts[row].as_py()), length), row
                    share = len(self.shingles[item] & held) / len(self.shingles[item])
                    if share >= self.threshold:
                        yield row, item, share


def item_slices(items: DataFrame, item_id: str, text: str, size: int, threshold: float, slice_bytes: int) -> Iterator[ItemSketches]:
    rows, held = [], 0
    for row in items.where(F.col(text).isNotNull()).select(F.col(item_id), F.col(text)).toLocalIterator():
        rows.append((row[0], row[1]))
        held += len(row[1])
        if held >= slice_bytes:
            yield ItemSketches.of(rows, size, threshold)
            rows, held = [], 0
    yield ItemSketches.of(rows, size, threshold)


def contained_items(docs: DataFrame, items: DataFrame, size: int = SHINGLE, threshold: float = THRESHOLD, doc_id: str = "doc_id",
                    item_id: str = "item_id", text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold``: the ids and the ``containment``.

    Words are compared without case and ASCII punctuation. An item with fewer
    than ``size`` words is found where its words follow each other; null and
    empty items are in no document, and null and empty texts hold nothing. Repeated rows are reported for each row.
    """
    given = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kinds = f"doc {given.schema['doc'].dataType.simpleString()}, item {items.schema[item_id].dataType.simpleString()}, containment double"
    out, kind = None, to_arrow_type(items.schema[item_id].dataType)
    for sketches in item_slices(items, item_id, text, size, threshold, slice_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(sketches)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(sent.value.found_in(batch.column(1)))
                if found:
                    rows, own, shares = zip(*found)
                    ids = [sent.value.ids[k] for k in own]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(ids, kind), pa.array(shares)],
                                                     ["doc", "item", "containment"])

        part = given.mapInArrow(search, kinds)
        out = part if out is None else out.union(part)
    return out.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = SHINGLE, threshold: float = THRESHOLD,
                      item_id: str = "item_id", text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The documents that hold no item, with their columns as they are.

    Null and empty texts hold nothing and stay; repeated rows stay or go together.
    """
    place = docs.columns.index(text)
    for sketches in item_slices(items, item_id, text, size, threshold, slice_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(sketches)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, _ in sent.value.found_in(batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
