"""Remove passages that repeat across documents, by hashing sliding runs of sentences.

Each text is cut into sentences, and every run of ``RUN`` consecutive
sentences is hashed; where these are short, the run goes on until it has
``LEAST_WORDS`` words. Hashes are counted over all documents. The first document
that holds a run keeps it; in the others, and where the same document repeats
it, every sentence of the run is removed.

Only hashes are shuffled to count them, and runs that occur once are left out
from then on. The few runs that very many documents hold stay where they are:
their first document is found with one row per task and sent back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadair.llm.stored import stored

RUN = 3
#: A sentence goes on as a new one after so many words at the latest.
LONGEST_SENTENCE = 12
#: Where a long sentence may be cut depends on so many words before and after the cut, and on nothing else.
REACH = 4
#: Runs with fewer words repeat by chance.
LEAST_WORDS = 12
#: Runs of which there are more copies, and more than one in a hundred thousand of all runs, are not shuffled.
COMMON_COPIES = 10_000
_ENDS = re.compile(r"[.!?]+\s+|\n(?:\s*\n)?")
_WORDS = re.compile(r"\s*\S+\s*")


def phrase_ends(words: list[str]) -> list[int]:
    """Numbers of words after which a long sentence is cut.

    A cut follows the word whose hash is the smallest for ``REACH`` words around,
    so a passage is cut alike wherever it stands, also when its first sentence
    begins differently.
    """
    keys = [crc32(w.strip().lower().encode()) for w in words]
    ends, last = [], 0
    for k in range(REACH, len(words) - 1):
        key = keys[k]
        smallest = (key < keys[k - 1] and key <= keys[k + 1] and k + REACH < len(words) - 1
                    and key < min(keys[k - REACH:k]) and key <= min(keys[k + 1:k + REACH + 1]))
        if smallest or k + 1 - last == LONGEST_SENTENCE:
            last = k + 1
            ends.append(last)
    return ends


def sentences(text: str) -> list[str]:
    """The text in pieces that make it up again when joined; white space belongs to the piece before it."""
    cuts = [0, *(m.end() for m in _ENDS.finditer(text)), len(text)]
    pieces = []
    for start, end in zip(cuts, cuts[1:]):
        words = _WORDS.findall(text, start, end) if end - start > 4 * REACH else ()
        if len(words) > 2 * REACH + 1:
            ends = phrase_ends(words)
            pieces += ["".join(words[a:b]) for a, b in zip([0, *ends], [*ends, len(words)])]
        elif start < end:
            pieces.append(text[start:end])
    return pieces


def spans(sizes: list[int], run: int, least_words: int) -> list[tuple[int, int]]:
    """Start and end of the shortest run from each sentence on and of the shortest one up to each.

    ``sizes`` are the sentences' numbers of words. Both kinds together cover every
    sentence of a repeated passage that has enough sentences and words.
    """
    before = [0, *accumulate(sizes)]
    run = min(run, len(sizes))
    found, end = [], run
    for start in range(len(sizes) - run + 1):
        end = max(end, start + run)
        while end < len(sizes) and before[end] - before[start] < least_words:
            end += 1
        if before[end] - before[start] < least_words:
            break
        found.append((start, end))
    onward, start = set(found), 0
    for end in range(run, len(sizes) + 1):
        while start + run < end and before[end] - before[start + 1] >= least_words:
            start += 1
        if before[end] - before[start] >= least_words and (start, end) not in onward:
            found.append((start, end))
    return found


def run_hashes(text: str, run: int = RUN, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """First sentence, number of sentences and 128-bit hash of each run, regardless of case and white space.

    A text of fewer sentences is one run.
    """
    words = [s.lower().split() for s in sentences(text)]
    plain = [" ".join(w) for w in words]
    for start, end in spans([len(w) for w in words], run, least_words):
        yield start, end - start, xxhash.xxh3_128_digest("\n".join(plain[start:end]).encode())


def _text_key(text: str) -> Column:
    # Half of the hash: it only tells apart different texts under one id.
    return F.shiftright(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 32).cast("int")


def _runs(docs: DataFrame, doc_id: str, text: str, run: int, least_words: int) -> DataFrame:
    given = docs.select(F.col(doc_id).alias("doc"), _text_key(text).alias("text_key"), F.col(text).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, lengths, digests, again = [], [], [], [], []
            for row, value in enumerate(batch.column(2)):
                seen = set()
                for place, length, digest in run_hashes(value.as_py() or "", run, least_words):
                    rows.append(row)
                    places.append(place)
                    lengths.append(length)
                    digests.append(digest)
                    again.append(digest in seen)
                    seen.add(digest)
            halves = pa.Array.from_buffers(pa.int64(), 2 * len(digests), [None, pa.py_buffer(b"".join(digests))]).to_numpy()
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(places, pa.int32()), pa.array(lengths, pa.int32()),
                 pa.array(halves[::2]), pa.array((halves[1::2] >> 32).astype("int32")), pa.array(again, pa.bool_())],
                ["doc", "text_key", "place", "length", "digest", "digest2", "again"])

    kind = given.schema["doc"].dataType.simpleString()
    return given.mapInArrow(extract, f"doc {kind}, text_key int, place int, length int, digest bigint, digest2 int, again boolean")


def _later_copies(runs: DataFrame) -> DataFrame:
    """Rows of ``runs`` but for the first of each hash, with the document (``first``) that keeps the run."""
    own = F.struct(F.col("doc").isNull().alias("no_doc"), "doc", "text_key")
    copied = stored(runs.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1"), "sentence-run-counts")
    limit = max(COMMON_COPIES, runs.count() // 100_000)
    # At most a hundred thousand hashes can each have such a share of all runs.
    often = F.broadcast(copied.where(F.col("times") > limit).select("digest"))
    alike = Window.partitionBy("digest", "digest2")
    rare = runs.join(often, "digest", "left_anti").join(copied, "digest", "left_semi").select("*", F.min(own).over(alike).alias("first"))
    common = runs.join(often, "digest")
    firsts = common.groupBy("digest", "digest2").agg(F.min(own).alias("first"))
    both = rare.unionByName(common.join(F.broadcast(firsts), ["digest", "digest2"]))
    return both.where(F.col("again") | ~own.eqNullSafe(F.col("first")))


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = RUN, least_words: int = LEAST_WORDS) -> DataFrame:
    """For each document with a repeated run that isn't its first occurrence: id, ``text_key``, ``places``, ``first_ids``.

    ``places`` are the numbers of the sentences where such runs start, each with
    the run's ``length`` in sentences; ``first_ids`` the documents, by smallest
    id, that keep the runs. Rows that share id and text count as one document,
    also without an id; ``text_key``, the text's hash, tells different texts apart.
    A null id comes after every other and isn't listed in ``first_ids``.
    """
    runs = stored(_runs(docs, doc_id, text, run, least_words), "sentence-runs")
    later = _later_copies(runs)
    return later.groupBy(F.col("doc").alias(doc_id), "text_key").agg(
        F.sort_array(F.collect_set(F.struct("place", "length"))).alias("places"),
        F.sort_array(F.collect_set("first.doc")).alias("first_ids"))


def remove_repeated_runs(docs: DataFrame, changed_only: bool = False, doc_id: str = "doc_id", text: str = "text",
                         run: int = RUN, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each document's id, its text without repeated runs, ``removed_sentences`` and ``first_ids``.

    A text of which nothing is removed comes back as it was, null included; one
    that repeats another as a whole becomes empty. ``changed_only`` leaves out
    documents that keep their whole text.
    """
    found = repeated_runs(docs, doc_id, text, run, least_words).toDF("doc", "key", "places", "first_ids")
    given = docs.select(F.col(doc_id).alias("own"), _text_key(text).alias("text_key"), F.col(text).alias("text"))
    same = F.col("own").eqNullSafe(F.col("doc")) & (F.col("text_key") == F.col("key"))
    joined = given.join(found, same, "inner" if changed_only else "left").select(
        "own", "text", "places", "first_ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                pieces = sentences(value) if places and value else []
                covered = {k for p in places or () for k in range(p["place"], p["place"] + p["length"])}
                texts.append("".join(p for k, p in enumerate(pieces) if k not in covered) if covered else value)
                counts.append(len(covered))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32()), batch.column(3)],
                                             ["own", "text", "removed_sentences", "first_ids"])

    kinds = {f.name: f.dataType.simpleString() for f in joined.schema}
    cleaned = joined.mapInArrow(cut, f"own {kinds['own']}, text string, removed_sentences int, first_ids {kinds['first_ids']}")
    return cleaned.select(F.col("own").alias(doc_id), F.col("text").alias(text), "removed_sentences", "first_ids")
