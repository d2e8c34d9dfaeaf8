"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Two words that differ by one letter agree exactly on the half that the
difference does not touch. So the search matches either half of a word exactly
and extends it over the other half, allowing one error there. It runs on an
FM-index of the delimited vocabulary: a match is an interval of suffix ranks,
and one more letter narrows the interval without looking at the words in it.
An index of the reversed words extends matches in the other direction.

The vocabulary is dealt out by halves of words, so that words which share one
meet in the same index. Each index holds a bounded number of words: where many
words share a half, blocks of them are searched for blocks of the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadair.llm.stored import stored

#: Words per index on average, and at most.
INDEX_WORDS = 16_000
MOST_WORDS = 50_000
_FLUSH_WORDS = 500_000
_LONG_TEXT = 1 << 20
_TABLE_BYTES = 256 << 20


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """Every ``word`` of at least ``shortest`` letters (A to Z and U+00C0 to U+00FF, A to Z lower-cased) and how often it occurs, ``n``."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for value in batch.column(0):
                body = (value.as_py() or "").encode().lower().decode()  # bytes are lower-cased from A to Z only
                seen.update(letters.findall(body) if len(body) < _LONG_TEXT else (m.group() for m in letters.finditer(body)))
                if len(seen) > _FLUSH_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixIntervals:
    """FM-index over words, each followed by a delimiter (code 0): extends matches to the left, letter by letter."""

    def __init__(self, codes: np.ndarray, sigma: int):
        """``codes``: the letters of all words in turn, each word ended by 0."""
        ends = np.flatnonzero(codes == 0)
        left = ends[np.searchsorted(ends, np.arange(len(codes)))] - np.arange(len(codes))  # letters up to the delimiter
        order = self._sorted(codes, left, sigma)
        before = np.where(order > 0, codes[order - 1], 0)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=sigma))[:-1]])
        self.words = np.searchsorted(ends, order[before == 0])  # words in the order of their whole suffixes
        self.size, self.sigma = len(codes), sigma
        if len(codes) * sigma * 4 <= _TABLE_BYTES:
            hits = np.zeros((len(codes) + 1, sigma), np.int32)
            hits[np.arange(1, len(codes) + 1), before] = 1
            self.table, self.places = np.cumsum(hits, axis=0, dtype=np.int32, out=hits), None
        else:  # very long words
            self.table, self.places = None, np.sort(before * (len(codes) + 1) + np.arange(len(codes)))
            self.starts = np.searchsorted(self.places, np.arange(sigma) * (len(codes) + 1))

    @staticmethod
    def _sorted(codes: np.ndarray, left: np.ndarray, sigma: int) -> np.ndarray:
        """Order of all suffixes up to their delimiters; equal ones stay in the order of the text."""
        bits = max(int(sigma - 1).bit_length(), 1)
        width, key = 62 // bits, np.zeros(len(codes), np.int64)
        for k in range(width):
            key <<= bits
            inside = left > k
            key[inside] |= codes[np.flatnonzero(inside) + k]
        while True:
            order = np.argsort(key, kind="stable")
            if width > left.max():
                return order
            ranks = np.empty(len(codes), np.int64)
            ranks[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
            key = ranks * (len(codes) + 1)
            inside = np.flatnonzero(left > width)
            key[inside] += ranks[inside + width]
            width *= 2

    def ranks(self, at: np.ndarray, letters: np.ndarray | None = None) -> np.ndarray:
        """Where the interval bound ``at`` goes when a match is extended by ``letters``, or by every letter (one column each)."""
        if letters is not None:
            if self.table is not None:
                return self.first[letters] + self.table[at, letters]
            return self.first[letters] + np.searchsorted(self.places, letters * (self.size + 1) + at) - self.starts[letters]
        if self.table is not None:
            return self.first + self.table[at]
        return np.stack([self.ranks(at, np.full(len(at), c)) for c in range(self.sigma)], axis=1)


def _one_error(codes: np.ndarray, entry: np.ndarray, query: np.ndarray, sigma: int, lead: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query words and the entries they become by one replaced or deleted letter outside the half at their end.

    ``codes`` holds all words, each ended by 0. With ``lead`` the words are
    reversed, so the half at their end is the first half of the words. Returns
    word numbers of both, and whether a letter was deleted.
    """
    ends = np.flatnonzero(codes == 0)
    lengths = np.diff(np.concatenate([[-1], ends])) - 1
    entries = np.flatnonzero(entry)
    index = SuffixIntervals(codes[np.repeat(entry, lengths + 1)], sigma)
    found = []
    word = np.flatnonzero(query)
    low, high = np.zeros(len(word), np.int64), np.full(len(word), len(entries))
    near, near_low, near_high, deleted = (np.empty(0, np.int64),) * 3 + (np.empty(0, bool),)
    exact = np.where(lead, lengths // 2, lengths - lengths // 2)
    for step in range(int(lengths.max(initial=0)) + 1):
        done = lengths[near] == step
        if done.any():  # whole words are the suffixes that follow a delimiter
            a, b = index.ranks(near_low[done], np.zeros(done.sum(), np.int64)), index.ranks(near_high[done], np.zeros(done.sum(), np.int64))
            hit = b > a
            found.append((near[done][hit], entries[index.words[a[hit]]], deleted[done][hit]))
            near, near_low, near_high, deleted = near[~done], near_low[~done], near_high[~done], deleted[~done]
        going = lengths[word] > step
        word, low, high = word[going], low[going], high[going]
        own = codes[ends[word] - 1 - step]
        started = []
        free = np.flatnonzero(exact[word] <= step)
        if len(free):
            a, b = index.ranks(low[free]), index.ranks(high[free])
            other = b > a
            other[:, 0] = False
            other[np.arange(len(free)), own[free]] = False
            at, letter = np.nonzero(other)
            started.append((word[free][at], a[at, letter], b[at, letter], np.zeros(len(at), bool)))
            # Of equal letters in a row only the word's first is deleted; the others would give the same word.
            neighbour = ends[word[free]] - 1 - step + (1 if lead else -1)
            first = (codes[neighbour] != own[free]) | (neighbour < 0)
            at = free[first]
            started.append((word[at], low[at], high[at], np.ones(len(at), bool)))
        letters = codes[ends[near] - 1 - step]
        near_low, near_high = index.ranks(near_low, letters), index.ranks(near_high, letters)
        low, high = index.ranks(low, own), index.ranks(high, own)
        near, near_low, near_high, deleted = (np.concatenate(x) for x in zip((near, near_low, near_high, deleted), *started))
        alive, kept = near_high > near_low, high > low
        near, near_low, near_high, deleted = near[alive], near_low[alive], near_high[alive], deleted[alive]
        word, low, high = word[kept], low[kept], high[kept]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found))


def near_words(rows: pa.Table) -> pa.Table:
    """Per word of one index block: how many ``near`` words the block adds, and the most frequent of them."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    lead = rows["side"][0].as_py() == 0
    flat = np.frombuffer("".join(f"{w[::-1] if lead else w}\0" for w in words).encode("utf-32-le"), np.uint32)
    alphabet, codes = np.unique(flat, return_inverse=True)
    entry, query = (rows[c].to_numpy() for c in ("entry", "query"))
    one, other, deleted = _one_error(codes.astype(np.int64), entry, query, len(alphabet), lead)
    # A deletion is found from the longer word only.
    one, other = np.concatenate([one, other[deleted]]), np.concatenate([other, one[deleted]])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[other], -counts[other], one))
    one, other = one[order], other[order]
    heads = np.flatnonzero(np.concatenate([[True], one[1:] != one[:-1]])) if len(one) else np.empty(0, np.int64)
    return pa.table({"word": pa.array([words[k] for k in one[heads]], pa.string()), "near": np.diff(np.append(heads, len(one))),
                     "form_n": counts[other[heads]], "form": pa.array([words[k] for k in other[heads]], pa.string())})


def _blocks(words: DataFrame, shards: int, most_words: int) -> DataFrame:
    """Every word beside those it shares a half with: rows of ``side``, ``shard`` and the block's ``i`` and ``j``.

    A word is searched under its own half. It is found under that half and, as
    the shorter of two words, under the half of words one letter longer.
    """
    size = F.length("word")
    halves = {0: [F.left("word", F.floor(size / 2).cast("int")), F.left("word", F.floor((size + 1) / 2).cast("int"))],
              1: [F.right("word", F.ceil(size / 2).cast("int")), F.right("word", F.ceil((size + 1) / 2).cast("int"))]}
    places = []
    for side, (own, longer) in halves.items():
        shard = [F.pmod(F.xxhash64(half), F.lit(shards)) for half in (own, longer)]
        places += [F.struct(F.lit(side).alias("side"), shard[0].alias("shard"), F.lit(True).alias("query")),
                   F.when(shard[0] != shard[1], F.struct(F.lit(side).alias("side"), shard[1].alias("shard"), F.lit(False).alias("query")))]
    placed = words.select("word", "n", F.explode(F.array_compact(F.array(*places))).alias("p")).select("word", "n", "p.*")
    full = placed.groupBy("side", "shard").agg(F.ceil(F.count("*") / most_words).cast("int").alias("parts")).where("parts > 1")
    dealt = placed.join(full, ["side", "shard"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    mine = F.pmod(F.xxhash64("word", F.lit(1)), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = dealt.withColumn("mine", mine).withColumn("other", F.explode(others))
    as_entry = F.struct(F.col("mine").alias("i"), F.col("other").alias("j"), F.lit(True).alias("entry"), (F.col("query") & (F.col("mine") == F.col("other"))).alias("query"))
    as_query = F.when(F.col("query") & (F.col("mine") != F.col("other")),
                      F.struct(F.col("other").alias("i"), F.col("mine").alias("j"), F.lit(False).alias("entry"), F.lit(True).alias("query")))
    return (dealt.select("word", "n", "side", "shard", F.explode(F.array_compact(F.array(as_entry, as_query))).alias("b"))
            .select("word", "n", "side", "shard", "b.*"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Forms are ever more frequent, so there are no circles."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, dominance: int = 10,
                      index_words: int = INDEX_WORDS, most_words: int = MOST_WORDS) -> DataFrame:
    """One row per word of at least ``shortest`` letters that occurs ``least`` times, with the word it is a variant of.

    ``n_near``: words that differ from it by exactly one inserted, deleted or
    replaced letter. ``form``: the most frequent of them (ties: the first in
    code-point order) if it occurs ``dominance`` times as often, and ``form_n``
    its count; else null. ``root``: where forms of forms end, or the word itself.
    Null and empty texts have no words; repeated rows count again.
    """
    words = stored(word_counts(docs, text, shortest).where(F.col("n") >= least), "spelling-words")
    shards = max(1, -(-words.count() // index_words))
    blocks = _blocks(words, shards, most_words)
    found = (blocks.groupBy("side", "shard", "i", "j").applyInArrow(near_words, "word string, near bigint, form_n bigint, form string")
             .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")))
    variant = -F.col("best")["n"] >= dominance * F.col("n")
    known = stored(words.join(found, "word", "left").select(
        "word", F.when(variant, F.col("best")["form"]).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, -F.col("best")["n"]).alias("form_n")), "spelling-forms")
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
