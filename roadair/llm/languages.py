"""Language of a text: first its family, then the language within the family, each by duels of linear support vector machines.

Telling German from Dutch needs other evidence than telling German from
Spanish. So one set of machines only tells families apart, and for every two
languages of one family another machine knows just these two.

A text is described by how often each hashed run of one to four bytes occurs in
it, lower-cased, with everything but letters as gaps; the runs of a text of any
length are counted piece by piece. Training reads a bounded sample of labelled
documents, and every machine is trained in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 16
LONGEST_RUN = 4
PIECE_BYTES = 1 << 20

#: Language codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr pl ru sk sl sr uk",
}


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs.split()), lang)


def duels(langs: list[str]) -> list[tuple[str, str]]:
    """Pairs to tell apart: every two families (marked ``*``), and every two languages within one."""
    families = sorted({family_of(x) for x in langs})
    within = [(a, b) for a in langs for b in langs if a < b and family_of(a) == family_of(b)]
    return [(f"*{a}", f"*{b}") for a in families for b in families if a < b] + sorted(within)


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed byte runs of consecutive texts, in pieces: the texts touched, where each one's runs begin and end, and the runs."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    letters = np.arange(256, dtype=np.uint32)
    letters[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")
    for begin in range(int(offsets[0]), int(offsets[-1]), PIECE_BYTES):
        end = min(begin + PIECE_BYTES, int(offsets[-1]))
        piece = letters[data[begin:min(end + LONGEST_RUN - 1, int(offsets[-1]))]]
        first, last = np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end, "left")
        rows = np.arange(first, last)
        runs = np.zeros(len(piece), np.uint32)
        for length in range(1, LONGEST_RUN + 1):
            count = len(piece) - length + 1
            if count <= 0:
                break
            runs = runs[:count] * np.uint32(0x01000193) + piece[length - 1:] + np.uint32(length)
            mixed = runs * np.uint32(0x9E3779B1)
            low = np.clip(offsets[rows], begin, end) - begin
            high = np.maximum(np.clip(offsets[rows + 1] - length + 1, begin, end) - begin, low)
            yield rows, np.stack([np.minimum(low, count), np.minimum(high, count)]), (mixed >> np.uint32(32 - BITS)).astype(np.int64)


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers and shares of each text's runs; the shares of a text have length 1."""
    found = [([], []) for _ in range(len(texts))]
    for rows, (low, high), runs in _runs(texts):
        for row, a, b in zip(rows, low, high):
            if b > a:
                numbers, counts = np.unique(runs[a:b], return_counts=True)
                found[row][0].append(numbers)
                found[row][1].append(counts)
    result = []
    for numbers, counts in found:
        if not numbers:
            result.append((np.empty(0, np.int32), np.empty(0, np.float32)))
            continue
        unique, at = np.unique(np.concatenate(numbers), return_inverse=True)
        shares = np.bincount(at, np.concatenate(counts))
        result.append((unique.astype(np.int32), (shares / shares.sum()).astype(np.float32)))
    return result


@dataclass(frozen=True)
class LanguageModel:
    """One column of ``weights`` per duel; a positive sum speaks for the duel's first side."""

    langs: tuple[str, ...] = ()
    pairs: tuple[tuple[str, str], ...] = ()
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float64))

    def margins(self, texts: pa.Array) -> np.ndarray:
        sums, runs_seen = np.zeros((len(texts), len(self.pairs))), np.zeros(len(texts))
        for rows, (low, high), runs in _runs(texts):
            runs_seen[rows] += high - low
            for k in range(len(self.pairs)):
                total = np.concatenate([[0.0], np.cumsum(self.weights[:, k][runs], dtype=np.float64)])
                sums[rows, k] += total[high] - total[low]
        return sums / np.maximum(runs_seen, 1)[:, None] + self.bias

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``langs`` for each text, and how sure its closest duel was (0 to 1)."""
        margins = self.margins(texts)
        families = sorted({family_of(x) for x in self.langs})
        family, sure = self._winner(margins, [f"*{f}" for f in families])
        lang = np.zeros(len(texts), np.int64)
        for k, name in enumerate(families):
            members = [x for x in self.langs if family_of(x) == name]
            best, close = self._winner(margins, members)
            here = family == k
            lang[here] = np.array([self.langs.index(m) for m in members])[best[here]]
            sure[here] = np.minimum(sure[here], close[here])
        return lang, 1 / (1 + np.exp(-2 * np.clip(sure, -100, 100)))

    def _winner(self, margins: np.ndarray, sides: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The side that wins most duels (ties: by the larger sum of margins), and its smallest margin."""
        wins, total = np.zeros((len(margins), len(sides))), np.zeros((len(margins), len(sides)))
        least = np.full((len(margins), len(sides)), 100.0)
        for k, pair in enumerate(self.pairs):
            if pair[0] in sides and pair[1] in sides:
                for side, sign in zip(pair, (1, -1)):
                    at = sides.index(side)
                    wins[:, at] += margins[:, k] * sign > 0
                    total[:, at] += np.tanh(margins[:, k] * sign) / (2 * len(self.pairs))
                    least[:, at] = np.minimum(least[:, at], margins[:, k] * sign)
        best = np.argmax(wins + total, axis=1)
        return best, least[np.arange(len(best)), best]


def fit(examples: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, epochs: int = 12, penalty: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by dual coordinate descent; ``sides`` are +1 and -1."""
    weights, bias = np.zeros(1 << BITS), 0.0
    scale = np.sqrt(np.mean([np.dot(v, v) for _, v in examples]) or 1.0)  # so that examples have length 1 on average
    examples = [(numbers, values / scale) for numbers, values in examples]
    lengths = np.array([np.dot(v, v) + 1 for _, v in examples])
    alphas, order = np.zeros(len(examples)), np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            numbers, values = examples[k]
            slope = sides[k] * (weights[numbers] @ values + bias) - 1 + alphas[k] / (2 * penalty)
            alpha = max(alphas[k] - slope / (lengths[k] + 1 / (2 * penalty)), 0.0)
            if alpha != alphas[k]:
                step = (alpha - alphas[k]) * sides[k]
                weights[numbers] += step * values
                bias += step
                alphas[k] = alpha
    return weights / scale, bias


def train_languages(docs: DataFrame, per_language: int = 1500, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on labelled documents; about ``per_language`` of each language are read, chosen by a hash of their text.

    Rows with a null language or text are left out, and copies of a text count
    as often as they were chosen. Without any labelled row the model knows no
    language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    langs = sorted(sizes)
    pairs = duels(langs)
    if not pairs:
        return LanguageModel(tuple(langs))
    share = F.lit(0.0)
    for name in langs:
        share = F.when(F.col("lang") == name, F.lit(min(1.0, per_language / sizes[name]))).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    types = "lang string, numbers array<int>, shares array<float>, tie bigint"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.list_(pa.int32())),
                                              pa.array([v for _, v in found], pa.list_(pa.float32())), batch.column(2)],
                                             ["lang", "numbers", "shares", "tie"])

    def learn(key: tuple, rows: pa.Table) -> pa.Table:
        pair = pairs[key[0].as_py()]
        rows = rows.sort_by([("tie", "ascending"), ("lang", "ascending")])  # the result doesn't depend on the order of arrival
        numbers, values = ([np.asarray(x) for x in rows[c].combine_chunks().to_numpy(zero_copy_only=False)] for c in ("numbers", "shares"))
        first = np.array([x == pair[0] or f"*{family_of(x)}" == pair[0] for x in rows["lang"].to_pylist()])
        weights, bias = fit(list(zip(numbers, values)), np.where(first, 1.0, -1.0))
        used = np.flatnonzero(weights)
        return pa.table({"duel": pa.array([key[0].as_py()], pa.int32()), "bias": [float(bias)], "numbers": pa.array([used.astype(np.int32)], pa.list_(pa.int32())),
                         "weights": pa.array([weights[used].astype(np.float32)], pa.list_(pa.float32()))})

    fights = F.lit(None)
    for name in langs:
        own = [k for k, pair in enumerate(pairs) if name in pair or f"*{family_of(name)}" in pair]
        fights = F.when(F.col("lang") == name, F.array(*[F.lit(k) for k in own])).otherwise(fights)
    described = chosen.select("lang", "text", F.xxhash64("text").alias("tie")).mapInArrow(describe, types)
    machines = (described.select("*", F.explode(fights).alias("duel")).groupBy("duel")
                .applyInArrow(learn, "duel int, bias double, numbers array<int>, weights array<float>"))
    weights, bias = np.zeros((1 << BITS, len(pairs)), np.float32, order="F"), np.zeros(len(pairs))
    for row in machines.toArrow().to_pylist():
        weights[row["numbers"], row["duel"]] = row["weights"]
        bias[row["duel"]] = row["bias"]
    return LanguageModel(tuple(langs), tuple(pairs), weights, bias)


def identified(docs: DataFrame, model: LanguageModel, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """``keep``'s columns of every document, its ``lang_pred``, and ``score``: how sure the closest decision was.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. With a single known language every
    other text gets it.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.select(*[c.alias(name) for name, c in keep.items()], F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"),
                        F.col(text).alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = sent.value
            columns, letters, texts = batch.columns[:-2], batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            if known.langs:
                at, sure = known.predict(texts)
                names = pc.if_else(letters, pa.array(known.langs).take(pa.array(at)), UNKNOWN)
                sure = np.where(letters.to_numpy(zero_copy_only=False), sure, 0.0)
            else:
                names, sure = pa.array([UNKNOWN] * batch.num_rows), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*columns, names, pa.array(sure)], [*batch.schema.names[:-2], "lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-2]]
    return given.mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double"]))
