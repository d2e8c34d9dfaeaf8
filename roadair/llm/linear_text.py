"""Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader (FTRL-proximal) updates.

Each text becomes the set of its hashed n-grams. Every coordinate has its own
learning rate and an L1 threshold, so only n-grams with steady evidence get a
weight; the sparse weights are small enough to send to every task. A score is
the sum of the weights of a text's n-grams, put through the logistic function.

Training reads a bounded sample of labelled documents (``max_examples``, those
with the smallest id hashes) in one task; scoring reads every document, in
parallel, and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadair.llm.words import Words, byte_classes, hashed_words, mix


@dataclass(frozen=True)
class TextFeatures:
    """Which n-grams describe a text.

    ``gaps``: distances between the two words of a pair; 1 is a bigram, more a skip-gram.
    ``stems``: words also count cut to so many bytes, so that inflected forms share evidence.
    ``echoes``: pairs of equal words share one number, whatever the word, so that stuttering text shows.
    """

    lower: bool
    symbols: str
    gaps: tuple[int, ...] = (1,)
    stems: tuple[int, ...] = ()
    echoes: bool = False
    bits: int = 20

    def of(self, texts: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        """Pieces of the column with the feature numbers and rows of their n-grams, repeats included."""
        shift = np.uint64(64 - self.bits)
        for words in hashed_words(texts, byte_classes(self.symbols), self.lower, self.stems):
            h, rows = words.hashes, words.rows
            numbers, owners = [h >> shift, *(s >> shift for s in words.stems)], [rows] * (1 + len(self.stems))
            for gap in self.gaps:
                if len(h) > gap:
                    same = rows[gap:] == rows[:-gap]
                    left, right = h[:-gap][same], h[gap:][same]
                    pairs = mix(left * np.uint64(2 * gap + 1) + (right >> np.uint64(1)))
                    numbers.append((np.where(left == right, np.uint64(gap), pairs >> shift)) if self.echoes else pairs >> shift)
                    owners.append(rows[:-gap][same])
            yield words, np.concatenate(numbers).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class TrainingPlan:
    """FTRL-proximal settings; ``max_examples`` bounds the labelled documents that training reads."""

    max_examples: int = 12_000
    epochs: int = 4
    alpha: float = 0.02
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    seed: int = 7


@dataclass(frozen=True)
class LinearTextModel:
    """Sparse weights by feature number."""

    features: TextFeatures
    bias: float = 0.0
    numbers: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.float64))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; null and empty texts score as the bias alone."""
        dense = np.zeros(1 << self.features.bits)
        dense[self.numbers] = self.weights
        used = np.zeros(len(dense), bool)
        used[self.numbers] = True
        sums = np.full(len(texts), self.bias)
        for words, numbers, rows in self.features.of(texts):
            hit = used[numbers]
            pairs = np.unique((rows[hit] - words.first_row) << self.features.bits | numbers[hit])
            at = slice(words.first_row, words.first_row + words.row_count)
            sums[at] += np.bincount(pairs >> self.features.bits, dense[pairs & (len(dense) - 1)], words.row_count)
        return _logistic(sums)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(examples: list[np.ndarray], labels: np.ndarray, features: TextFeatures, plan: TrainingPlan) -> LinearTextModel:
    """FTRL-proximal over examples given as sets of feature numbers."""
    if not examples:
        return LinearTextModel(features)
    bias = 1 << features.bits
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    l1 = np.full(bias + 1, plan.l1)
    l1[bias] = 0.0

    def weights(at):
        steps = (plan.beta + np.sqrt(n[at])) / plan.alpha + plan.l2
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0) / steps

    order = np.random.default_rng(plan.seed)
    for _ in range(plan.epochs):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], bias)
            w = weights(at)
            slope = _logistic(w.sum()) - labels[k]
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / plan.alpha
            z[at] += slope - rate * w
            n[at] += slope * slope
    final = weights(np.arange(bias + 1))
    kept = np.flatnonzero(final[:bias])
    return LinearTextModel(features, float(final[bias]), kept, final[kept])


def train(docs: DataFrame, labels: DataFrame, label: str, features: TextFeatures, plan: TrainingPlan,
          doc_id: str = "doc_id", text: str = "text") -> LinearTextModel:
    """Fit on documents joined with ``labels`` by id; labels other than 0 and 1 are left out.

    Of the labels, the ``max_examples`` with the smallest id hashes are used.
    Without any labelled document every text scores 0.5.
    """
    sample = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_label").limit(plan.max_examples))
    # The sample has at most max_examples rows of two numbers each, so it always fits a broadcast.
    given = docs.select(F.col(doc_id).alias("_own"), F.col(text).alias("_text"))
    chosen = given.join(F.broadcast(sample), F.col("_own") == F.col("_id")).select("_text", "_label", "_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for words, numbers, rows in features.of(batch.column(0)):
                pairs = np.unique((rows - words.first_row) << features.bits | numbers)
                ends = np.searchsorted(pairs >> features.bits, np.arange(1, words.row_count))
                sets += [s.astype(np.int32) for s in np.split(pairs & ((1 << features.bits) - 1), ends)]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int32())), batch.column(1), batch.column(2)],
                                             ["features", "label", "id"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, marks, ids = [], [], []
        for batch in batches:
            column = batch.column(0)
            values, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
            sets += [values[a:b] for a, b in zip(ends, ends[1:])]
            marks.append(batch.column(1).to_numpy())
            ids.append(batch.column(2).to_numpy(zero_copy_only=False))
        if sets:
            order = np.argsort(np.concatenate(ids), kind="stable")  # the result doesn't depend on the order of arrival
            model = fit([sets[k] for k in order], np.concatenate(marks)[order], features, plan)
            yield pa.RecordBatch.from_arrays([pa.array([model.bias]), pa.array([model.numbers], pa.list_(pa.int64())),
                                              pa.array([model.weights], pa.list_(pa.float64()))], ["bias", "numbers", "weights"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    found = (chosen.mapInArrow(extract, f"features array<int>, label double, id {id_type}").repartition(1)
             .mapInArrow(learn, "bias double, numbers array<bigint>, weights array<double>").toArrow())
    if not found.num_rows:
        return LinearTextModel(features)
    row = found.to_pydict()
    return LinearTextModel(features, row["bias"][0], np.array(row["numbers"][0], np.int64), np.array(row["weights"][0]))


def scored(docs: DataFrame, model: LinearTextModel, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """``keep``'s columns of every document, and ``score``: the model's probability of label 1 for its whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.select(*[c.alias(name) for name, c in keep.items()], F.col(text).alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sent.value.score(batch.column(len(columns))))],
                                             [*batch.schema.names[:-1], "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1])
    return given.mapInArrow(score, f"{fields}, score double")
