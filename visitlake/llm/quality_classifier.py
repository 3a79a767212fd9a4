"""Classify document quality with a factorisation machine.

Features are hashed words, statistics of the text's structure in bins, and its
length. Every pair of features interacts through low-rank factors; half the
difference between the squared sum and the sum of squares gives all pairs in
one pass over the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.arrays import LOWER_BYTE, fingerprints, slices, sums, words

WORDS, BINS = 1 << 14, 12


def kind_of(*characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(b"".join(characters)))


#: Kinds of characters whose share of the text is a statistic: capitals, digits, markup and money signs, marks of
#: emphasis, ASCII punctuation of sentences, line breaks.
KINDS = (kind_of(bytes(range(65, 91))), kind_of(b"0123456789"), kind_of(b"#*$%&|<>{}[]=_~^\\/"), kind_of(b"!?"), kind_of(b".,;:"), kind_of(b"\n"))
STATISTICS = len(KINDS) + 4
SIZE = WORDS + STATISTICS * BINS


def features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of a slice of texts, and where those of each text begin.

    Words weigh by the root of their share; each statistic switches on one bin.
    """
    begin, end, first = words(data, rows)
    n, length = np.diff(first), np.maximum(np.diff(rows), 1)
    docs = len(n)
    of = np.repeat(np.arange(docs), n)
    word = (fingerprints(data, begin, end, LOWER_BYTE) >> np.uint64(64 - 14)).astype(np.int64)
    pairs, times = np.unique(of * WORDS + word, return_counts=True)
    distinct = np.bincount(pairs // WORDS, minlength=docs)
    share = np.sqrt(times / np.maximum(n, 1)[pairs // WORDS])
    again = np.zeros(len(of))
    again[1:] = (word[1:] == word[:-1]) & (of[1:] == of[:-1])
    stats = np.column_stack([
        *(np.log2(1 + 1000 * sums(k[data].astype(np.int64), rows) / length) for k in KINDS),
        np.log2(1 + n) * 0.7,
        10 * distinct / np.maximum(n, 1),
        np.bincount(of, end - begin, docs) / np.maximum(n, 1) * 0.7,
        10 * np.bincount(of, again, docs) / np.maximum(n, 1),
    ])
    bins = WORDS + np.arange(STATISTICS) * BINS + np.clip(stats, 0, BINS - 1).astype(np.int64)
    at = np.concatenate([pairs // WORDS, np.repeat(np.arange(docs), STATISTICS)])
    order = np.argsort(at, kind="stable")
    numbers = np.concatenate([pairs % WORDS, bins.ravel()])[order]
    values = np.concatenate([share, np.ones(docs * STATISTICS)])[order].astype(np.float32)
    return numbers, values, np.concatenate([[0], np.cumsum(distinct + STATISTICS)])


@dataclass
class FactorisationMachine:
    """``bias + sum(weight * x) + sum over pairs(factor . factor * x * x)``, through a logistic function."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def points(self, numbers: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        each = self.factor[numbers] * values[:, None]
        total = sums(each, first)
        pairs = 0.5 * (total**2 - sums(each**2, first)).sum(1)
        return self.bias + sums(self.weight[numbers] * values, first) + pairs, total

    def score(self, numbers: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.points(numbers, values, first)[0].astype(float), -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 12_000, rank: int = 6, epochs: int = 12,
        seed: int = 7) -> FactorisationMachine:
    """Train on labelled documents (``labels``: ``doc_id`` and a ``label`` of 0 or 1; other labels are left out).

    ``max_rows`` is about how many are used, chosen by a hash of their id; their
    features are all that reaches the driver. Without labels every text scores
    one half.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("y IN (0, 1)")
    part = max_rows / max(1, labels.count())
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)))  # about max_rows
    some = docs.select("doc_id", "text").join(chosen, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = batch.column("y").to_numpy()
            for row, data, rows in slices(batch.column("text")):
                numbers, values, first = features(data, rows)
                cut = lambda x, kind, first=first: [x[a:b].astype(kind).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(y[row:row + len(rows) - 1]), pa.array(cut(numbers, np.uint16), pa.binary()),
                                                  pa.array(cut(values, np.float16), pa.binary())], ["y", "numbers", "value"])

    seen = some.select("text", "y").mapInArrow(read, "y int, numbers binary, value binary").toArrow().sort_by([("y", "ascending"), ("numbers", "ascending")])
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(0.0, np.zeros(SIZE, np.float32), rng.normal(0, 0.02, (SIZE, rank)).astype(np.float32))
    y = seen["y"].to_numpy()
    numbers = [np.frombuffer(x, np.uint16).astype(np.int64) for x in seen["numbers"].to_pylist()]
    values = [np.frombuffer(x, np.float16).astype(np.float32) for x in seen["value"].to_pylist()]
    past, past_factor, past_bias = np.full(SIZE, 1e-6), np.full((SIZE, rank), 1e-6), 1e-6
    for epoch in range(epochs):  # AdaGrad over small batches
        order, rate = rng.permutation(len(y)), 0.1 / (1 + epoch / 4)
        for at in np.array_split(order, max(1, len(y) // 64)) if len(y) else ():
            i, x = np.concatenate([numbers[k] for k in at]), np.concatenate([values[k] for k in at])
            first = np.concatenate([[0], np.cumsum([len(numbers[k]) for k in at])])
            points, total = machine.points(i, x, first)
            error = np.repeat((1 / (1 + np.exp(-np.clip(points, -30, 30))) - y[at]) / len(at), np.diff(first)) * x
            used, where = np.unique(i, return_inverse=True)
            slope = np.bincount(where, error, len(used)) + 1e-5 * machine.weight[used]
            pull = error[:, None] * (np.repeat(total, np.diff(first), axis=0) - machine.factor[i] * x[:, None])
            bend = np.column_stack([np.bincount(where, pull[:, f], len(used)) for f in range(rank)]) + 1e-4 * machine.factor[used]
            past[used] += slope**2
            past_factor[used] += bend**2
            machine.weight[used] -= rate * slope / np.sqrt(past[used])
            machine.factor[used] -= 0.3 * rate * bend / np.sqrt(past_factor[used])
            tilt = float((1 / (1 + np.exp(-np.clip(points, -30, 30))) - y[at]).mean())
            past_bias += tilt**2
            machine.bias -= rate * tilt / past_bias**0.5
    return machine


def score(docs: DataFrame, machine: FactorisationMachine, column: str = "score") -> DataFrame:
    """``docs`` with the likelihood of good quality in ``column``, which replaces a column of that name.

    Every row is scored by its whole text; a null text counts as empty, and an
    empty one is scored by its statistics.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(*features(data, rows)) for _, data, rows in slices(batch.column("text"))]
            yield batch.append_column(column, pa.array(np.concatenate([np.zeros(0), *found])))

    return docs.mapInArrow(judge, docs.withColumn(column, F.lit(0.0)).schema)
