"""Find the documents that answer each of many questions best.

The search runs in reverse. The questions, few against the corpus, become an
inverted index from term to questions, which is broadcast. Every document's term
counts stream through it once, and each task keeps a bounded heap of the best
documents per question. Merging the heaps gives the ranking.

1. Documents are cut into terms once. Of each, only the counts of terms that
   some question has are stored.
2. The stored counts give the statistics of the corpus: documents, terms, and
   documents per term.
3. The stored counts are scored against the index.

Questions that together exceed a bound are searched for in several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop
from math import floor, inf, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.arrays import IS_MARK, LOWER_BYTE, fingerprints, slices, words
from visitlake.sources.state import shared_folder

#: Bytes of questions that one index is made of; it takes up to about ten times as much memory.
INDEX_BYTES = 1 << 23
#: Scores, and additions to them, that a task works on together.
CELLS = 1 << 21


def terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each piece of a text column its first row, the fingerprints of its terms (A-Z as a-z) and the first term of each row."""
    for row, data, rows in slices(texts):
        begin, end, first = words(data, rows, IS_MARK)
        yield row, fingerprints(data, begin, end, LOWER_BYTE), first


@dataclass
class Index:
    """Which questions have a term, and how often: those of term ``t`` (a place in ``vocabulary``) are
    ``question[first[t]:first[t + 1]]``, with ``times`` likewise. ``weight`` is the terms', set once the corpus is counted."""

    ids: pa.Array
    vocabulary: np.ndarray
    first: np.ndarray
    question: np.ndarray
    times: np.ndarray
    weight: np.ndarray | None = None


def build_index(items: pa.Table) -> Index:
    """Rows with the same ``item_id`` are one question with the terms of all of them."""
    ids = items["item_id"].combine_chunks().dictionary_encode("encode")
    of, found = [], []
    for row, term, first in terms(items["text"].combine_chunks()):
        of.append(np.repeat(ids.indices.to_numpy()[row:row + len(first) - 1], np.diff(first)))
        found.append(term)
    vocabulary, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
    pairs, times = np.unique(place * max(len(ids.dictionary), 1) + np.concatenate([np.zeros(0, np.int64), *of]), return_counts=True)
    term, question = np.divmod(pairs, max(len(ids.dictionary), 1))
    return Index(ids.dictionary, vocabulary, np.searchsorted(term, np.arange(len(vocabulary) + 1)), question, times)


def count_terms(index: Broadcast[Index]):
    """Of each document the number of all its terms, and which terms of the index it has (places in the vocabulary) how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.vocabulary
        for batch in batches:
            for row, term, first in terms(batch.column("text")):
                n = np.diff(first)
                place = np.minimum(np.searchsorted(known, term), len(known) - 1)
                hit = np.flatnonzero(known[place] == term)
                pairs, times = np.unique(np.repeat(np.arange(len(n)), n)[hit] * len(known) + place[hit], return_counts=True)
                of, place = np.divmod(pairs, len(known))
                cuts = pa.array(np.searchsorted(of, np.arange(len(n) + 1)), pa.int32())
                own = lambda x, cuts=cuts: pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(n)), pa.array(n, pa.int64()), own(place), own(times)],
                                                 ["doc_id", "n", "terms", "times"])

    return count


def score_block(index: Index, size: np.ndarray, of: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Scores (documents by questions) of documents with length factor ``size``, whose terms are (``of``, ``term``, ``times``)."""
    value = index.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * size[of]))
    n = index.first[term + 1] - index.first[term]
    at = np.repeat(np.arange(len(term)), n)
    entry = np.arange(len(at)) + np.repeat(index.first[term] - np.cumsum(n) + n, n)
    score = np.zeros(len(size) * len(index.ids), np.int64)
    np.add.at(score, of[at] * len(index.ids) + index.question[entry], value[at] * index.times[entry])
    return score.reshape(len(size), -1)


def best_documents(index: Broadcast[Index], documents: int, total: int, most: int):
    """The ``most`` best documents of each question within a task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        heaps: list[list[tuple[int, float]]] = [[] for _ in own.ids]
        bar = np.ones(len(heaps), np.int64)  # the least score that can still enter
        for batch in batches:
            ids, size = batch.column("doc_id").to_pylist(), 25 + 75 * batch.column("n").to_numpy() * documents // total
            first = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
            term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            work = np.concatenate([[0], np.cumsum(own.first[term + 1] - own.first[term])])[first] + np.arange(len(first)) * len(heaps)
            start = 0
            while start < len(ids):
                end = max(start + 1, int(np.searchsorted(work, work[start] + CELLS, "right")) - 1)
                part = slice(first[start], first[end])
                of = np.repeat(np.arange(end - start), np.diff(first[start:end + 1]))
                score = score_block(own, size[start:end], of, term[part], times[part])
                enough = np.partition(score, -most, axis=0)[-most] if len(score) > most else 0
                for doc, k in zip(*(x.tolist() for x in np.nonzero(score >= np.maximum(bar, enough))), strict=True):
                    entry = int(score[doc, k]), -inf if ids[start + doc] is None else -ids[start + doc]
                    if len(heaps[k]) < most:
                        heappush(heaps[k], entry)
                    else:
                        heappushpop(heaps[k], entry)
                        bar[k] = heaps[k][0][0]
                start = end
        question = np.repeat(np.arange(len(heaps)), [len(h) for h in heaps])
        best = [entry for heap in heaps for entry in heap]
        yield pa.RecordBatch.from_arrays([own.ids.take(pa.array(question)), pa.array([None if d == -inf else -d for _, d in best], pa.int64()),
                                          pa.array([s for s, _ in best], pa.int64())], ["item_id", "doc_id", "score"])

    return search


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """For each question of ``items`` (``item_id``, ``text``) the ``most`` best of ``docs``: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, in any case of A-Z. A term counts more the fewer
    documents have it, and less with each repeat and in longer documents. ``doc_id`` is a whole number; of equal scores
    the smaller goes first, null last. Repeated documents rank beside each other. Documents without a term in common,
    null and empty texts rank nowhere, and a question without terms, or over no documents, has no rows.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES)
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for block in range(blocks):
        index = build_index(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if not len(index.vocabulary):
            continue
        folder = shared_folder(spark, "search", fresh=True)
        counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            count_terms(spark.sparkContext.broadcast(index)), "doc_id long, n long, terms array<int>, times array<int>")
        counted.write.parquet(folder)
        counted = spark.read.parquet(folder)
        documents, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not total:
            continue
        have = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        holders = np.zeros(len(index.vocabulary), np.int64)
        holders[have["term"]] = have["count"]
        index.weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()])
        best = best_documents(spark.sparkContext.broadcast(index), documents, total, most)
        found = found.unionAll(counted.where("size(terms) > 0").mapInArrow(best, found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
