"""Infer each document's mixture of languages.

Every word gets a likelihood under each language from its byte trigrams.
Expectation-maximisation then estimates the document's language proportions,
and the set of languages is chosen by penalised likelihood: another language
joins only if it explains the words so much better than its cost. The document
takes the language with the largest part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.arrays import slices, sums, words

BUCKETS = 1 << 15
UNDETERMINED = "und"
#: Letters, marks and digits count; ASCII punctuation and space are one symbol, A-Z are a-z.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)], np.uint32)


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each byte."""
    b = np.concatenate([[np.uint32(32)], FOLD[data], [np.uint32(32)]]).astype(np.uint32)
    x = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return (x * np.uint32(2654435761)) >> np.uint32(32 - 15)


@dataclass(frozen=True)
class LanguageModel:
    """``log_p[language, bucket]``: log-likelihood of a trigram; the row order is that of ``languages``."""

    languages: tuple[str, ...]
    log_p: np.ndarray


def fit(labelled: DataFrame, max_rows: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Of a language with more than ``max_rows`` documents a sample of about that
    many is used, chosen by a hash of the text. The trigram counts that reach
    the driver have a fixed size per language.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rates = {r["lang"]: min(1.0, max_rows / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32))
    languages = tuple(sorted(rates))
    part = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, rates[k]))), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            for row, data, rows in slices(batch.column("text")):
                of = np.repeat(lang[row:row + len(rows) - 1], np.diff(rows))
                total += np.bincount(of * BUCKETS + trigrams(data), minlength=total.size).reshape(total.shape)
        at, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "bucket": bucket, "n": total[at, bucket]})

    counts = sample.mapInArrow(count, "at long, bucket long, n long").groupBy("at", "bucket").agg(F.sum("n").alias("n")).toPandas()
    p = np.full((len(languages), BUCKETS), smoothing)
    p[counts["at"], counts["bucket"]] += counts["n"]
    return LanguageModel(languages, np.log(p / p.sum(1, keepdims=True)).astype(np.float32))


def mixtures(likelihood: np.ndarray, first: np.ndarray, penalty: float, rounds: int) -> np.ndarray:
    """Language proportions of each document, from its words' likelihoods (words by languages). Languages are added until
    the next one isn't worth its cost."""
    n, langs = np.diff(first), likelihood.shape[1]
    size, of = np.maximum(n, 1)[:, None], np.repeat(np.arange(len(n)), n)

    def climb(parts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(steps):
            own = likelihood * parts[of]
            parts = sums(own / own.sum(1, keepdims=True), first) / size
        return parts, sums(np.log((likelihood * parts[of]).sum(1)), first)

    whole, _ = climb(np.full((len(n), langs), 1 / langs, np.float32), rounds)
    rank = np.argsort(np.argsort(-whole, axis=1, kind="stable"), axis=1)
    best, cost, better = whole, np.full(len(n), np.inf), np.ones(len(n), bool)
    for k in range(1, langs + 1):
        chosen = np.where(rank < k, whole + 1e-6, 0).astype(np.float32)
        parts, fit = climb(chosen / chosen.sum(1, keepdims=True), 0 if k == 1 else rounds // 2)
        now = -2 * fit + penalty * k * np.log(size[:, 0] + 1)
        better &= now < cost
        if not better.any():
            break
        best, cost = np.where(better[:, None], parts, best), np.where(better, now, cost)
    return best


def predict(docs: DataFrame, model: LanguageModel, penalty: float = 2.0, rounds: int = 6) -> DataFrame:
    """The ``doc_id`` of every row with ``lang_pred``, ``score`` (its part of the words, 0 to 1) and ``languages``,
    the number of languages in the text.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model knows no language. Rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, log_p = np.array([*shared.value.languages, UNDETERMINED], object), shared.value.log_p
        for batch in batches:
            best, score = np.full(len(batch), len(log_p)), np.zeros(len(batch))
            several = np.zeros(len(batch), np.int32)
            for row, data, rows in slices(batch.column("text")) if len(log_p) else ():
                begin, _, first = words(data, rows)
                if not len(begin):
                    continue
                gram, blank = trigrams(data), FOLD[data] == 32
                each = np.empty((len(begin), len(log_p)), np.float32)
                for k, p in enumerate(log_p):
                    value = p[gram]
                    value[blank] = 0
                    each[:, k] = np.add.reduceat(value, begin)
                likelihood = np.exp(np.maximum(each - each.max(1, keepdims=True), -30))
                parts = mixtures(likelihood, first, penalty, rounds)
                at = slice(row, row + len(rows) - 1)
                best[at], score[at], several[at] = parts.argmax(1), parts.max(1), (parts > 0).sum(1)
            none = ~np.array(batch.column("has_letter"), bool)
            best[none], score[none], several[none] = len(log_p), 0, 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(several)],
                                             ["doc_id", "lang_pred", "score", "languages"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(infer, f"doc_id {kind}, lang_pred string, score double, languages int")
