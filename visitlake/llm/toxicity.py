"""Score toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand
for letters become the letters they imitate. An Aho-Corasick automaton then
finds all lexicon entries in one pass. Entries are beginnings of words, so
inflected forms count too; entries inside an exception phrase don't count. The
weights found are normalised by the length of the text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.columns import bind

#: Cyrillic and Greek letters and the Latin letters they look like.
LOOKALIKES = {"а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
              "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
              "τ": "t", "υ": "u", "χ": "x"}
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Invisible characters are dropped; other ASCII signs and controls separate words.
INVISIBLE = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
FOLD = ({i: " " for i in range(128) if not chr(i).isalnum()} | INVISIBLE
        | {ord(k): v for k, v in (LOOKALIKES | SUBSTITUTES).items()})


def fold(text: str | None) -> str:
    """Folded words between single or more spaces, with one at either end."""
    return f" {(text or '').lower().translate(FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, phrases that excuse an entry inside them, and how a sum becomes a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0
    slope: tuple[float, float] = (1.0, 1.0)

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found


def hits(matcher: ahocorasick.Automaton, folded: str) -> list[tuple[int, float]]:
    """First letter and weight of each lexicon entry outside exception phrases; one entry a word, the heaviest."""
    if not len(matcher):
        return []
    found, excused = {}, []
    for end, (length, weight) in matcher.iter(folded):
        if weight is None:
            excused.append((end - length, end))
        else:
            start = end - length + 1
            found[start] = max(weight, found.get(start, weight))
    excused.sort()
    begins, ends = [a for a, _ in excused], list(accumulate((b for _, b in excused), max))
    inside = lambda s: (k := bisect_right(begins, s)) > 0 and s < ends[k - 1]
    return [(s, w) for s, w in found.items() if not inside(s)]


def measures(matcher: ahocorasick.Automaton, text: str | None) -> tuple[int, float, float]:
    """Entries found, their weight, and their weight per hundred words, the last two damped."""
    folded = fold(text)
    found = hits(matcher, folded)
    total = sum(w for _, w in found)
    return len(found), np.log1p(total), np.log1p(100 * total / len(folded.split())) if found else 0.0


def sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_rows`` labelled documents of either label, without copies.

    Copies would make all their words look toxic. Of documents that share the
    smallest fingerprint of three words under any of four seeds, one stays.
    """
    labels = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    part = F.when(F.col("toxic") == 1, max_rows / max(1, n.get(1, 0))).otherwise(max_rows / max(1, n.get(0, 0)))
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)))  # about max_rows of either label
    some = docs.select("doc_id", "text").join(chosen, "doc_id")
    run = lambda seed, w: F.transform(w, lambda x, i: F.xxhash64(F.lit(seed), x, F.get(w, i + 1), F.get(w, i + 2)))
    words = F.split(F.coalesce("text", F.lit("")), " ")
    least = bind(words, lambda w: F.array(*(F.array_min(run(k, w)) for k in range(4))))
    some = some.select("text", "toxic", least.alias("k")).select("text", "toxic", *(F.col("k")[k].alias(f"k{k}") for k in range(4)))
    for k in range(4):  # the one that stays doesn't depend on the order of rows
        some = some.groupBy(F.col(f"k{k}").alias("same")).agg(F.min_by(F.struct(*some.columns), F.xxhash64("text", "toxic")).alias("one")).select("one.*")
    return some.select("text", "toxic")


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, contrast: float = 3.0, certainty: float = 2.33) -> Lexicon:
    """Build the lexicon from labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    An entry must occur in three toxic documents at least, its log-odds must
    reach ``contrast``, and they must lie ``certainty`` standard errors above 0,
    so a rare word enters if its evidence is clear. ``max_rows`` bounds the documents
    of either label that are looked at; what reaches the driver is bounded by
    it too. Without toxic documents the lexicon is empty.
    """
    some = sample(docs, labels, max_rows).persist()
    n = {r["toxic"]: r["count"] for r in some.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    odds = lambda a, b: np.log((a + 0.5) / (bad + 1)) - np.log((b + 0.5) / (good + 1))

    def counted(entries) -> DataFrame:
        """Toxic (``bad``) and other (``good``) documents with each of the entries that ``entries`` finds in them."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labelled = zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True)
                seen = Counter((e, y) for text, y in labelled for e in entries(fold(text)))
                yield pa.RecordBatch.from_arrays([pa.array([e for e, _ in seen], pa.string()), pa.array([n * y for (_, y), n in seen.items()], pa.int64()),
                                                  pa.array([n * (1 - y) for (_, y), n in seen.items()], pa.int64())], ["entry", "bad", "good"])

        rows = some.mapInArrow(count, "entry string, bad long, good long")
        return rows.groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))

    def beginnings(folded: str) -> set[str]:
        return {w[:k] for w in set(folded.split()) for k in range(3, min(len(w), 12) + 1)}

    telling = (F.col("bad") + 0.5) / (bad + 1) >= (F.col("good") + 0.5) / (good + 1) * float(np.exp(contrast))
    log_odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    clear = log_odds > certainty * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    found = counted(beginnings).where((F.col("bad") >= 3) & telling & clear).collect()
    kept: dict[str, tuple[int, int]] = {}
    under: dict[str, set[str]] = defaultdict(set)  # the kept entries that begin with each key
    for entry, a, b in sorted(found, key=lambda r: (-len(r[0]), r[0])):  # the longest that loses few documents
        longer = under[entry] & kept.keys()
        if all(kept[e][0] < 0.9 * a for e in longer):
            for e in longer:
                del kept[e]
            kept[entry] = a, b
            for k in range(3, len(entry) + 1):
                under[entry[:k]].add(entry)
    weights = {e: float(odds(a, b)) for e, (a, b) in kept.items()}

    matcher = Lexicon(weights).matcher()

    def phrases(folded: str) -> set[str]:
        out = set()
        for start, _ in hits(matcher, folded):
            before, after = folded[:start].split()[-1:], folded[start:start + 200].split()[:2]
            out |= {" ".join([*before, after[0]]), " ".join(after)}
        return {p for p in out if " " in p}

    excused = tuple(sorted(p for p, a, b in counted(phrases).where("good >= 3").collect() if odds(a, b) < 0)) if weights else ()
    matcher = Lexicon(weights, excused).matcher()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [measures(matcher, t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for _, a, _ in x], pa.float64()), "b": pa.array([b for _, _, b in x], pa.float64()),
                                              "y": batch.column("toxic").cast(pa.int64())})

    seen = some.mapInArrow(measured, "a double, b double, y long").toPandas()
    some.unpersist()
    if not bad or not good:
        return Lexicon(weights, excused)
    x, y, beta = np.column_stack([np.ones(len(seen)), seen["a"], seen["b"]]), seen["y"].to_numpy(), np.zeros(3)
    for _ in range(25):  # ridge-penalised logistic regression by Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3) * 0.1, x.T @ (y - p) - 0.1 * beta)
        beta = beta + np.clip(step, -2, 2)
    return Lexicon(weights, excused, float(beta[0]), (float(beta[1]), float(beta[2])))


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The ``doc_id`` of every row, its ``score`` (0 to 1) and ``n_toxic``, the lexicon entries found.

    A null or empty text has no entries and gets the lowest score. Repeated rows
    are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        matcher = known.matcher()
        for batch in batches:
            x = np.array([measures(matcher, t.as_py()) for t in batch.column("text")]).reshape(-1, 3)
            points = known.bias + x[:, 1:] @ np.array(known.slope)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-points))), pa.array(x[:, 0].astype(np.int32))],
                                             ["doc_id", "score", "n_toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double, n_toxic int")
