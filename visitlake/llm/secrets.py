"""Find credentials in texts with a trigram index.

From each rule's pattern a Boolean query over trigrams is derived. Blocks of
documents get an inverted index of the trigrams that the queries mention, the
queries intersect and unite its postings, and the pattern itself runs only over
the candidates. A rule without a mandatory trigram runs over every text.

Indexes live as long as their block, so nothing is shuffled or kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.arrays import slices

#: Most strings that a part of a pattern is spelled out into.
MOST = 64


@dataclass(frozen=True)
class Rule:
    """Credentials of one ``kind``: matches of ``pattern`` (ASCII case ignored if ``any_case``) that are long enough,
    as a whole and in the group ``secret``."""

    kind: str
    pattern: str
    any_case: bool = False
    secret: int = 0
    least: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*"),
)


def spellings(node) -> list[str] | None:
    """All strings that a parsed pattern can match, in lower case, if they are few; else None."""
    kind, value = node
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is op.SUBPATTERN:
        return joined(value[3])
    if kind is op.BRANCH:
        each = [joined(branch) for branch in value[1]]
        return None if None in each else [x for some in each for x in some]
    if kind is op.MAX_REPEAT and value[1] <= 4:
        one = joined(value[2])
        return one and [x * n for x in one for n in range(value[0], value[1] + 1)]
    return None


def joined(nodes) -> list[str] | None:
    out = [""]
    for node in nodes:
        more = spellings(node)
        if more is None or len(out) * len(more) > MOST:
            return None
        out = [a + b for a in out for b in more]
    return out


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives, each a set of trigrams that a match must all have; None if some match needs none.

    Taken from the stretch of the pattern whose spellings have the most trigrams.
    """
    best, nodes = None, list(parser.parse(pattern))
    for start in range(len(nodes)):
        for end in range(start + 1, len(nodes) + 1):
            texts = joined(nodes[start:end])
            if texts is None:
                break
            query = [frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts]
            if all(query) and (best is None or min(map(len, query)) > min(map(len, best))):
                best = query
    return best


class TrigramIndex:
    """Postings (row numbers) of chosen ASCII trigrams over a block of texts, letters in lower case."""

    def __init__(self, wanted: set[str]) -> None:
        self.number = {t: i + 1 for i, t in enumerate(sorted(wanted))}
        self.table = np.zeros(1 << 21, np.uint8 if len(wanted) < 255 else np.uint32)
        for t, i in self.number.items():
            self.table[(ord(t[0]) << 14) | (ord(t[1]) << 7) | ord(t[2])] = i
        self.fold = np.array([c + 32 if 65 <= c <= 90 else c if c < 128 else 0 for c in range(256)], np.uint32)
        self.postings: dict[str, set[int]] = {}

    def read(self, texts: pa.Array) -> None:
        self.postings = {t: set() for t in self.number}
        names = [None, *self.number]
        for row, data, rows in slices(texts):
            b = self.fold[data]
            found = self.table[(b[:-2] << np.uint32(14)) | (b[1:-1] << np.uint32(7)) | b[2:]] if len(b) > 2 else b[:0]
            at = np.flatnonzero(found)
            of = np.searchsorted(rows, at, "right") - 1
            for pair in np.unique(of * len(names) + found[at]).tolist():
                self.postings[names[pair % len(names)]].add(row + pair // len(names))

    def candidates(self, query: list[frozenset[str]]) -> set[int]:
        return set().union(*(set.intersection(*(self.postings[t] for t in all_of)) for all_of in query))


def finder(rules: tuple[Rule, ...]) -> Callable[[pa.Array], list[list[tuple[int, int, int]]]]:
    """A function from a column of texts to the spans (start, end, rule number) of each, sorted."""
    queries = [trigram_query(r.pattern) for r in rules]
    patterns = [r.compiled() for r in rules]
    index = TrigramIndex({t for q in queries if q for all_of in q for t in all_of})

    def find(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        index.read(texts)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
            for row in range(len(texts)) if query is None else sorted(index.candidates(query)):
                for m in pattern.finditer(texts[row].as_py() or ""):
                    if len(m[0]) >= rule.least if not rule.secret else len(m[rule.secret]) >= rule.least:
                        spans[row].append((m.start(), m.end(), k))
        return [sorted(s, key=lambda x: (x[0], x[2])) for s in spans]

    return find


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ``doc_id`` of every row and its ``spans`` (``kind``, ``start``, ``end``; code points, end exclusive) by
    start, then in the order of the rules.

    Matches of one rule don't overlap; those of different rules may. Null and
    empty texts have none. Repeated rows are searched each.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(rules)
        for batch in batches:
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, b, k in s] for s in find(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each credential replaced by its kind in angle brackets, overlapping ones by the first's kind.
    ``n_chars``, if there, follows the text. Texts without credentials stay as they are."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(rules)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(find(batch.column("text"))):
                if spans:
                    text, out, done = texts[row], [], 0
                    for start, end, k in spans:
                        if start >= done:
                            out += [text[done:start], f"<{rules[k].kind}>"]
                        done = max(done, end)
                    texts[row] = "".join([*out, text[done:]])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    cleaned = docs.mapInArrow(clean, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
