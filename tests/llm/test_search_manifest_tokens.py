"""Ranked search, the manifest and byte-pair tokens against plain versions, on small rows made up here, odd ones included."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm import plain
from visitlake.llm import byte_pairs, jobs, manifest, ranked_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score long, place string, total int"


def rows(n: int, seed: int = 1) -> list[tuple]:
    """Made-up documents of few different words: null and empty texts, copies, a null language, and columns with clashing names."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["Alpha", "beta", "ÉTÉ", "the", "x1", "gamma's", "zz", "漢字"]) + draw.choice(["", "", ",", ".", "\n"])
    texts = [None, "", " .,! "] + [" ".join(word() for _ in range(draw.choice([1, 5, 30]))) for _ in range(n - 3)]
    return [(3 * i - 50, texts[i - i % 4 // 3], ["en", None, "de", "", "fr"][min(i % 7, 4)], None if i % 5 else "s", i, 7, "p", 1) for i in range(n)]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain.lower(text or ""))


def ranking(docs: dict, items: dict, most: int) -> dict:
    own = {k: Counter(terms(t)) for k, t in docs.items()}
    size = {k: c.total() for k, c in own.items()}
    documents, total, holders = sum(n > 0 for n in size.values()), sum(size.values()), Counter(w for c in own.values() for w in c)
    out = {}
    for item, text in items.items():
        score = {k: sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * (25 + 75 * size[k] * documents // total)))
                        for w in terms(text) if w in c) for k, c in own.items()}
        out |= {(item, i + 1): (k, score[k]) for i, k in enumerate(sorted((k for k in score if score[k] > 0), key=lambda k: (-score[k], k))[:most])}
    return out


def test_search_ranks_like_a_plain_version(spark, monkeypatch):
    docs = rows(300)
    items = {1: "Alpha beta beta", 2: "the 漢字, the été?", 3: None, 4: "...", 5: "unknown words", None: "zz X1"}
    found = lambda: {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranked_search.search(
        spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    want = ranking({r[0]: r[1] for r in docs}, items, 10)
    assert found() == want and len(want) == 30
    monkeypatch.setattr(ranked_search, "INDEX_BYTES", 20)  # several blocks of questions
    monkeypatch.setattr(ranked_search, "CELLS", 50)
    assert found() == want


def test_search_without_documents_or_questions(spark):
    docs, items = spark.createDataFrame(rows(20), SCHEMA), spark.createDataFrame([("a", "alpha"), ("a", "alpha beta")], "item_id string, text string")
    assert ranked_search.search(docs.limit(0), items).count() == ranked_search.search(docs, items.limit(0)).count() == ranked_search.search(docs.limit(3), items).count() == 0
    # Rows of one question are joined; a repeated document without an id ranks beside itself.
    twice = docs.where("text IS NOT NULL").withColumn("doc_id", F.lit(None).cast("long"))
    assert [r["rank"] for r in ranked_search.search(twice.unionAll(twice), items, 4).orderBy("rank").collect()] == [1, 2, 3, 4]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc, text, lang, source, n = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n, text)))


def root_of(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0]


@pytest.mark.parametrize("n", [4, 60, 4000])
def test_manifest_proves_each_document(spark, n):
    own = rows(n)
    docs = spark.createDataFrame(own, SCHEMA).repartition(3)
    published = manifest.publish(docs)
    groups = {}
    for r in own:
        groups.setdefault(r[2], []).append(leaf(r))
    roots = {g: root_of(leaves) for g, leaves in groups.items()}
    order = sorted(roots, key=lambda g: (g is not None, (g or "").encode()))
    assert published.root == root_of([roots[g] for g in order])

    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.verify(changed, published).collect()}
    assert len(got) == n
    for r in own:
        found = got[r[0]]
        node = leaf(r)
        assert (found.leaf, found.subroot) == (node, roots[r[2]]) and found.verified == (r[0] % 2 != 0 or r[1] is None) == (found.folded_root == published.root)
        for s in found.proof:
            node = digest(s.left, node, s.right)
        assert node == published.root


def test_manifest_of_odd_rows(spark):
    own = rows(30)
    docs = spark.createDataFrame(own, SCHEMA)
    published = manifest.publish(docs.unionAll(docs))
    assert published.root == manifest.publish(docs).root and manifest.publish(docs.limit(0)).root is None
    # A row without an id, one that was never published, one under another language, and a second one under a known id.
    odd = [(None, "a", "en"), (10**12, "a", "en"), (own[0][0], own[0][1], "xx"), (own[3][0], "other", own[3][2])]
    got = manifest.verify(spark.createDataFrame([(*r, None, None, None, None, None) for r in odd], SCHEMA), published).collect()
    assert not any(r.verified for r in got) and {r.leaf for r in got} == {None, leaf(own[3])}
    assert manifest.verify(docs, manifest.publish(docs.limit(0))).where("NOT verified").count() == 30
    both = manifest.publish(docs.unionAll(docs.withColumn("text", F.lit("second"))))
    assert manifest.verify(docs, both).where("verified").count() + manifest.verify(docs.withColumn("text", F.lit("second")), both).where("verified").count() == 30


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_are_those_of_merging(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, draw = byte_pairs.Encoder(ranks), random.Random(2)
    # Repeats, code, other scripts, odd spaces, and characters that not every version of Unicode knows.
    pools = ["ab", "aab ", "the and ing  \n\t", "0123456789abcdef", ".-=_ \n", "éà漢字かな กขค", " \x1c\x1d\x85\xa0  a", "'sStdl l1a\U0003d8b7\U000125e4", "<|endoftext|> "]
    texts = ["".join(draw.choices(draw.choice(pools), k=draw.randint(0, 60))) for _ in range(5000)] + ["a" * 50000, " " * 5000 + "x", "ab" * 9999]
    assert [encoder(t) for t in texts] == [library.encode_ordinary(t) for t in texts]


def test_remembered_words_take_little_memory(ranks):
    encoder, draw = byte_pairs.Encoder(ranks), random.Random(3)
    encoder("warm up")
    words = {"".join(draw.choices("abcdefghij", k=12)) for _ in range(20000)}
    text = " ".join(words)
    tracemalloc.start()
    encoder(text)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 250 * len(words)


def test_tokens_of_a_table_read_back(spark, ranks):
    docs = spark.createDataFrame(rows(50), SCHEMA)
    encoded = byte_pairs.encode_texts(docs, ranks)
    back = {r.doc_id: (r.tokens, bytes(r.data).decode()) for r in byte_pairs.decode_tokens(encoded, ranks).collect()}
    assert {k: text for k, (_, text) in back.items()} == {r[0]: r[1] or "" for r in rows(50)} and back[-50][0] == []
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0
    missing = encoded.withColumn("tokens", F.when(F.col("doc_id") < 0, F.col("tokens")))
    assert {r.doc_id for r in byte_pairs.decode_tokens(missing, ranks).where("data IS NULL").collect()} == {r[0] for r in rows(50) if r[0] >= 0}


def test_digests_of_jobs(spark, sf0001):
    texts = {r.doc_id: r.text for r in jobs.read(spark, sf0001, "documents").collect()}
    got = {r.doc_id: r for r in jobs.repeated_passages_removed(spark, sf0001).collect()}
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in got.items()} == {k: (n, gone, plain.sha(kept)) for k, (n, gone, kept) in plain.repeats(texts).items()}
    items = [tuple(r) for r in jobs.read(spark, sf0001, "benchmark").select("item_id", "text").collect()]
    for r in jobs.benchmark_contamination(spark, sf0001).collect():
        n, hit, found = plain.contamination(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(found), plain.sha(",".join(found)), hit > 0)
