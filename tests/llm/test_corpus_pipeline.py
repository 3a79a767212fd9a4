"""Each stage of the corpus pipeline on a small corpus with made-up rows added, and all of them in turn."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from visitlake.llm.jobs import read

COPY, LEAK, SECRET, NO_ID = 10_001, 10_002, 10_003, "no id"


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    """The corpus with a near copy of its longest text, a leaked question, a made-up password, and odd rows."""
    given = read(spark, sf0001, "documents")
    longest = given.orderBy(F.length("text").desc(), "doc_id").first()
    question = read(spark, sf0001, "benchmark").orderBy("item_id").first()["text"]
    own = " ".join(f"plain{i}" for i in range(60))
    texts = [(COPY, longest["text"] + " more", "web"), (LEAK, f"{own} {question} {own[:200]}", "web"), (None, longest["text"], NO_ID),
             (SECRET, " ".join(f"other{i}" for i in range(60)) + " password: correct1horse", None), (10_004, None, "web"), (10_005, "", None)]
    added = spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in texts], given.schema)
    return given.unionByName(added).withColumn("_quality", F.lit("own")).cache()


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_stages_only_remove_rows_for_their_own_reason(spark, sf0001, docs):
    before = rows(docs)
    good = corpus_pipeline.keep_good(spark, docs, sf0001)
    assert good.columns == docs.columns and rows(good) <= before
    labels = {r.doc_id: r.quality for r in read(spark, sf0001, "labels").collect()}
    kept = {r.doc_id for r in good.collect()}
    known = [i for i in labels if labels[i] in (0, 1)]
    assert sum((i in kept) == bool(labels[i]) for i in known) > 0.9 * len(known)

    distinct = corpus_pipeline.keep_distinct(spark, docs, sf0001)
    assert distinct.columns == docs.columns and rows(distinct) <= before
    left = distinct.collect()
    assert not {COPY} & {r.doc_id for r in left} and NO_ID not in {r.source for r in left}
    assert {LEAK, SECRET, 10_004, 10_005} <= {r.doc_id for r in left}

    clean = corpus_pipeline.keep_clean(spark, docs, sf0001)
    assert clean.columns == docs.columns and rows(clean) <= before
    left = {r.doc_id for r in clean.collect()}
    assert LEAK not in left and {SECRET, 10_004, 10_005} <= left


def test_secrets_are_replaced_and_no_document_goes(spark, sf0001, docs):
    hidden = corpus_pipeline.hide_secrets(spark, docs, sf0001)
    assert hidden.columns == docs.columns and hidden.count() == docs.count()
    text = hidden.where(F.col("doc_id") == SECRET).first()["text"]
    assert "correct1horse" not in text and text.startswith("other0 other1")


def test_the_mix_repeats_documents_up_to_three_times(spark, sf0001, docs):
    mixed = corpus_pipeline.mix(spark, docs, sf0001)
    taken, given = rows(mixed), rows(docs)
    assert mixed.columns == docs.columns and taken.keys() <= given.keys()
    assert taken and all(n <= 3 * given[row] for row, n in taken.items())


def test_all_stages_in_turn(spark, sf0001):
    given = read(spark, sf0001, "documents")
    mixed = corpus_pipeline.run(spark, sf0001)
    assert set(given.columns) <= set(mixed.columns)
    assert {r.doc_id for r in mixed.collect()} < {r.doc_id for r in given.collect()}
    assert corpus_pipeline.keep_clean(spark, mixed, sf0001).count() == mixed.count() > 0
