"""Find and remove test questions that leaked into training documents.

The benchmark's normalised word windows form a set that is broadcast, after a
check of its size, and probed with every window of every document; hits are
verified before they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.columns import bind, settle

#: Everything in ASCII but letters and digits separates words.
NO_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Most benchmark windows that are broadcast (about 100 bytes each); a larger set is joined by shuffling.
MAX_BROADCAST_WINDOWS = 500_000


def raw_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{NO_WORD}]+"), "")


def normal_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case and other letters as they are; no word for null."""
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.transform(raw_words(text), lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, capitals, small)))


def windows_of(words: Column, width: int) -> Column:
    """``at``, ``width``, ``first`` word and ``key``, a fingerprint of all words, for each run of ``width`` words."""
    window = lambda w: F.transform(F.slice(w, 1, F.size(w) - width + 1), lambda x, i: F.struct(
        i.alias("at"), F.lit(width).alias("width"), x.alias("first"), F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))).alias("key")))
    return F.when(F.size(words) >= width, window(words)).otherwise(F.array().cast("array<struct<at:int,width:int,first:string,key:bigint>>"))


def benchmark_windows(items: DataFrame, width: int) -> DataFrame:
    """``first``, ``key``, the number of words ``width`` and the ``_items`` of each different window. An item of fewer
    words than ``width`` is one window; an item without words has none."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("w"))
    cut = F.concat(*(F.when(F.size("w") == n, windows_of(F.col("w"), n)).otherwise(F.array()) for n in range(1, width)),
                   windows_of(F.col("w"), width))
    return (words.select("item_id", F.explode(cut).alias("_at"))
            .groupBy("_at.first", "_at.key", "_at.width").agg(F.collect_set("item_id").alias("_items")))


def leaks(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """One row per text that has a benchmark window: ``doc_id``, ``_text`` (its fingerprint), ``n_hit`` words inside
    such windows, ``item_ids`` sorted as strings, and the ``hits`` (``at``: first word, ``width``).

    Windows are looked up by the fingerprint of their words and verified by their first word and width.
    """
    known = settle(benchmark_windows(items, width))
    sizes = {r["width"]: r["n"] for r in known.groupBy("width").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    scanned = docs.select("doc_id", F.xxhash64("text").alias("_text"), normal_words(F.col("text")).alias("_words"))
    every = lambda w: F.concat(*(windows_of(w, n) for n in sorted(sizes) or [width]))
    # The outer form adds no test for empty arrays, which would cut all windows twice.
    found = (scanned.select("doc_id", "_text", bind(F.col("_words"), every).alias("_all")).select("doc_id", "_text", F.explode_outer("_all").alias("_at"))
             .select("doc_id", "_text", "_at.*").join(known, ["key", "first", "width"]))
    found = found.groupBy("doc_id", "_text").agg(F.collect_set(F.struct("at", "width")).alias("hits"),
                                                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("item_ids"))
    inside = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["width"] - 1)))
    return found.withColumn("n_hit", F.size(F.array_distinct(inside)).cast("long"))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    Null and empty texts have no words. Repeated rows, and rows without ``doc_id``, each get their own result.
    An empty benchmark contaminates nothing.
    """
    counted = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.size(raw_words(F.col("text"))).cast("long").alias("n_words"))
    found = leaks(docs, items, width).withColumnsRenamed({"doc_id": "_doc", "_text": "_own"})
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_own")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.isnotnull("n_hit").alias("contaminated")))


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text has no benchmark window, with their columns."""
    found = leaks(docs, items, width).select(F.col("doc_id").alias("_doc"), "_text")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_text"]), "left_anti")
