"""The text operators applied to the tables of a data folder, one function per job.

Each takes the session and the folder and returns one row per document or
conversation, with digests of texts and spans in place of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm import (byte_pairs, chat_windows, decontamination, host_rules, languages, manifest, mixing, near_duplicates, quality_classifier,
                           ranked_search, repeated_passages, secrets, toxicity)
from visitlake.llm.columns import count_words, settle
from visitlake.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation, what its formatted samples hold when read back: turns, learned text and size."""
    back = chat_windows.read_chats(chat_windows.format_chats(chats))
    whole = back.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"),
                                        F.sum("formatted_chars").alias("formatted_chars"))
    turns, learned = F.flatten("all.turns"), F.array_join(F.flatten("all.learned"), "")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails by itself, and the verdict with that of its host."""
    return host_rules.judge(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark windows of ten words, and the items they come from."""
    found = decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, sources weighing 5, 2 and 1 in turn."""
    docs = read(spark, folder, "documents")
    sized = settle(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return mixing.plan_copies(sized).select("doc_id", "size", "source_size", "target", "taken", "copies")


def bucket(parts: int):
    """A document's part of ``parts`` by a checksum of its id, which keeps some labels out of the learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    found = languages.predict(docs, languages.fit(docs.where(bucket(5) != 0)))
    return found.select("doc_id", (bucket(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of the common kinds, and where all of them are."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    common = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in common),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    lexicon = toxicity.learn(docs, read(spark, folder, "labels").where(bucket(3) != 1))
    return toxicity.score(docs, lexicon).select("doc_id", (bucket(3) == 1).alias("held_out"), "score",
                                                (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_toxic")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    machine = quality_classifier.fit(docs, read(spark, folder, "labels").where(bucket(5) != 0))
    return quality_classifier.score(docs.select("doc_id", "text"), machine).select(
        "doc_id", (bucket(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links of similarity 0.8 over four-word shingles."""
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"), width=4)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere too."""
    left = repeated_passages.remove_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def manifest_check(published: DataFrame, received: DataFrame) -> DataFrame:
    """Whether each document received is the one published, with its digests and that of its proof."""
    found = manifest.verify(received, manifest.publish(published))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every document, with digests of the tokens and of the text decoded from them.

    ``vocabulary`` is a file of ranks, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    back = byte_pairs.decode_tokens(byte_pairs.encode_texts(read(spark, folder, "documents"), ranks), ranks)
    return back.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
