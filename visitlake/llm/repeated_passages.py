"""Remove passages that repeat across or within documents.

1. Each window of ``width`` words is recognised by a phrase of over half its
   words. Its core is the eight words with the smallest fingerprint; from there
   it reaches to the side with more words. Neighbouring windows mostly share it,
   so a document has few phrases, and equal windows always have the same.
2. Where a phrase recurs, the words around it go to the phrase's shard. There,
   windows that occur at least twice are confirmed as recurring passages.
3. The shard's passages are compiled into Aho-Corasick automata of bounded size
   and all its stretches of text stream through them, which locates every
   occurrence. Of equal stretches one is sent and read, for all of its places.
4. The words found are cut from the documents.

A document is read only by the shards whose phrases it has, so the work grows
with the text and not with text times passages.

A phrase that stands between ever other words, such as a short footer, has too
many different stretches for one task. Its windows are counted one by one
across the cluster instead, and those that occur at least twice are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.arrays import fingerprints, runs, slices, stretches, words
from visitlake.llm.columns import settle
from visitlake.llm.near_duplicates import by_group
from visitlake.operators.joins import broadcast_if_small

#: Words in the core of the phrases that windows are recognised by.
PHRASE = 8
#: Most passages in one automaton; each takes about 15 KB.
AUTOMATON_PASSAGES = 2000
#: The windows of phrases with more different stretches are counted one by one.
MOST_STRETCHES = 4096
#: Most of such phrases, or of their recurring windows, that are broadcast at once, about 50 bytes each.
MAX_BROADCAST_WINDOWS = 500_000


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the minimum of every ``width`` neighbours is, the first one if there are several."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = at[:-step], at[step:]
        at, done = np.where(values[right] < values[left], right, left), done + step
    return at


def phrase_length(width: int) -> int:
    """Words of a window's phrase: its core and half of the other words, all from the same side."""
    return PHRASE + (width - PHRASE + 1) // 2


def cut_windows(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of a text column that has windows of ``width`` words: its first row, the first word of each row, the
    fingerprints of words, the row of each word, the first word of each window, and where the window's phrase begins."""
    half = phrase_length(width) - PHRASE
    for row, data, rows in slices(texts):
        begin, end, first = words(data, rows)
        if len(begin) < width:
            continue
        word = fingerprints(data, begin, end)
        least = smallest(runs(word, PHRASE), width - PHRASE + 1)
        of = np.repeat(np.arange(len(rows) - 1), np.diff(first))
        at = np.flatnonzero(of[:len(least)] == of[width - 1:])
        if len(at):
            core = least[at]
            yield row, first, word, of, at, np.where(core - at >= half, core - half, core)


def find_phrases(width: int):
    """For each row the phrases of its windows: first window, number of windows, and a fingerprint of the ``stretch`` of words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for row, first, word, of, at, place in cut_windows(batch.column("text"), width):
                new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(at) != 1)]))
                start, doc, n = at[new], of[at[new]], np.diff(np.concatenate([new, [len(at)]]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    runs(word, phrase_length(width))[place[new]].astype(np.int64), ids[row + doc], (start - first[doc]).astype(np.int32), n.astype(np.int32),
                    stretches(word, start, start + n + width - 1).astype(np.int64))], ["phrase", "row", "start", "n", "stretch"])

    return find


def find_windows(width: int, phrases: Broadcast[np.ndarray]):
    """The windows of some ``phrases`` (sorted): fingerprint, row and first word."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = phrases.value
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for row, first, word, of, at, place in cut_windows(batch.column("text"), width):
                own = runs(word, phrase_length(width))[place].astype(np.int64)
                at = at[known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own]
                yield pa.RecordBatch.from_arrays([pa.array(runs(word, width)[at].astype(np.int64)), pa.array(ids[row + of[at]]),
                                                  pa.array((at - first[of[at]]).astype(np.int32))], ["window", "row", "from"])

    return find


def cut_stretches(width: int):
    """The words of all windows that share a recurring phrase, from one place of each different stretch."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                own, at = text.as_py().encode().split(), places.as_py()
                column = lambda name, kind, at=at: pa.array([p[name] for p in at], kind)
                yield pa.RecordBatch.from_arrays([
                    column("phrase", pa.int64()), column("stretch", pa.int64()), column("copies", pa.int64()),
                    pa.array([b" ".join(own[p["start"]:p["start"] + p["n"] + width - 1]) for p in at], pa.binary())],
                    ["phrase", "stretch", "copies", "words"])

    return cut


def covered(stretches: list[bytes], times: np.ndarray, width: int) -> list[list[tuple[int, int]]]:
    """For each of different stretches, which occur ``times`` times, the ranges of words inside recurring passages."""
    text = [b" " + s + b" " for s in stretches]
    data = np.frombuffer(b"".join(text), np.uint8)
    rows = np.concatenate([[0], np.cumsum([len(t) for t in text])])
    begin, end, first = words(data, rows)
    window = runs(fingerprints(data, begin, end), width)
    of = np.repeat(np.arange(len(text)), np.diff(first))
    at = np.flatnonzero(of[:len(window)] == of[width - 1:][:len(window)])
    _, number = np.unique(window[at], return_inverse=True)
    at = at[np.bincount(number, times[of[at]])[number] > 1]
    if not len(at):
        return [[] for _ in text]
    new = np.concatenate([[True], np.diff(at) != 1])
    run = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    tiles = at[new | np.concatenate([new[1:], [True]]) | (run % width == 0)]  # enough passages to cover their union
    raw = data.tobytes().decode("latin-1")
    passages = list({raw[begin[i] - 1:end[i + width - 1] + 1] for i in tiles.tolist()})
    ends: list[list[int]] = [[] for _ in text]
    for start in range(0, len(passages), AUTOMATON_PASSAGES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages[start:start + AUTOMATON_PASSAGES]:
            automaton.add_word(passage)
        automaton.make_automaton()
        for k in range(len(text)):
            ends[k] += [e for e, _ in automaton.iter(raw, int(rows[k]), int(rows[k + 1]))]
    out = []
    for k, found in enumerate(ends):
        ranges: list[tuple[int, int]] = []
        for last in np.sort(np.searchsorted(end[first[k]:first[k + 1]], found)).tolist():
            if ranges and last - width + 1 <= ranges[-1][1]:
                ranges[-1] = ranges[-1][0], last + 1
            else:
                ranges.append((last - width + 1, last + 1))
        out.append(ranges)
    return out


def locate(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "phrase"):
            phrase = table["phrase"].to_numpy()
            cuts = [0]
            for new in [*(np.flatnonzero(phrase[1:] != phrase[:-1]) + 1), len(phrase)]:
                if new - cuts[-1] >= AUTOMATON_PASSAGES // 2 or new == len(phrase):
                    cuts.append(int(new))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = table.slice(a, b - a)
                ranges = covered(part["words"].to_pylist(), part["copies"].to_numpy(), width)
                at = np.repeat(np.arange(len(part)), [len(r) for r in ranges])
                flat = np.array([r for own in ranges for r in own], np.int32).reshape(-1, 2)
                found = part.select(["phrase", "stretch"]).take(pa.array(at))
                for k, name in enumerate(("from", "to")):
                    found = found.append_column(name, pa.array(flat[:, k]))
                yield from found.combine_chunks().to_batches()

    return find


def recurring_windows(texts: DataFrame, crowded: DataFrame, width: int) -> DataFrame:
    """``row``, ``from`` and ``to`` of each window that has a phrase of ``crowded`` and occurs at least twice."""
    found, blocks = None, -(-crowded.count() // MAX_BROADCAST_WINDOWS)
    for block in range(blocks):
        own = crowded.where(F.pmod("phrase", F.lit(blocks)) == block).toArrow().column("phrase").to_numpy()
        phrases = texts.sparkSession.sparkContext.broadcast(np.sort(own))
        windows = texts.select("row", "text").mapInArrow(find_windows(width, phrases), "window long, row long, `from` int")
        recurring = broadcast_if_small(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), MAX_BROADCAST_WINDOWS)
        ranges = windows.join(recurring, "window").select("row", "from", (F.col("from") + width).alias("to"))
        found = ranges if found is None else found.unionAll(ranges)
    return found


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left of every row, its words joined by one space.

    A word goes if it lies in a run of ``width`` words that also starts
    anywhere else, in the same document too; all copies go, the first
    included. Null and empty texts have no words. A repeated row repeats its
    text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = texts.select("row", "text").mapInArrow(find_phrases(width), "phrase long, row long, start int, n int, stretch long")
    recurring = settle(phrases.groupBy("phrase").agg(F.count("*").alias("places")).where("places > 1")
                       .select("phrase", (F.col("places") > MOST_STRETCHES).alias("often")))
    places = settle(phrases.join(recurring.select("phrase"), "phrase"))
    often = broadcast_if_small(recurring.where("often").select("phrase"))
    crowded = settle(places.join(often, "phrase").groupBy("phrase").agg(F.count_distinct("stretch").alias("n"))
                     .where(F.col("n") > MOST_STRETCHES).select("phrase"))

    different = places.join(broadcast_if_small(crowded), "phrase", "left_anti").groupBy("phrase", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "n")).alias("at"))
    different = different.groupBy("at.row").agg(F.collect_list(F.struct("phrase", "stretch", "copies", "at.start", "at.n")).alias("places"))
    sent = texts.join(different, "row").mapInArrow(cut_stretches(width), "phrase long, stretch long, copies long, words binary")
    found = sent.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(locate(width), "phrase long, stretch long, `from` int, `to` int")
    ranges = found.join(places, ["phrase", "stretch"]).select("row", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    if not crowded.isEmpty():
        ranges = ranges.unionAll(recurring_windows(texts, crowded, width))
    ranges = ranges.groupBy("row").agg(F.collect_set(F.struct("from", "to")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, left = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("ranges"), strict=True):
                own = text.as_py().encode().split()
                total.append(len(own))
                if cuts.is_valid:
                    keep = np.ones(len(own), bool)
                    for r in cuts.as_py():
                        keep[r["from"]:r["to"]] = False
                    own = [own[i] for i in np.flatnonzero(keep)]
                gone.append(total[-1] - len(own))
                left.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return (texts.join(ranges, "row", "left").select("doc_id", "text", "ranges")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string"))
