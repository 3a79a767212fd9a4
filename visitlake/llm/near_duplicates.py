"""Group near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations give the whole signature: the first spreads the word shingles
over a circle of 2**32 places, the second ranks the places, and coordinate k is
the lowest rank after turning the circle by k places. Bands of coordinates
bring similar documents together.

1. Documents with equal shingle sets become one, so thousands of copies cost
   as much as one document.
2. Within each band bucket, documents whose signatures agree well enough are
   chained; the chains' components are candidate groups. This only has to be
   generous: groups may be too large, never too small. Pages that merely share
   a notice or a menu can fill a bucket too. Documents of such a bucket are
   dealt again by longer bands, which few unlike documents share.
3. Each group's full sets are compared exactly, and the confirmed links give
   the classes. Large groups are compared in blocks, each together with a few
   representatives of the group, which join the blocks' classes. Only documents
   outside the group's largest class then meet all other blocks.

A link at the threshold is missed with probability under 1e-5. What leaves a
task is a chain of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.arrays import LOWER_BYTE, fingerprints, mix, runs, slices, sums, words
from visitlake.llm.columns import settle
from visitlake.operators.components import connected_components

#: Coordinates of a signature. Two bits of each are kept to compare documents by.
COORDINATES = 256
BANDS, ROWS = 20, 3
#: Bands for the documents of large buckets of unlike texts; 0.8 ** 6 in each, so all miss a link with probability 3e-6.
LONG_BANDS, LONG_ROWS = 42, 6
#: Equal bit pairs of two signatures, five standard deviations under those expected at similarity 0.8.
AGREE = 189
#: Larger buckets don't meet in one task: documents like the bucket's first are linked to it, others are dealt again.
MOST_COMPARED = 4096
#: How often documents of large buckets are dealt again, each time by one more long band.
MOST_DEALS = 4
#: Most large buckets that are broadcast, about 50 bytes each.
MAX_BROADCAST_BUCKETS = 500_000
#: Documents and shingles in a block of sets that are compared with each other.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1_500_000
#: Documents of a large group that every block of it is compared with.
REPRESENTATIVES = 4


def shingle_sets(data: np.ndarray, rows: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted. Fewer words than ``width`` are one shingle."""
    begin, end, first = words(data, rows)
    word = fingerprints(data, begin, end, LOWER_BYTE)
    run = runs(word, width)
    return [np.unique(run[a:b - width + 1]) if b - a >= width else runs(word[a:b], b - a) if b > a else run[:0]
            for a, b in zip(first[:-1], first[1:], strict=True)]


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates (coordinates by documents) of non-empty sets that begin at ``first``."""
    place = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((COORDINATES, len(first)), np.uint32)
    for k in range(COORDINATES):
        x = place + np.uint32(k)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[k] = np.minimum.reduceat(x, first)
    return out


def band_keys(found: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A number for each document and band (documents by bands), equal where all ``rows`` coordinates of the band are."""
    band = np.zeros((bands, found.shape[1]), np.uint64)
    for k in range(rows):
        band = mix(band * np.uint64(31) + found[k:bands * rows:rows] + np.arange(bands, dtype=np.uint64)[:, None])
    return band.T.astype(np.int64)


def bit_pairs(found: np.ndarray) -> np.ndarray:
    """The lowest two bits of each coordinate, four to a byte (documents by bytes)."""
    low = (found & np.uint32(3)).astype(np.uint8).reshape(COORDINATES // 4, 4, found.shape[1])
    return np.ascontiguousarray((low[:, 0] | low[:, 1] << 2 | low[:, 2] << 4 | low[:, 3] << 6).T)


def agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether signatures (rows of 64-bit numbers) have at least ``AGREE`` equal bit pairs."""
    other = a ^ b
    other = (other | other >> np.uint64(1)) & np.uint64(0x5555555555555555)
    return COORDINATES - np.bitwise_count(other).sum(-1, dtype=np.int64) >= AGREE


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets), ``bands``, ``long_bands`` and ``marks`` (two bits of each
    coordinate). Texts without words have only the first two."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, rows in slices(batch.column("text")):
                sets = shingle_sets(data, rows, width)
                n = np.array([len(s) for s in sets])
                full, first = np.flatnonzero(n), np.concatenate([[0], np.cumsum(n)])
                every = np.concatenate(sets)
                same = np.column_stack([sums(mix(every + np.uint64(k)), first) for k in (1, 2)])
                found = signatures(every, first[full]) if len(full) else np.zeros((COORDINATES, 0), np.uint32)
                bands, long_bands, marks = band_keys(found, BANDS, ROWS), band_keys(found, LONG_BANDS, LONG_ROWS), bit_pairs(found)
                at = {int(i): k for k, i in enumerate(full)}
                own = lambda value, kind: pa.array([value(at[i], i) if i in at else None for i in range(len(sets))], kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)), pa.array(n, pa.int64()), own(lambda k, i: same[i].tobytes(), pa.binary()),
                     own(lambda k, i: bands[k], pa.list_(pa.int64())), own(lambda k, i: long_bands[k], pa.list_(pa.int64())),
                     own(lambda k, i: marks[k].tobytes(), pa.binary())],
                    ["doc_id", "n_shingles", "same", "bands", "long_bands", "marks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n_shingles long, same binary, bands array<long>, long_bands array<long>, marks binary")


def by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key)
        if not len(batch):
            continue
        if rest and rest[0].column(key)[0] != keys[len(keys) - 1]:
            last = keys.to_numpy(zero_copy_only=False)
            cut = int(np.flatnonzero(last != last[-1])[-1]) + 1 if (last != last[-1]).any() else 0
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest, batch = [], batch.slice(cut)
        elif not rest:
            last = keys.to_numpy(zero_copy_only=False)
            cut = int(np.flatnonzero(last != last[-1])[-1]) + 1 if (last != last[-1]).any() else 0
            if cut:
                yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def chains(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members the first member of its chain; ``linked(i, others)`` tells which others ``i`` links to."""
    head, free = np.arange(n), np.ones(n, bool)
    for start in range(n):
        if free[start]:
            free[start], open_ = False, [start]
            while open_ and free.any():
                others = np.flatnonzero(free)
                new = others[linked(open_.pop(), others)]
                head[new], free[new] = start, False
                open_ += new.tolist()
    return head


def candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of documents that agree well enough, within each bucket; batches are sorted by ``band``."""
    for table in by_group(batches, "band"):
        band, ids = table["band"].to_numpy(), table["doc_id"].combine_chunks()
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint64).reshape(len(band), -1)
        new = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
        size = np.diff(np.concatenate([new, [len(band)]]))
        head = np.repeat(new, size)
        far = ~agree(marks, marks[head])
        for start, n in zip(new[size > 1], size[size > 1], strict=True):
            if n > 2 and far[start:start + n].any():
                own = marks[start:start + n]
                head[start:start + n] = start + chains(n, lambda i, others, own=own: agree(own[others], own[i]))
            elif n == 2 and far[start + 1]:
                head[start + 1] = start + 1
        linked = np.flatnonzero(head != np.arange(len(head)))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(head[linked]))], ["a", "b"])


def split_buckets(buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``buckets`` (``doc_id``, ``marks``, ``band``, ``cut``) of up to ``MOST_COMPARED`` documents, and the members of
    larger ones with the bucket's first document ``head`` and whether they are ``like`` it."""
    large = settle(buckets.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "marks")).alias("head")).where(F.col("n") > MOST_COMPARED))
    if large.count() <= MAX_BROADCAST_BUCKETS:
        large = F.broadcast(large)  # else all buckets would be shuffled once more

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("marks", "other"))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "band", "cut", "head")), pa.array(agree(a, b))],
                                                 ["doc_id", "band", "cut", "head", "like"])

    kind = buckets.schema["doc_id"].dataType.simpleString()
    members = buckets.join(large, "band").select("doc_id", "band", "cut", "marks", F.col("head.doc_id").alias("head"), F.col("head.marks").alias("other"))
    return (buckets.join(large, "band", "left_anti").select("doc_id", "marks", "band"),
            members.mapInArrow(compare, f"doc_id {kind}, band long, cut array<long>, head {kind}, like boolean"))


def candidates(unique: DataFrame, kind: str) -> DataFrame:
    """Links ``a``, ``b`` that hold all near-duplicates together, and few other documents."""
    chain = lambda buckets: buckets.repartition("band").sortWithinPartitions("band").mapInArrow(candidate_links, f"a {kind}, b {kind}")
    link = lambda members: members.select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    # ``cut`` holds the long bands that a bucket's documents share.
    small, members = split_buckets(unique.select("doc_id", "marks", F.explode("bands").alias("band"), F.array().cast("array<long>").alias("cut")))
    links = chain(small)
    for _ in range(MOST_DEALS):
        members = settle(members)
        links = links.unionAll(link(members.where("like")))
        # A bucket of documents that are all like its first one is done; one with others may hide further groups.
        mixed = members.where("NOT like").select("band").distinct()
        again = settle(members.join(mixed, "band", "left_semi").select("doc_id", "cut").distinct())
        if again.isEmpty():
            return links
        dealt = again.join(unique, "doc_id").select("doc_id", "marks", "cut", F.explode(F.array_except("long_bands", "cut")).alias("next"))
        dealt = dealt.withColumn("cut", F.array_sort(F.array_append("cut", F.col("next"))))
        small, members = split_buckets(dealt.select("doc_id", "marks", F.xxhash64("cut").alias("band"), "cut"))
        links = links.unionAll(chain(small))
    # What still fills a bucket is linked without comparison: too large a group costs time, but loses no link.
    return links.unionAll(link(members))


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share. Rare shingles are counted by their pairs, frequent ones by a matrix product."""
    m = len(sets)
    of, key = np.repeat(np.arange(m), [len(s) for s in sets]), np.concatenate(sets)
    order = np.argsort(key, kind="stable")
    of, key = of[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    number = np.cumsum(new) - 1
    times = np.bincount(number)
    often = times[number] > 16
    out = np.zeros(m * m, np.int64)
    a, k = of[~often], number[~often]
    for step in range(1, 16):
        pair = k[step:] == k[:-step]
        if not pair.any():
            break
        out += np.bincount(a[:-step][pair] * m + a[step:][pair], minlength=m * m)
    out = out.reshape(m, m)
    a, k = of[often], np.unique(number[often], return_inverse=True)[1]
    for start in range(0, int(k[-1]) + 1 if len(k) else 0, 4096):
        part = slice(*np.searchsorted(k, [start, start + 4096]))
        has = np.zeros((m, 4096), np.float32)
        has[a[part], k[part] - start] = 1
        out += np.triu(has @ has.T, 1).astype(np.int64)
    return out + out.T


def confirmed_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "task"):
            task, ids = table["task"].to_numpy(), table["doc_id"].combine_chunks()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
            heads = np.arange(len(task))
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end - start > 1:
                    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"][start:end].to_pylist()]
                    both, n = common(sets), np.array([len(s) for s in sets])
                    link = 100 * both >= percent * (n[:, None] + n - both)
                    heads[start:end] = start + chains(end - start, lambda i, others, link=link: link[i, others])
            linked = np.flatnonzero(heads != np.arange(len(heads)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(heads[linked]))], ["a", "b"])

    return confirm


def n_blocks(docs: Column, shingles: Column, part: float = 1.0) -> Column:
    """How many blocks, of ``part`` of the full size, so many documents and shingles need."""
    return F.greatest(F.ceil(docs / (BLOCK_DOCS * part)), F.ceil(shingles / (BLOCK_SHINGLES * part))).cast("int")


def unsettled_tasks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``task`` for the comparisons that are left in large groups (``members``: ``doc_id``, ``group``,
    ``n_shingles``): each document outside its group's largest class with all others. Within that class none is needed."""
    known = members.join(classes, members["doc_id"] == classes["node"], "left").select(
        "doc_id", "group", "n_shingles", F.coalesce("component", "doc_id").alias("class"))
    sizes = known.groupBy("group", "class").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    sizes = sizes.groupBy("group").agg(F.max(F.struct("n", "s", "class")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    sizes = sizes.where("n > main.n").select("group", F.col("main.class").alias("main"), n_blocks(F.col("main.n"), F.col("main.s"), 0.5).alias("inner"),
                                             n_blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s"), 0.5).alias("outer"))
    # Blocks of other documents are numbered from 0, those of the largest class from -1 downwards.
    inside, place = F.col("class") == F.col("main"), lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    met = known.join(sizes, "group").withColumn("own", F.when(inside, -1 - place("inner")).otherwise(place("outer")))
    others = F.sequence(F.when(inside, F.lit(0)).otherwise(-F.col("inner")), F.col("outer") - 1)
    return (met.select("doc_id", "group", "own", F.explode(others).alias("other"))
            .select("doc_id", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("task")))


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The ``doc_id`` of every row with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``width``-word shingles (A-Z as a-z)
    have a Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest id reachable over links, and that document is kept. Null texts and
    texts without words are linked with nothing. Rows with the same ``doc_id``
    are one document if their texts are equal.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = settle(sketch(docs, width))
    unique = settle(sketches.where("same IS NOT NULL").groupBy("n_shingles", "same").agg(
        F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("bands", "long_bands", "marks"))))
    near = connected_components(candidates(unique, kind))

    members = near.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    members = members.unionAll(near.select("component", "component").distinct()).join(unique.select("doc_id", "n_shingles"), "doc_id")
    blocks = members.groupBy("group").agg(n_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"), F.array(
        *(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(REPRESENTATIVES))).alias("known"))
    members = members.join(blocks, "group")
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    met = F.when(F.array_contains("known", F.col("doc_id")), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)
    tasks = members.select("doc_id", "group", F.explode(met).alias("block")).select("doc_id", F.xxhash64("group", "block").alias("task"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, rows in slices(batch.column("text")):
                found = pa.array([s.tobytes() for s in shingle_sets(data, rows, width)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, len(found)) for c in ("doc_id", "tasks")), found], ["doc_id", "tasks", "shingles"])

    def compare(tasks: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", "text").join(tasks.groupBy("doc_id").agg(F.collect_list("task").alias("tasks")), "doc_id")
        full = texts.mapInArrow(sets, f"doc_id {kind}, tasks array<long>, shingles binary").select("doc_id", "shingles", F.explode("tasks").alias("task"))
        return full.repartition("task").sortWithinPartitions("task").mapInArrow(confirmed_links(percent), f"a {kind}, b {kind}")

    classes = connected_components(compare(tasks))
    left = settle(unsettled_tasks(members.where("blocks > 1").select("doc_id", "group", "n_shingles"), classes))
    if not left.isEmpty():
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(compare(left)))

    named = settle(unique.select("same", "n_shingles", "doc_id").join(classes, unique["doc_id"] == classes["node"], "left")
                   .select("same", F.col("n_shingles").alias("_n"), F.coalesce("component", "doc_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "same").join(named.drop("_n"), "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates: the rows of ``docs`` that ``group_near_duplicates`` keeps.

    Rows without ``doc_id`` are told apart by their texts. They go if they are near-duplicates of
    another row, and of those with equal texts one stays, null and blank texts included.
    """
    kind, own = docs.schema["doc_id"].dataType, F.xxhash64("text")
    # Numbers from 2**62 and words after all letters: ids given here come after those of the table.
    given = F.concat(F.lit("\U0010FFFF"), own.cast("string")) if kind.simpleString() == "string" else own.bitwiseAND(2**62 - 1) + F.lit(2**62)
    named = docs.withColumn("_id", F.coalesce("doc_id", given))
    found = group_near_duplicates(named.select(F.col("_id").alias("doc_id"), "text"), width, percent).where("NOT kept")
    rest = named.join(found.select(F.col("doc_id").alias("_id")).distinct(), "_id", "left_anti")
    return rest.where("doc_id IS NOT NULL").unionAll(rest.where("doc_id IS NULL").dropDuplicates(["_id"])).select(*docs.columns)
