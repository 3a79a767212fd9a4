"""Prove row by row that a dataset is the one that was published.

The manifest is a tree of SHA-256 digests. The documents of each group, such as a
language, are leaves in the order of their ids. Every eight neighbours are hashed
into one node, level by level, up to the group's root; the groups' roots likewise
give the root of the dataset, which is all that has to be published. A document
is verified by hashing it together with its siblings on the way up.

1. No leaf is sorted. Ids are kept as bitmaps, one 64-bit word per group and 64
   ids, each with the number of ids before it. A document's place is that number
   and the bits below its own.
2. Places lead straight to slots in arrays of 512 nodes, which are reduced by
   three levels at once. Their results are the slots of the next arrays.
3. The siblings above an array are the same for all its nodes and are handed
   down once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.columns import settle
from visitlake.operators.joins import broadcast_if_small

#: Neighbours that are hashed into one node.
RUN = 8
#: Slots of an array, which is reduced by three levels at once.
BLOCK = RUN**3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What a verifier needs on each level: the siblings to the left and to the right, concatenated.
PROOF = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """``root`` of the dataset (None if it is empty), the bitmap ``index`` of ids, and the ``blocks`` of leaves with the
    siblings ``above`` them."""

    root: str | None
    index: DataFrame
    blocks: DataFrame
    fields: tuple[str, ...]
    group: str
    key: str


def leaf(fields: Sequence[str]) -> Column:
    """The digest of a row: each field as ``-`` for null, else its length in bytes, a colon and the value."""
    text = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def leaves(docs: DataFrame, fields: Sequence[str], group: str, key: str) -> DataFrame:
    """``id``, ``group`` (as text that sorts null first) and ``leaf`` of every row."""
    return docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
                       leaf(fields).alias("leaf"))


def rank_index(rows: DataFrame) -> DataFrame:
    """``group``, ``word`` (64 neighbouring ids), its ``bits``, the number of the group's ids ``before`` it, and their ``total``."""
    words = settle(rows.where("id IS NOT NULL").groupBy("group", F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(id & 63 AS int))")).alias("bits")))
    low, high = words.agg(F.min("word"), F.max("word")).first()
    # The directory has two levels, so that a large group is counted by many tasks.
    part = F.shiftright("word", max(0, ((high or 0) - (low or 0)).bit_length() - 14))
    words = words.withColumns({"part": part, "n": F.bit_count("bits")})
    whole, before = Window.partitionBy("group"), (Window.unboundedPreceding, -1)
    parts = words.groupBy("group", "part").agg(F.sum("n").alias("n")).select(
        "group", "part", F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("earlier"), F.sum("n").over(whole).alias("total"))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("group", "part").orderBy("word").rowsBetween(*before)), F.lit(0))
    return words.withColumn("inside", inside).join(parts, ["group", "part"]).select(
        "group", "word", "bits", (F.col("earlier") + F.col("inside")).alias("before"), "total")


def locate(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with their ``place`` in their group and its ``total``; both are null for ids that the index doesn't have."""
    bit = "CAST(id & 63 AS int)"
    found = rows.withColumn("word", F.shiftright("id", 6)).join(index, ["group", "word"], "left")
    place = F.when(F.expr(f"bits & shiftleft(1L, {bit}) != 0"), F.expr(f"before + bit_count(bits & ~shiftleft(-1L, {bit}))"))
    return found.select(*rows.columns, place.alias("place"), "total")


def reduce_blocks(nodes: DataFrame) -> DataFrame:
    """``group``, ``block``, ``total``, the ``level0`` to ``level2`` that its nodes are reduced over, and the node ``top`` they give.

    ``nodes`` has ``group``, ``place``, ``node`` and ``total``, the number of the group's nodes. Of several nodes in one
    place the least counts. A group of one node is not hashed any further.
    """
    slots = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("group", "block")
    slots = slots.groupBy("group", "block", "place").agg(F.min("node").alias("node"), F.max("total").alias("total"))
    blocks = slots.groupBy("group", "block").agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("place", "node")))["node"].alias("level0"))
    for below, name in (("level0", "level1"), ("level1", "level2"), ("level2", "top")):
        blocks = blocks.withColumn(name, F.when(done(F.col(below)), F.col(below)).otherwise(hash_runs(F.col(below))))
    return settle(blocks.withColumn("top", F.col("top")[0]))


def hash_runs(nodes: Column) -> Column:
    """One node for each run of neighbours."""
    run = lambda i: F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), "")
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int")), lambda i: F.sha2(run(i), 256))


def done(level: Column) -> Column:
    return (F.size(level) == 1) & (F.col("total") <= BLOCK)


def siblings(place: Column) -> Column:
    """The proof of the node at ``place`` up to the top of the tree, in a row with its block and the proof ``above`` that."""
    steps = []
    for k in range(3):
        nodes, at = F.col(f"level{k}"), F.floor(place % BLOCK / RUN**k).cast("int")
        side = lambda start, n, nodes=nodes: F.array_join(F.slice(nodes, start, n), "")
        steps.append(F.when(~done(nodes), F.struct(side(at - at % RUN + 1, at % RUN).alias("left"), side(at + 2, RUN - 1 - at % RUN).alias("right"))))
    return F.concat(F.array_compact(F.array(*steps)), F.col("above"))


def crown(roots: dict[str, str]) -> tuple[str | None, list[tuple[str, str, list[tuple[str, str]]]]]:
    """The root over the groups' roots, and each group with its own root and the siblings above it."""
    groups = sorted(roots, key=str.encode)
    level, above = [roots[g] for g in groups], [[] for _ in groups]
    width = 1
    while len(level) > 1:
        for i, own in enumerate(above):
            at = i // width
            start = at - at % RUN
            own.append(("".join(level[start:at]), "".join(level[at + 1:start + RUN])))
        level = [sha256("".join(level[i:i + RUN]).encode()).hexdigest() for i in range(0, len(level), RUN)]
        width *= RUN
    return (level[0] if level else None), [(g, roots[g], own) for g, own in zip(groups, above, strict=True)]


def publish(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", key: str = "doc_id") -> Manifest:
    """The manifest of ``docs``: a tree per value of ``group``, null included, of which there may be thousands, not millions.

    ``key`` is a whole number. Rows without one have no place in the tree. Equal rows are one leaf; of different rows
    with the same key and group, the one with the least digest is in the tree. Columns other than ``fields`` don't count.
    """
    spark = docs.sparkSession
    rows = settle(leaves(docs, fields, group, key))
    index = broadcast_if_small(rank_index(rows))
    nodes = locate(rows.where("id IS NOT NULL"), index).select("group", "place", F.col("leaf").alias("node"), "total")
    steps, most = [], index.agg(F.max("total")).first()[0] or 0
    while not steps or most > 1:
        steps.append(reduce_blocks(nodes))
        nodes = steps[-1].select("group", F.col("block").alias("place"), F.col("top").alias("node"), F.ceil(F.col("total") / BLOCK).alias("total"))
        most = -(-most // BLOCK)
    root, groups = crown({r["group"]: r["top"] for r in steps[-1].select("group", "top").collect()})
    above = spark.createDataFrame(groups, f"group string, subroot string, above {PROOF}").withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(steps[1:]):
        inner = blocks.join(above, ["group", "block"])
        above = (inner.withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("level0") - 1)))
                 .withColumn("place", F.col("block") * BLOCK + F.col("slot"))
                 .select("group", "subroot", siblings(F.col("place")).alias("above"), F.col("place").alias("block")))
    return Manifest(root, index, settle(steps[0].join(above, ["group", "block"])), tuple(fields), group, key)


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Every row's key, the ``leaf`` published in its place, the ``subroot`` of its group and the ``root``, the ``proof``, the
    ``folded_root`` that the row itself gives with it, and whether this is the root (``verified``).

    A row whose key and group were not published, or without a key, is not verified and has only the ``root``.
    """
    rows = locate(leaves(docs, manifest.fields, manifest.group, manifest.key), manifest.index).withColumnRenamed("leaf", "own").drop("total")
    met = rows.withColumn("block", F.floor(F.col("place") / BLOCK)).join(manifest.blocks, ["group", "block"], "left")
    proven = met.select("id", "own", F.get("level0", (F.col("place") % BLOCK).cast("int")).alias("leaf"), "subroot", siblings(F.col("place")).alias("proof"))
    hashed = F.aggregate("proof", F.col("own"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    folded = proven.withColumn("folded_root", F.when(F.isnotnull("leaf"), hashed))
    root = F.lit(manifest.root).cast("string")
    return folded.select(F.col("id").alias(manifest.key), "leaf", "subroot", root.alias("root"), "proof", "folded_root",
                         F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
