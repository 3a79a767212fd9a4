"""Mix the sources of a corpus to target weights by systematic sampling.

A source's target is its share of all words by weight, but at most
``repeat_limit`` times the words it has; what a source can't use goes to the
others by weight. Every document of a source expects target / size copies. The
expected copies are summed along the source's documents, one offset is added,
and a document is emitted once for each whole number its stretch crosses.

The documents of a source are laid out by falling size, so neighbours weigh
about the same, and its largest documents are drawn first: the others then
expect a little more or less, which keeps the words taken near the target. Of
a few random offsets, a source uses the first that its other documents can make
up for. The running count is
made in two steps, within small blocks and over the block totals, so a source
that holds a third of the corpus is counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.columns import count_words, settle

#: Size classes for a doubling of the size, and blocks of each class.
CLASSES, BLOCKS = 16, 64
#: Documents with more than this part of their source's target are drawn first, and the rest makes up for what they miss.
LARGE = 0.02
#: Random offsets that a source may choose from.
OFFSETS = 24
#: Most sources whose targets are broadcast, about 100 bytes each.
MAX_BROADCAST_SOURCES = 200_000


def source_targets(sized: DataFrame, source: str, size: str, weights: Sequence[float],
                   repeat_limit: float) -> DataFrame:
    """One row per source: ``_source``, ``_empty`` (no source name), ``source_size`` and ``target``.

    Filling goes source by source in the order in which they reach their limit,
    which gives the fixed point of resharing the excess again and again.
    """
    totals = sized.groupBy(F.coalesce(source, F.lit("")).alias("_source"), F.isnull(source).alias("_empty")).agg(
        F.sum(size).alias("source_size"))
    rank = F.row_number().over(Window.orderBy("_empty", "_source")) - 1
    every = Window.partitionBy()
    before = Window.orderBy("_fills_at", "_empty", "_source").rowsBetween(Window.unboundedPreceding, -1)
    limit, weight = F.col("_limit"), F.col("_weight")
    return (
        totals.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                                  (rank % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(repeat_limit)))
        .withColumn("_fills_at", limit / weight)
        .withColumn("_level", (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                    / (F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))))
        .withColumn("_full", F.col("_fills_at") <= F.col("_level"))
        .withColumn("_share", (F.sum("source_size").over(every) - F.sum(F.when(F.col("_full"), limit).otherwise(0.0)).over(every))
                    / F.sum(F.when(F.col("_full"), 0.0).otherwise(weight)).over(every))
        .select("_source", "_empty", "source_size",
                F.when(F.col("_full"), limit).otherwise(F.col("_share") * weight).alias("target"))
    )


def plan_copies(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), repeat_limit: float = 3, seed: int = 20250701,
                key: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """The rows of ``sized`` with ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

    ``weights`` go to the sources in code point order, again from the start when
    used up; rows without a source form a source of their own, which comes last.
    Columns of ``sized`` with the new names are replaced. A repeated row counts
    and is drawn as a document of its own. In a source without words no document
    is taken. The same rows and seed give the same copies.
    """
    sized = sized.drop("source_size", "target", "copies", "taken")
    targets = settle(source_targets(sized, source, size, weights, repeat_limit))
    # Joined by shuffling on the source, all of a hot source would meet in one task.
    by_source = F.broadcast if targets.count() <= MAX_BROADCAST_SOURCES else lambda df: df
    own = ["_source", "_empty"]
    block = [*own, "_large", "_class", "_block"]
    rows = (sized.withColumns({"_source": F.coalesce(source, F.lit("")), "_empty": F.isnull(source)}).join(by_source(targets), own)
            .withColumns({"_large": F.col(size) > F.col("target") * LARGE,
                          "_class": -F.floor(F.log2(F.col(size) + 1.0) * CLASSES).cast("int"),
                          "_block": F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")}))
    earlier = Window.partitionBy(*own, "_large").orderBy("_class", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*block).agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    placed = (rows.withColumn("_place", F.row_number().over(Window.partitionBy(*block).orderBy(key, size)))
              .join(blocks, block).withColumn("_place", F.col("_before") + F.col("_place")))
    crossed = lambda rate, offset: F.floor(rate * F.col("_place") + offset) - F.floor(rate * (F.col("_place") - 1) + offset)
    even = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = lambda k: (F.pmod(F.xxhash64(F.lit(seed + k), *own), F.lit(1 << 20)) + 0.5) / (1 << 20)

    large = placed.where("_large").groupBy(*own, "target", "source_size").agg(
        F.sum(size).alias("_seen"), F.array(*(F.sum(crossed(even, offset(k)) * F.col(size)) for k in range(OFFSETS))).alias("_sums"))
    left = lambda taken: F.col("target") - taken
    misses = lambda taken: F.greatest(-left(taken), left(taken) - (F.col("source_size") - F.col("_seen")) * float(repeat_limit), F.lit(0.0))
    large = large.select(*own, "_seen", F.array_min(F.transform("_sums", lambda taken, k: F.struct(
        misses(taken).alias("miss"), k.alias("k"), taken.alias("taken")))).alias("_best"))
    start = F.get(F.array(*(offset(k) for k in range(OFFSETS))), F.coalesce("_best.k", F.lit(0)))
    rest = F.coalesce(F.try_divide(F.col("target") - F.coalesce("_best.taken", F.lit(0)),
                                   F.col("source_size") - F.coalesce("_seen", F.lit(0))), F.lit(0.0))
    rest = F.least(F.greatest(rest, F.lit(0.0)), F.lit(float(repeat_limit)))
    return (placed.join(by_source(large), own, "left").withColumn("copies", crossed(F.when(F.col("_large"), even).otherwise(rest), start))
            .withColumn("taken", F.col("copies") * F.col(size)).drop(*block, "_before", "_place", "_seen", "_best"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeat_limit: float = 3,
                seed: int = 20250701) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns."""
    sized = docs.withColumn("_size", count_words(F.col("text")))
    drawn = plan_copies(sized.withColumn("_row", F.struct(*docs.columns)).select("_row", "doc_id", "source", "_size"),
                        weights, repeat_limit, seed, size="_size")
    return (drawn.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))
