"""Co-occurrence counts: in how many groups two items appear together.

A self-join on the group key would emit every pair of every group as a row and
shuffle them all. Here the distinct (group, item) rows are clustered by group,
each task counts its pairs with numpy and emits one partial count per distinct
pair it saw, and only those partial counts are shuffled and summed. A task's
output is bounded by the number of distinct pairs, not by the group sizes, so a
hot group adds work to one task but no rows to the shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-partition counter ships to Python workers by value, so executors need
# numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = "a string, b string, groups long"


def _pairs_of_batch(pdf: pd.DataFrame, ordered: bool) -> pd.DataFrame:
    """Pair counts of complete groups: rows carry (g, side, item), sorted by g."""
    left = pdf[pdf["side"] == 0]
    right = pdf[pdf["side"] == 1] if not ordered else left
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": [], "groups": []})
    groups, r_start, r_count = np.unique(right["g"].to_numpy(), return_index=True, return_counts=True)
    lpos = np.searchsorted(groups, left["g"].to_numpy())
    lpos_ok = (lpos < len(groups))
    lpos_ok[lpos_ok] &= groups[lpos[lpos_ok]] == left["g"].to_numpy()[lpos_ok]
    l_items = left["item"].to_numpy()[lpos_ok]
    lpos = lpos[lpos_ok]
    reps = r_count[lpos]
    total = int(reps.sum())
    if total == 0:
        return pd.DataFrame({"a": [], "b": [], "groups": []})
    li = np.repeat(np.arange(len(lpos)), reps)
    offsets = np.arange(total) - np.repeat(np.cumsum(reps) - reps, reps)
    ri = r_start[lpos[li]] + offsets
    a = l_items[li]
    b = right["item"].to_numpy()[ri]
    if ordered:
        keep = a < b
        a, b = a[keep], b[keep]
    counts = pd.DataFrame({"a": a, "b": b}).value_counts().reset_index(name="groups")
    return counts


def _count_partition(batches: Iterator[pd.DataFrame], ordered: bool) -> Iterator[pd.DataFrame]:
    carry = None
    acc: list[pd.DataFrame] = []
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf["g"].iloc[-1]
        complete = pdf[pdf["g"] != last]
        carry = pdf[pdf["g"] == last]
        if not complete.empty:
            acc.append(_pairs_of_batch(complete, ordered))
        if sum(len(x) for x in acc) > 200_000:
            yield pd.concat(acc).groupby(["a", "b"], as_index=False)["groups"].sum()
            acc = []
    if carry is not None and not carry.empty:
        acc.append(_pairs_of_batch(carry, ordered))
    if acc:
        out = pd.concat(acc)
        if not out.empty:
            yield out.groupby(["a", "b"], as_index=False)["groups"].sum().astype({"groups": "int64"})


def pair_counts(left: DataFrame, right: DataFrame | None = None,
                group: str = "g", item: str = "item") -> DataFrame:
    """Count groups containing each pair of items.

    With one input, pairs are two different items of the same group with
    ``a < b``. With two inputs, pairs are (left item, right item) of the same
    group. Both inputs hold (group, item) rows; repeats are ignored.
    Returns (a, b, groups).
    """
    ordered = right is None
    rows = left.select(F.col(group).cast("string").alias("g"), F.lit(0).alias("side"),
                       F.col(item).cast("string").alias("item"))
    if right is not None:
        rows = rows.unionByName(right.select(F.col(group).cast("string").alias("g"), F.lit(1).alias("side"),
                                             F.col(item).cast("string").alias("item")))
    rows = rows.where(F.col("g").isNotNull() & F.col("item").isNotNull()).distinct()
    clustered = rows.repartition("g").sortWithinPartitions("g", "side", "item")
    partial = clustered.mapInPandas(lambda it: _count_partition(it, ordered), _PAIR_SCHEMA)
    return partial.groupBy("a", "b").agg(F.sum("groups").cast("long").alias("groups"))
