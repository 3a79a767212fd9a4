"""Per-group distinct lists, delivered as comma-joined text.

Lists are collected as sets of small structs so that repeated rows collapse in
the map-side partial aggregate, before any shuffle, and several lists share one
ObjectHashAggregate without an ``Expand``. NULL values are skipped before
collection; an empty list is NULL, while a list holding only '' stays ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions.codes import col


def collect_values(value: str | Column, cond: Column | None = None) -> Column:
    """Aggregate: the set of non-NULL values (optionally of rows meeting ``cond``)."""
    v = col(value)
    keep = v.isNotNull() if cond is None else (v.isNotNull() & cond)
    return F.collect_set(F.when(keep, v))


def collect_keyed(key: Column, value: str | Column, cond: Column | None = None) -> Column:
    """Aggregate: the set of distinct (key, value) pairs with a non-NULL value."""
    v = col(value)
    keep = v.isNotNull() if cond is None else (v.isNotNull() & cond)
    return F.collect_set(F.when(keep, F.struct(key.alias("k"), v.alias("v"))))


def sorted_values(values: Column) -> Column:
    """A collected value set in ascending code-point order.

    ``sort_array`` uses the natural ordering in generated code; ``array_sort``
    without a comparator would evaluate a lambda comparator per comparison.
    """
    return F.sort_array(values)


def ordered_by_key(pairs: Column) -> Column:
    """Values of collected (key, value) pairs, sorted by (key, value), each value
    kept at its first position. Field extraction over the sorted array keeps the
    expression free of lambdas, so it stays in whole-stage codegen."""
    return F.array_distinct(F.sort_array(pairs).getField("v"))


def join_list(values: Column, sep: str = ",") -> Column:
    """Comma-joined text of an array; NULL when the array is empty or NULL."""
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def distinct_count(values: Column) -> Column:
    return F.size(values).cast("long")
