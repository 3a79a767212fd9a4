"""Per-entity ordered sequences (a patient's visits) without one task per entity.

A window partitioned by patient alone would put a patient who holds a large
share of all visits into one task. These operators window over (entity, bucket)
instead, where the bucket is a coarse part of the order (the visit day), and
stitch bucket boundaries with a second, much smaller window over one row per
(entity, bucket). Results equal a plain window over the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, entity: str, bucket: str, order: list[Column],
                    cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each of ``cols``: the values of the
    previous and next row of the same entity in the total order ``order``, whose
    leading part must be ``bucket``; ``has_prev`` and ``has_next`` tell a missing
    neighbour apart from a neighbour whose value is NULL."""
    w = Window.partitionBy(entity, bucket).orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = df.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(w_all).alias("_n"),
        *[F.lag(c).over(w).alias(f"_lprev_{c}") for c in cols],
        *[F.lead(c).over(w).alias(f"_lnext_{c}") for c in cols],
    )
    ends = local.where((F.col("_pos") == 1) | (F.col("_pos") == F.col("_n"))).groupBy(entity, bucket).agg(
        *[F.max(F.when(F.col("_pos") == 1, F.struct(F.col(c).alias("v")))).alias(f"_first_{c}") for c in cols],
        *[F.max(F.when(F.col("_pos") == F.col("_n"), F.struct(F.col(c).alias("v")))).alias(f"_last_{c}") for c in cols],
    )
    wb = Window.partitionBy(entity).orderBy(bucket)
    stitched = ends.select(
        F.col(entity).alias("_e"), F.col(bucket).alias("_b"),
        *[F.lag(f"_last_{c}").over(wb).alias(f"_bprev_{c}") for c in cols],
        *[F.lead(f"_first_{c}").over(wb).alias(f"_bnext_{c}") for c in cols],
    )
    j = local.join(stitched, (F.col(entity).eqNullSafe(F.col("_e"))) & (F.col(bucket).eqNullSafe(F.col("_b"))), "left")
    first, last = F.col("_pos") == 1, F.col("_pos") == F.col("_n")
    c0 = cols[0]
    return j.select(
        *df.columns,
        *[F.when(first, F.col(f"_bprev_{c}").getField("v")).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}")
          for c in cols],
        *[F.when(last, F.col(f"_bnext_{c}").getField("v")).otherwise(F.col(f"_lnext_{c}")).alias(f"next_{c}")
          for c in cols],
        (~first | F.col(f"_bprev_{c0}").isNotNull()).alias("has_prev"),
        (~last | F.col(f"_bnext_{c0}").isNotNull()).alias("has_next"),
    )


def running_count(df: DataFrame, entity: str, bucket: str, order: list[Column], flag: str, out: str) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including this
    row, in the order ``order`` within the entity (leading part ``bucket``)."""
    w = Window.partitionBy(entity, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.sum(F.col(flag).cast("long")).over(w))
    totals = df.groupBy(entity, bucket).agg(F.sum(F.col(flag).cast("long")).alias("_total"))
    wb = Window.partitionBy(entity).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(entity).alias("_e"), F.col(bucket).alias("_b"),
                            F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_offset"))
    j = local.join(offsets, F.col(entity).eqNullSafe(F.col("_e")) & F.col(bucket).eqNullSafe(F.col("_b")), "left")
    return j.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(out))
