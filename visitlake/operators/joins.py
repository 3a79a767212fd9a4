"""Join helpers that keep NULL keys away from the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.sources.state import checkpoint_root

#: Most rows of statistics that are broadcast, about 100 bytes each.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` computed and stored, and marked for broadcast if it has at most
    ``max_rows`` rows; a larger one is left to the planner."""
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def left_join_on_key(df: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """``df`` left-joined to ``other`` on ``df.key = other.other_key``, with rows
    whose key is NULL bypassing the join.

    A NULL key never matches, yet a shuffled outer join still sends every NULL
    row to one task; splitting them off keeps a hot NULL key from becoming one
    straggler. ``other``'s column names must not clash with ``df``'s.
    """
    present = df.where(F.col(key).isNotNull())
    missing = df.where(F.col(key).isNull())
    joined = present.join(other, present[key] == other[other_key], "left")
    joined = joined.select(*[present[c] for c in df.columns], *[other[f.name] for f in other.schema.fields])
    missing = missing.select(*df.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema.fields])
    return joined.unionByName(missing)


def known_keys(df: DataFrame, key: str, alias: str = "_known") -> DataFrame:
    """Distinct non-NULL keys (as ``<alias>_key``) with a marker column ``alias``."""
    return (df.where(F.col(key).isNotNull()).select(F.col(key).alias(f"{alias}_key")).distinct()
            .withColumn(alias, F.lit(True)))
