"""Scan the clinic source tables with their declared schemas.

``Sources`` is a lazy view of one data folder: each table is read on first use
and only the columns a plan needs reach the parquet scan, because Catalyst
prunes the rest. Lookup sides derived from a catalogue are hinted for broadcast
only after the catalogue's stored size has been checked against a bound (see
``Sources.lookup``); beyond the bound the hint is left off and Spark's planner
and adaptive execution choose the join from their own size statistics.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.schemas import SOURCE_SCHEMAS

# Largest stored catalogue, in bytes, whose lookup sides are broadcast to every
# task. Above it the lookup is left to the planner (a shuffled join unless its
# statistics prove it small).
LOOKUP_MAX_BYTES = 64 * 1024 * 1024


def table_path(root: str, name: str) -> str:
    """A table is ``<root>/<name>.parquet``: one file or a folder of part files."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def stored_bytes(spark: SparkSession, path: str) -> int | None:
    """Total size of the files under ``path``, from file-system metadata only;
    ``None`` when the path does not exist."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return int(fs.getContentSummary(jpath).getLength())


class Sources:
    """The source tables of one data folder, read lazily with declared schemas.

    Tables can also be supplied directly (``Sources.of``), which is how streaming
    micro-batches and tests run the same plans over other inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None,
                 lookup_max_bytes: int = LOOKUP_MAX_BYTES) -> None:
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._bounded: dict[str, bool] = {}
        self.lookup_max_bytes = lookup_max_bytes

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        return cls(spark, None, frames)

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables swapped, sharing the checked lookup bounds."""
        out = Sources(self.spark, self.root, {**self._frames, **frames}, self.lookup_max_bytes)
        out._bounded = {k: v for k, v in self._bounded.items() if k not in frames}
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def lookup(self, table: str, df: DataFrame) -> DataFrame:
        """Hint ``df``, a lookup side derived from catalogue ``table``, for
        broadcast when the stored catalogue is within ``lookup_max_bytes``.

        A lookup side is a projection of its catalogue (the login lookup one row
        per login), so its size is bounded by the catalogue's. Catalogues passed
        supplied without a data folder are left to the planner.
        """
        if table not in self._bounded:
            size = stored_bytes(self.spark, table_path(self.root, table)) if self.root else None
            self._bounded[table] = size is not None and size <= self.lookup_max_bytes
        return F.broadcast(df) if self._bounded[table] else df
