"""Stream sources, run helpers and stored changes shared by the streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from visitlake.schemas import SOURCE_SCHEMAS
from visitlake.sources.state import shared_folder
from visitlake.sources.tables import stored_bytes, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream with its declared schema. A table stored as one
    file is streamed from its folder with a file-name filter."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def state_folder(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or shared_folder(spark, "streams", job, fresh=True)


def run_available(stream: DataFrame, state_dir: str, mode: str,
                  batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, then stop. The
    checkpoint under ``state_dir`` lets a restart resume exactly where the last
    committed batch ended."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(batch)
         .option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def keep_changes(folder: str, by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """Batch writer that keeps each batch's rows, in folders by the columns ``by``. A batch that is
    repeated after a stop is written again beside its first attempt, and ``read_changes`` takes the last."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.partitionBy(by or []).parquet(f"{folder}/batch={batch_id}/attempt={time.time_ns()}")
    return write


def read_changes(spark: SparkSession, folder: str, schema: str | StructType, only: Column | None = None) -> DataFrame:
    """The rows that ``keep_changes`` has written, with their ``batch``; only those of some batches or ``by`` folders if given."""
    own = spark.createDataFrame([], schema).schema
    whole = StructType([*own.fields, StructField("batch", LongType()), StructField("attempt", LongType())])
    if stored_bytes(spark, folder) is None:
        return spark.createDataFrame([], whole).drop("attempt")
    rows = spark.read.schema(whole).parquet(folder)
    rows = rows if only is None else rows.where(only)
    # One row a batch. A shuffled join would bring all rows of a batch to one task.
    last = F.broadcast(rows.groupBy("batch").agg(F.max("attempt").alias("attempt")))
    return rows.join(last, ["batch", "attempt"], "left_semi").select(*own.names, "batch")


def latest(changes: DataFrame, key: str) -> DataFrame:
    """The row of the last batch for each value of ``key``."""
    newest = Window.partitionBy(key).orderBy(F.col("batch").desc())
    return changes.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank", "batch")
