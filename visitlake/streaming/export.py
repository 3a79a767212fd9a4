"""The visit export kept current while visits and their child rows stream in.

The five growing tables arrive as one unioned stream of (table, vn, row), with a
column for each table's rows. Each micro-batch lands its rows in one write, by
table and month of the visit number, then recomputes the export rows of just the
visits it touched with the same plan as the batch export, from the landed rows of
their months and the catalogue tables. Only these rows are written, and a visit's
last one is current: it is revised whenever a child row arrives after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from visitlake.params import MONITORING_RUN, RunParams
from visitlake.plans.export import visit_export
from visitlake.schemas import EXPORT_SCHEMA, SOURCE_SCHEMAS
from visitlake.sources.tables import Sources
from visitlake.streaming.common import keep_changes, latest, read_changes, run_available, state_folder, stream_table

STREAMED = ("visits", "diagnoses", "charges", "dental_events", "operations")


LANDED = StructType([StructField("vn", StringType()), *(StructField(name, SOURCE_SCHEMAS[name]) for name in STREAMED),
                     StructField("table_name", StringType()), StructField("_month", StringType())])


def _tagged(stream: DataFrame, name: str) -> DataFrame:
    return stream.select(F.lit(name).alias("table_name"), "vn", F.struct(*stream.columns).alias(name))


def _month(vn: str) -> F.Column:
    """Visit numbers begin with the year and month of the visit."""
    return F.substring(vn, 1, 4)


def _landed(spark: SparkSession, landing: str, name: str, touched: DataFrame, months: list[str]) -> DataFrame:
    """The landed rows of the touched visits; only their months are read."""
    rows = read_changes(spark, landing, LANDED, (F.col("table_name") == name) & F.col("_month").isin(months))
    return rows.select(f"{name}.*").join(touched, F.col("vn") == F.col("_touched"), "left_semi")


def export_batch_writer(spark: SparkSession, root: str, params: RunParams, state: str):
    catalogue, landing = Sources(spark, root), f"{state}/landing"

    def write(batch: DataFrame, batch_id: int) -> None:
        keep_changes(landing, ["table_name", "_month"])(batch.withColumn("_month", _month("vn")), batch_id)
        # Read back, as using the batch again would read its source again.
        new = read_changes(spark, landing, LANDED, F.col("batch") == batch_id)
        touched = new.where(F.col("vn").isNotNull()).select(F.col("vn").alias("_touched")).distinct()
        months = [r.m for r in touched.select(_month("_touched").alias("m")).distinct().collect()]
        fresh = visit_export(catalogue.replace(**{
            name: _landed(spark, landing, name, touched, months) for name in STREAMED}), params)
        # A touched visit that is not, or no longer, in the export gets a row without values.
        keep_changes(f"{state}/changes")(touched.join(fresh, F.col("hdc_date") == F.col("_touched"), "left"), batch_id)

    return write


def visit_export_stream(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN,
                        state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    state = state_folder(spark, "visit_export", state_dir)
    streams = [_tagged(stream_table(spark, root, n, max_files_per_trigger), n) for n in STREAMED]
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s, allowMissingColumns=True)
    run_available(unioned, state, "append", export_batch_writer(spark, root, params, state))
    changes = read_changes(spark, f"{state}/changes", StructType([StructField("_touched", StringType()), *EXPORT_SCHEMA.fields]))
    return latest(changes, "_touched").where("hdc_date IS NOT NULL").drop("_touched")
