"""Delivering, gathering and reviewing export deliveries.

A delivery is the export written as text by facility. Deliveries from many runs
are gathered into one typed table that keeps, per facility and visit, the row of
the latest run; later deliveries are merged into it. Reviews and profiles work
on export rows directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from visitlake.params import RunParams
from visitlake.plans.export import visit_export
from visitlake.schemas import EXPORT_COLUMNS, TYPED_EXPORT_SCHEMA, TYPED_EXPORT_TYPES
from visitlake.sources.state import checkpoint_root
from visitlake.sources.tables import Sources, stored_bytes
from visitlake.sources.text import read_text, write_text

KEY = ("hospcode", "hdc_date")
# Columns that describe the run rather than the visit; a new run changes them
# without changing the visit's row.
RUN_COLUMNS = ("export_stamp", "import_datetimestamp", "start_date", "stop_date")


def write_delivery(export: DataFrame, path: str) -> None:
    write_text(export.select(*EXPORT_COLUMNS), path, partition_by="hospcode")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    return read_text(spark, path, EXPORT_COLUMNS, partition_by="hospcode")


def store(rows: DataFrame, path: str, by: str) -> DataFrame:
    """Write export rows as Parquet, one folder per value of column ``by``, visits
    in order within each file, and return them as read back. Types are those of
    ``rows``, so a facility code keeps its leading zeros."""
    rows.sortWithinPartitions(by, "hdc_date").write.partitionBy(by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def rows_differ(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` not in ``b`` plus rows of ``b`` not in ``a``, as multisets."""
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def export_to_text_files(export: DataFrame, path: str) -> DataFrame:
    """Write the export as text by facility, read it back, and check that the
    read-back rows equal the written ones exactly."""
    spark = export.sparkSession
    checkpoint_root(spark)
    export = export.checkpoint()  # computed once for the writing and the check
    write_delivery(export, path)
    back = read_delivery(spark, path)
    bad = rows_differ(export.select(*EXPORT_COLUMNS), back).limit(1).count()
    if bad:
        raise ValueError(f"text delivery at {path} does not read back as the written rows")
    return back


def restore_types(delivery: DataFrame) -> DataFrame:
    """Text columns back to their types; text that does not parse becomes NULL."""
    return delivery.select(*[
        (F.col(c).try_cast(TYPED_EXPORT_TYPES[c]) if c in TYPED_EXPORT_TYPES else F.col(c)).alias(c)
        for c in EXPORT_COLUMNS
    ])


def latest_per_visit(rows: DataFrame, prefer: F.Column | None = None) -> DataFrame:
    """One row per (hospcode, hdc_date): the latest export_stamp; ties go to
    ``prefer`` (larger first), then to the row content, so the choice is
    repeatable. Identical copies collapse to one."""
    order = [F.col("export_stamp").desc_nulls_last()]
    if prefer is not None:
        order.append(prefer.desc())
    order += [F.col(c).asc_nulls_first() for c in EXPORT_COLUMNS if c not in KEY]
    w = Window.partitionBy(*KEY).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(*EXPORT_COLUMNS)


def consolidate(spark: SparkSession, delivery_paths: list[str]) -> DataFrame:
    """Gather delivery folders into one typed table, latest row per visit."""
    rows = None
    for path in delivery_paths:
        typed = restore_types(read_delivery(spark, path))
        rows = typed if rows is None else rows.unionByName(typed)
    return latest_per_visit(rows)


def consolidated_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``upsert`` keeps at ``path``: of each visit the latest row, of equally late ones the last merged."""
    schema = StructType([*TYPED_EXPORT_SCHEMA.fields, StructField("_merged", TimestampType())])
    return latest_per_visit(spark.read.schema(schema).parquet(path), prefer=F.col("_merged"))


def upsert(spark: SparkSession, path: str, delivery: DataFrame) -> DataFrame:
    """Merge a typed delivery into the table: a delivered row replaces the
    stored row of its visit unless it is older; new visits are added; visits not
    delivered stay.

    The rows are added to the folders of their facility and month (visit numbers
    begin with year and month), and older rows of a visit give way when the table
    is read. So no stored file changes, a merge that was stopped can be repeated,
    and merging the same delivery again changes nothing. Each task writes the rows
    that it read, so that they move only once, when the table is read.
    """
    folders = {"_facility": F.col("hospcode"), "_month": F.substring("hdc_date", 1, 4)}
    rows = delivery.select(*EXPORT_COLUMNS).withColumns({"_merged": F.current_timestamp(), **folders})
    rows.write.mode("append").partitionBy(*folders).parquet(path)
    return consolidated_table(spark, path)


def export_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Visits only in ``a`` ('removed'), only in ``b`` ('added'), or in both
    with any difference outside the run columns ('changed'), with the changed
    column names in export order. NULL against '' is a difference."""
    compared = [c for c in EXPORT_COLUMNS if c not in KEY and c not in RUN_COLUMNS]
    left = a.select(*[F.col(c).alias(f"a_{c}") for c in EXPORT_COLUMNS]).withColumn("_in_a", F.lit(True))
    right = b.select(*[F.col(c).alias(f"b_{c}") for c in EXPORT_COLUMNS]).withColumn("_in_b", F.lit(True))
    cond = F.col("a_hospcode").eqNullSafe(F.col("b_hospcode")) & (F.col("a_hdc_date") == F.col("b_hdc_date"))
    j = left.join(right, cond, "full_outer")
    differs = {c: ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in compared}
    names = F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in differs.items()])
    any_diff = F.lit(False)
    for d in differs.values():
        any_diff = any_diff | d
    change = (F.when(F.col("_in_b").isNull(), "removed").when(F.col("_in_a").isNull(), "added")
              .when(any_diff, "changed"))
    out = j.select(
        F.coalesce("a_hospcode", "b_hospcode").alias("hospcode"),
        F.coalesce("a_hdc_date", "b_hdc_date").alias("hdc_date"),
        change.alias("change"),
        F.when(change == "changed", names).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def review_by_service(export: DataFrame) -> DataFrame:
    """Per facility: visits with diagnoses, without a principal diagnosis, with
    drugs, with procedures, with physician-recorded diabetes, and without
    charges."""
    has_diag = F.col("count_diag_use").isNotNull()
    return export.groupBy("hospcode").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(has_diag).alias("with_diagnosis"),
        F.count_if(has_diag & F.col("pdx").isNull()).alias("without_principal"),
        F.count_if(F.col("count_drug_use").isNotNull() & (F.col("count_drug_use") != "0")).alias("with_drug"),
        F.count_if(F.col("count_procedure_use").isNotNull()).alias("with_procedure"),
        F.count_if(F.col("doctor_dm") == "1").alias("physician_dm"),
        F.count_if(F.col("cost").isNull()).alias("no_charge"),
    ).select("hospcode", *[F.col(c).cast("long") for c in (
        "visits", "with_diagnosis", "without_principal", "with_drug", "with_procedure", "physician_dm", "no_charge")])


def export_column_profile(export: DataFrame) -> DataFrame:
    """Per export column: NULLs, blanks, exact distinct non-NULL values and the
    longest value in characters.

    Cells are unpivoted to (column, value) and counted per distinct pair first,
    so a constant column collapses map-side, and 44 exact distinct counts cost
    two aggregates instead of 44 expanded copies of every row.
    """
    cells = export.select(*EXPORT_COLUMNS).unpivot([], list(EXPORT_COLUMNS), "column_name", "value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("long").alias("blank_count"),
        F.count("value").cast("long").alias("distinct_count"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    names = export.sparkSession.createDataFrame([(c,) for c in EXPORT_COLUMNS], "column_name string")
    z = F.lit(0).cast("long")
    return names.join(prof, "column_name", "left").select(
        "column_name", F.coalesce("null_count", z).alias("null_count"),
        F.coalesce("blank_count", z).alias("blank_count"),
        F.coalesce("distinct_count", z).alias("distinct_count"), "max_length")


def monthly_backfill(t: Sources, params: RunParams, path: str) -> DataFrame:
    """Run the export for every calendar month of ``params``' window into
    ``path/month=yyyy-MM``. A month is finished once its folder has Spark's
    success marker: a rerun skips every finished month and never writes it
    again. Returns all months' rows as read back."""
    spark = t.spark
    for month in params.months():
        key = month.start.strftime("%Y-%m")
        if stored_bytes(spark, f"{path}/month={key}/_SUCCESS") is None:
            visit_export(t, month).write.mode("overwrite").parquet(f"{path}/month={key}")
    months = [m.start.strftime("%Y-%m") for m in params.months()]
    parts = [spark.read.parquet(f"{path}/month={m}").select(*EXPORT_COLUMNS) for m in months]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
