"""Each patient's first diabetes diagnosis, from a stream of diagnoses.

The stream joins the static visits table for the patient, keeps diabetes rows
and keeps the least (date, visit number) per patient in the state store. Update
mode emits a patient when first seen and again whenever an earlier row arrives
late. Only these changes are written, and a patient's least one is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions.codes import is_diabetes, normalize_code
from visitlake.sources.tables import read_table
from visitlake.streaming.common import keep_changes, read_changes, run_available, state_folder, stream_table


def first_diabetes(diagnoses: DataFrame, visits: DataFrame) -> DataFrame:
    v = visits.where(F.col("hn").isNotNull()).select(F.col("vn").alias("_vn"), F.col("hn").alias("patient"))
    d = diagnoses.where(F.col("vn").isNotNull() & is_diabetes(normalize_code("icd10")))
    j = d.join(v, F.col("vn") == F.col("_vn"), "inner")
    agg = j.groupBy("patient").agg(F.min(F.struct("vstdate", "vn")).alias("_first"))
    return agg.select(F.col("patient").alias("hn"), F.col("_first.vstdate").alias("first_dm_date"),
                      F.col("_first.vn").alias("first_vn"))


def diagnosis_stream_first_dm(spark: SparkSession, root: str, state_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    state = state_folder(spark, "first_diabetes", state_dir)
    stream = stream_table(spark, root, "diagnoses", max_files_per_trigger)
    run_available(first_diabetes(stream, read_table(spark, root, "visits")), state, "update",
                  keep_changes(f"{state}/changes"))
    first = read_changes(spark, f"{state}/changes", "hn string, first_dm_date date, first_vn string").groupBy("hn").agg(
        F.min(F.struct("first_dm_date", "first_vn")).alias("_first"))
    return first.select("hn", "_first.*")
