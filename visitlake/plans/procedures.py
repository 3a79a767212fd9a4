"""Dental and general procedures: coding rules, the combined line table and the
per-visit rollup.

The two sources follow different coding rules on purpose. A dental treatment
takes the Thai operation code when it is not NULL, so a blank '' beats a valid
ICD-9 code and still counts as a code. A general procedure takes the first code
that is neither NULL nor '' in the order: catalogue ICD-9-CM, the row's own
ICD-9, catalogue ICD-10-TM, then the body-area operation code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.codes import first_present, is_yes, normalize_code
from visitlake.functions.dates import day_in_window, in_window
from visitlake.functions.lists import collect_values, distinct_count, join_list, sorted_values
from visitlake.operators.lookups import provider_dimension
from visitlake.params import RunParams
from visitlake.sources.tables import Sources

PROCEDURE_COLUMNS = ("vn", "vstdate", "doctor", "procedure_code", "dent_treatment", "source")


def dental_catalogue(t: Sources) -> DataFrame:
    dim = t.dental_codes.select(
        F.col("code").alias("dental_code"),
        F.col("icd10tm_operation_code").alias("dental_op_code"),
        F.col("icd9cm").alias("dental_icd9cm"),
        F.col("treatment"),
    )
    return t.lookup("dental_codes", dim)


def operation_catalogue(t: Sources) -> DataFrame:
    dim = t.operation_codes.select(
        F.col("er_oper_code").alias("op_code"),
        F.col("icd9cm").alias("op_icd9cm"),
        F.col("icd10tm").alias("op_icd10tm"),
    )
    return t.lookup("operation_codes", dim)


def area_catalogue(t: Sources) -> DataFrame:
    dim = t.operation_areas.select(
        F.col("er_oper_code_area_id").alias("area_id"),
        F.col("icd10tm_operation_code").alias("area_code"),
    )
    return t.lookup("operation_areas", dim)


def coded_dental(events: DataFrame, t: Sources) -> DataFrame:
    """Dental events with a known treatment code and the catalogue fields.
    Unknown treatment codes are dropped by the inner join."""
    return events.join(dental_catalogue(t), F.col("tmcode") == F.col("dental_code"), "inner")


def coded_general(ops: DataFrame, t: Sources) -> DataFrame:
    """Operations with their optional procedure-code and area lookups."""
    return (
        ops.join(operation_catalogue(t), F.col("er_oper_code") == F.col("op_code"), "left")
        .join(area_catalogue(t), F.col("er_oper_code_area_id") == F.col("area_id"), "left")
    )


def dental_code() -> F.Column:
    return normalize_code(F.coalesce("dental_op_code", "dental_icd9cm"))


def general_code() -> F.Column:
    return normalize_code(first_present("op_icd9cm", "icd9", "op_icd10tm", "area_code"))


def dental_procedures(t: Sources, p: RunParams) -> DataFrame:
    """One row per dental treatment of the window with a known treatment code."""
    ev = t.dental_events.where(in_window("vstdate", p.start, p.end))
    return coded_dental(ev, t).select(
        "vn", "vstdate", "doctor",
        dental_code().alias("procedure_code"),
        is_yes("treatment").cast("int").alias("dent_treatment"),
        F.lit("dental").alias("source"),
    )


def general_procedures(t: Sources, p: RunParams) -> DataFrame:
    """One row per general procedure whose day of begin_date_time is in the window."""
    ops = t.operations.where(day_in_window("begin_date_time", p.start, p.end))
    return coded_general(ops, t).select(
        "vn",
        F.to_date("begin_date_time").alias("vstdate"),
        "doctor",
        general_code().alias("procedure_code"),
        F.lit(0).alias("dent_treatment"),
        F.lit("eroper").alias("source"),
    )


def procedure_lines(t: Sources, p: RunParams) -> DataFrame:
    """Both sources in one table, repeats kept, uncoded rows dropped ('' stays).
    A plain union: no shuffle."""
    both = dental_procedures(t, p).unionByName(general_procedures(t, p))
    return both.where(F.col("procedure_code").isNotNull())


def procedure_rollup(t: Sources, p: RunParams) -> DataFrame:
    """One row per visit: distinct procedure codes ('' included) and the labels of
    the providers who performed them, with the two dental flags."""
    lines = procedure_lines(t, p).where(F.col("vn").isNotNull())
    lines = lines.join(provider_dimension(t), F.col("doctor") == F.col("provider_code"), "left")
    agg = lines.groupBy("vn").agg(
        collect_values("procedure_code").alias("_codes"),
        collect_values("name_label").alias("_names"),
        collect_values("type_label").alias("_types"),
        F.max((F.col("source") == "dental").cast("int")).alias("check_procedure_dental"),
        F.max("dent_treatment").alias("check_dent_treatment"),
    )
    return agg.select(
        "vn",
        distinct_count(F.col("_codes")).alias("count_procedure"),
        join_list(sorted_values(F.col("_codes"))).alias("list_procedure"),
        join_list(sorted_values(F.col("_names"))).alias("list_procedure_provider"),
        join_list(sorted_values(F.col("_types"))).alias("list_procedure_provider_type"),
        F.col("check_procedure_dental").cast("int"),
        F.col("check_dent_treatment").cast("int"),
    )
