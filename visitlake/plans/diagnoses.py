"""Per-visit diagnosis rollup and the physician diabetes flag.

Both are one ``groupBy('vn')`` over the window's diagnosis rows, after a
broadcast join to the provider dimension. Every list is a set of small structs,
so repeated rows collapse in the map-side partial aggregate and the shuffle
carries at most one entry per distinct (visit, type, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.codes import is_diabetes, is_principal, normalize_code, type_sort_key
from visitlake.functions.dates import in_window
from visitlake.functions.lists import (
    collect_keyed, collect_values, distinct_count, join_list, ordered_by_key, sorted_values,
)
from visitlake.operators.lookups import provider_dimension
from visitlake.params import RunParams
from visitlake.sources.tables import Sources


def window_diagnoses(t: Sources, p: RunParams) -> DataFrame:
    """Diagnosis rows of the window with a visit number, normalized and joined to
    their provider. A NULL vn can never reach a visit, and is the one likely hot
    key, so it is dropped before any shuffle."""
    d = t.diagnoses.where(in_window("vstdate", p.start, p.end) & F.col("vn").isNotNull())
    return (
        d.select(
            "vn", "vstdate", "doctor",
            normalize_code("icd10").alias("code"),
            is_principal("diagtype").alias("principal"),
            type_sort_key("diagtype").alias("type_key"),
        )
        .join(provider_dimension(t), F.col("doctor") == F.col("provider_code"), "left")
    )


def diagnosis_rollup(t: Sources, p: RunParams) -> DataFrame:
    """One row per visit: ordered distinct code and provider lists, principal
    codes and labels, the distinct code count and two flags.

    Ordered lists sort by (diagnosis type, value) with non-numeric types first and
    keep each value once, at its first position. Principal labels are sorted by
    diagnosis code. ``doctor_dm`` is 1 when one and the same row has a diabetes
    code and a physician-type provider.
    """
    d = window_diagnoses(t, p)
    k = F.col("type_key")
    principal = F.col("principal")
    agg = d.groupBy("vn").agg(
        collect_keyed(k, "code").alias("_codes"),
        collect_keyed(k, "doctor").alias("_doctors"),
        collect_keyed(k, "type_label").alias("_types"),
        collect_keyed(k, "name_label").alias("_names"),
        collect_values("code", principal).alias("_pdx"),
        collect_keyed(F.col("code"), "type_label", principal).alias("_pdx_types"),
        collect_keyed(F.col("code"), "name_label", principal).alias("_pdx_names"),
        F.max(principal.cast("int")).alias("check_has_pdx"),
        F.max((is_diabetes("code") & F.coalesce(F.col("is_physician"), F.lit(False))).cast("int"))
        .alias("doctor_dm"),
    )
    codes = ordered_by_key(F.col("_codes"))
    return agg.select(
        "vn",
        join_list(codes).alias("list_diag_code"),
        join_list(ordered_by_key(F.col("_doctors"))).alias("provider_id"),
        join_list(ordered_by_key(F.col("_types"))).alias("providertype"),
        join_list(ordered_by_key(F.col("_names"))).alias("provider_fname"),
        join_list(sorted_values(F.col("_pdx"))).alias("pdx"),
        F.concat(
            join_list(ordered_by_key(F.col("_pdx_types"))), F.lit("-"),
            join_list(ordered_by_key(F.col("_pdx_names"))),
        ).alias("list_diagnosis_provider"),
        distinct_count(codes).alias("count_diag"),
        F.col("check_has_pdx").cast("int"),
        F.col("doctor_dm").cast("int"),
    )


def diabetes_by_physician(t: Sources, p: RunParams) -> DataFrame:
    """One row per visit with diagnoses in the window: whether a single row holds
    a diabetes code (E10-E14) from a physician-type provider, and how many rows
    do, repeated rows counted each time."""
    d = window_diagnoses(t, p)
    hit = is_diabetes("code") & F.coalesce(F.col("is_physician"), F.lit(False))
    return d.groupBy("vn").agg(
        F.max(hit.cast("int")).cast("int").alias("doctor_dm"),
        F.count_if(hit).cast("long").alias("dm_rows"),
    )
