"""Patient-level jobs: registries, follow-up gaps, revisits, histories, episodes,
insurance runs and linkage of duplicate registrations.

Sequences over a patient's visits use ``operators.sequences``, which windows
over (patient, visit day) and stitches day boundaries, so a patient with a very
large share of visits is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.codes import is_diabetes, is_hypertension, normalize_code
from visitlake.operators.components import connected_components
from visitlake.operators.lookups import provider_dimension
from visitlake.operators.sequences import running_count, with_neighbours
from visitlake.sources.tables import Sources

def visit_order() -> list[F.Column]:
    """A patient's visits in order: day, then time (NULL first), then vn."""
    return [F.col("vstdate").asc(), F.col("vsttime").asc_nulls_first(), F.col("vn").asc()]


def _patient_visits(t: Sources) -> DataFrame:
    return t.visits.where(F.col("hn").isNotNull()).select("vn", "hn", "vstdate", "vsttime", "pttype")


def _condition_rows(t: Sources, wanted: Callable[[str], F.Column]) -> DataFrame:
    """Diagnoses with a wanted normalized code, matched to their visit's patient."""
    d = t.diagnoses.where(F.col("vn").isNotNull()).select(
        "vn", F.col("vstdate").alias("diag_date"), "doctor", normalize_code("icd10").alias("code")).where(wanted("code"))
    v = t.visits.where(F.col("hn").isNotNull()).select(F.col("vn").alias("_vn"), F.col("hn"))
    return d.join(v, F.col("vn") == F.col("_vn"), "inner").drop("_vn")


def diabetes_registry(t: Sources) -> DataFrame:
    """Per patient with a diabetes diagnosis (E10-E14): first and last diagnosis
    dates, visits, and whether a physician-type provider recorded one."""
    d = _condition_rows(t, is_diabetes)
    d = d.join(provider_dimension(t), F.col("doctor") == F.col("provider_code"), "left")
    return d.groupBy("hn").agg(
        F.min("diag_date").alias("first_dm_date"),
        F.max("diag_date").alias("last_dm_date"),
        F.count_distinct("vn").cast("long").alias("dm_visits"),
        F.max(F.coalesce(F.col("is_physician"), F.lit(False)).cast("int")).cast("int").alias("physician_recorded"),
    )


def chronic_followup_gaps(t: Sources, as_of: dt.date) -> DataFrame:
    """Diabetic (E10-E14) or hypertensive (I10-I15) patients whose last visit is
    90 or more days before ``as_of``."""
    c = _condition_rows(t, lambda code: is_diabetes(code) | is_hypertension(code))
    cond = c.groupBy("hn").agg(
        F.max(is_diabetes("code").cast("int")).alias("_dm"),
        F.max(is_hypertension("code").cast("int")).alias("_htn"),
    )
    last = t.visits.where(F.col("hn").isNotNull()).groupBy(F.col("hn").alias("_hn")).agg(
        F.max("vstdate").alias("last_visit"))
    j = cond.join(last, F.col("hn") == F.col("_hn"), "inner")
    gap = F.datediff(F.lit(as_of), F.col("last_visit"))
    return j.where(gap >= 90).select(
        "hn",
        F.when((F.col("_dm") == 1) & (F.col("_htn") == 1), "both").when(F.col("_dm") == 1, "dm")
        .otherwise("htn").alias("condition"),
        "last_visit",
        gap.cast("int").alias("gap_days"),
    )


def revisit_within_7_days(t: Sources) -> DataFrame:
    """Visits followed by the same patient's next visit within seven days."""
    s = with_neighbours(_patient_visits(t), "hn", "vstdate", visit_order(), ["vn", "vstdate"])
    days = F.datediff("next_vstdate", "vstdate")
    return s.where(F.col("has_next") & (days <= 7)).select(
        "vn", "hn", F.col("next_vn"), days.cast("int").alias("days_between"))


def patient_visit_history(t: Sources) -> DataFrame:
    """Per patient: first and last visit, visits, insurance codes and months."""
    v = _patient_visits(t)
    return v.groupBy("hn").agg(
        F.min("vstdate").alias("first_visit"),
        F.max("vstdate").alias("last_visit"),
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("pttype").cast("long").alias("schemes"),
        F.count_distinct(F.date_trunc("month", "vstdate")).cast("long").alias("active_months"),
    )


def patient_episodes(t: Sources, gap_days: int = 30) -> DataFrame:
    """Each patient's visits grouped into episodes split by gaps of more than
    ``gap_days`` days.

    Episodes depend only on the days with visits, so they are numbered over one
    row per patient and day and joined back to the visits.
    """
    v = _patient_visits(t).select("vn", "hn", "vstdate")
    by_day = Window.partitionBy("_hn").orderBy("_day")
    episode = Window.partitionBy("_hn", "episode_no")
    starts = F.coalesce(F.datediff("_day", F.lag("_day").over(by_day)) > gap_days, F.lit(True))
    days = (
        v.groupBy(F.col("hn").alias("_hn"), F.col("vstdate").alias("_day")).agg(F.count(F.lit(1)).alias("_visits"))
        .withColumn("_starts", starts.cast("int"))
        .withColumn("episode_no", F.sum("_starts").over(by_day).cast("int"))
        .withColumns({"episode_start": F.min("_day").over(episode), "episode_visits": F.sum("_visits").over(episode)})
    )
    return v.join(days, (F.col("hn") == F.col("_hn")) & (F.col("vstdate") == F.col("_day"))).select(
        "vn", "hn", "episode_no", "episode_start", "episode_visits")


def patient_scheme_history(t: Sources) -> DataFrame:
    """Per patient, runs of consecutive visits with the same insurance code (NULL
    equal to NULL)."""
    s = with_neighbours(_patient_visits(t), "hn", "vstdate", visit_order(), ["pttype"])
    starts = s.withColumn("_starts", ~F.col("has_prev") | ~F.col("pttype").eqNullSafe(F.col("prev_pttype")))
    numbered = running_count(starts, "hn", "vstdate", visit_order(), "_starts", "run_no")
    return numbered.groupBy("hn", "run_no").agg(
        F.first("pttype", ignorenulls=True).alias("pttype"),
        F.min("vstdate").alias("valid_from"),
        F.max("vstdate").alias("valid_to"),
        F.count(F.lit(1)).cast("long").alias("visits"),
    ).select("hn", F.col("run_no").cast("int"), "pttype", "valid_from", "valid_to", "visits")


def person_duplicate_clusters(t: Sources) -> DataFrame:
    """Link person registrations sharing a trimmed non-empty national id or a
    patient number into clusters; one row per person in a cluster of two or more.

    Every registration is linked to the first one with the same key, so a key
    shared by very many costs one link each and no pairs; the clusters are the
    connected components of these links.
    """
    p = t.persons
    cid = F.trim("cid")
    members = (
        p.where(cid.isNotNull() & (cid != "")).select("person_id", F.concat(F.lit("c:"), cid).alias("key"))
        .unionByName(p.where(F.col("patient_hn").isNotNull())
                     .select("person_id", F.concat(F.lit("h:"), F.col("patient_hn")).alias("key")))
    )
    first = members.groupBy("key").agg(F.min("person_id").alias("first"))
    linked = connected_components(members.join(first, "key").select("person_id", "first"), "person_id", "first")
    clusters = linked.unionAll(linked.select("component", "component").distinct())
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return clusters.join(sizes, "component").select(
        F.col("node").cast("long").alias("person_id"), F.col("component").cast("long").alias("cluster_id"), "cluster_size")
