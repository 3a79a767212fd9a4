"""The monitoring export: one 44-column text row per visit of the window.

Plan shape: the window's visits join their person registrations (a plain
shuffle join, so that adaptive execution can split a very busy patient), keep
the first registration per visit, and join the broadcast scheme catalogue; the three rollups, each already one row per visit,
attach by visit number. Rolling up before joining is what keeps child rows from
multiplying one another; Catalyst cannot do that rewrite by itself.

The export is not anonymous: it keeps the person id, most patient and card
numbers, dates, free text and diagnoses. Only three things are masked: ``cid``
always, ``hn`` when it equals the national id, and the card number when it
equals the national id after dashes and spaces are removed. A NULL national id
masks nothing, and the complaint is never masked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.functions.dates import in_window, timestamp_text
from visitlake.functions.money import money_text
from visitlake.functions.codes import is_physician_type
from visitlake.functions.text import (
    COMPLAINT_MAX_CHARS, MASK, bracket_label, flat_complaint, mask_if_equal, masked_card,
    one_line_complaint, zero_pad,
)
from visitlake.params import RunParams
from visitlake.plans.charges import charge_and_drug_rollup
from visitlake.plans.diagnoses import diagnosis_rollup
from visitlake.plans.procedures import procedure_rollup
from visitlake.schemas import EXPORT_COLUMNS
from visitlake.sources.tables import Sources

HEADER_COLUMNS = (
    "hdc_date", "hospcode", "seq", "date_serv", "pid", "hn", "cid", "patient_pname", "sex",
    "nation", "race", "instype", "insid", "main", "hsub", "chiefcomp",
)


def scheme_catalogue(t: Sources) -> DataFrame:
    dim = t.schemes.select(
        F.col("pttype").alias("scheme_pttype"),
        F.col("name").alias("scheme_name"),
        F.col("pttype_std_code").alias("instype"),
    )
    return t.lookup("schemes", dim)


def visits_with_person(visits: DataFrame, t: Sources, how: str = "inner") -> DataFrame:
    """Visits joined to the lowest-id person registration with patient_hn = hn.

    The registration is chosen per visit after the join. Choosing it before
    would fix the join's layout and keep a busy patient's visits in one task.
    """
    persons = t.persons.select("patient_hn", "person_id", "cid", "pname", "sex", "nationality", "citizenship")
    first = Window.partitionBy("vn").orderBy(F.col("person_id").asc_nulls_last())
    return (visits.join(persons, visits["hn"] == persons["patient_hn"], how)
            .withColumn("_rank", F.rank().over(first)).where("_rank = 1").drop("_rank"))


def visit_header(t: Sources, p: RunParams) -> DataFrame:
    """Identity, masked numbers, insurance and one-line complaint of each exported
    visit: visits of the window with a sequence number, a screening complaint and
    a person registration."""
    v = t.visits.where(
        in_window("vstdate", p.start, p.end) & F.col("seq_id").isNotNull() & F.col("cc").isNotNull()
    ).withColumn("cc", one_line_complaint("cc"))
    v = visits_with_person(v, t).join(scheme_catalogue(t), F.col("pttype") == F.col("scheme_pttype"), "left")
    return v.select(
        F.col("vn").alias("hdc_date"),
        F.lit(p.hospcode).cast("string").alias("hospcode"),
        F.col("seq_id").cast("string").alias("seq"),
        F.col("vstdate").cast("string").alias("date_serv"),
        zero_pad("person_id", 9).alias("pid"),
        mask_if_equal("hn", "cid").alias("hn"),
        F.lit(MASK).alias("cid"),
        F.col("pname").alias("patient_pname"),
        "sex",
        zero_pad("nationality", 3).alias("nation"),
        zero_pad("citizenship", 3).alias("race"),
        "instype",
        F.concat_ws("|", F.col("scheme_name"), masked_card("pttypeno", "cid")).alias("insid"),
        F.col("hospmain").alias("main"),
        F.col("hospsub").alias("hsub"),
        F.col("cc").alias("chiefcomp"),
    )


def _text(name: str) -> F.Column:
    return F.col(name).cast("string")


def engine_version(spark: SparkSession, p: RunParams) -> str:
    return p.engine_version if p.engine_version is not None else spark.version


def visit_export(t: Sources, p: RunParams) -> DataFrame:
    """The 44 text columns of the monitoring export, one row per header row.

    A visit absent from a rollup keeps NULL in that rollup's columns; a visit
    with charges but no drug has drug count '0' and drug sums '0.00'.
    """
    header = visit_header(t, p)
    d = diagnosis_rollup(t, p)
    c = charge_and_drug_rollup(t, p)
    pr = procedure_rollup(t, p)
    vn = F.col("hdc_date")
    wide = (
        header
        .join(c, vn == c["vn"], "left").drop(c["vn"])
        .join(d, vn == d["vn"], "left").drop(d["vn"])
        .join(pr, vn == pr["vn"], "left").drop(pr["vn"])
    )
    stamp = timestamp_text(p.run_time)
    cols = {
        "export_stamp": stamp,
        "start_date": F.lit(p.start.isoformat()),
        "stop_date": F.lit(p.end.isoformat()),
        "patient_fname": F.lit(engine_version(t.spark, p)),
        "patient_lname": F.lit(p.definition_version),
        "cost": money_text("cost"),
        "price": money_text("price"),
        "pay_price": money_text("pay_price"),
        "actualpay": money_text("actualpay"),
        "count_diag_use": _text("count_diag"),
        "list_diag_code": F.col("list_diag_code"),
        "pdx": F.col("pdx"),
        "list_diagnosis_provider": F.col("list_diagnosis_provider"),
        "provider_id": F.col("provider_id"),
        "providertype": F.col("providertype"),
        "provider_fname": F.col("provider_fname"),
        "provider_lname": F.lit(MASK),
        "count_procedure_use": _text("count_procedure"),
        "list_procedure_code": F.col("list_procedure"),
        "list_procedure_provider": F.col("list_procedure_provider"),
        "count_drug_use": _text("count_drug"),
        "list_drug_name": F.col("list_drug"),
        "list_drug_provider": F.col("list_drug_provider"),
        "has_dent": F.lit("0"),
        "list_dent_code": F.lit("0"),
        "list_dent_name": F.lit("0"),
        "doctor_dm": _text("doctor_dm"),
        "import_datetimestamp": stamp,
    }
    return wide.select(*[
        (cols[c].alias(c) if c in cols else F.col(c)) for c in EXPORT_COLUMNS
    ])


def identifier_masking(t: Sources) -> DataFrame:
    """Every visit, all dates, with its patient and card numbers masked as the
    export masks them. A visit without a person registration masks nothing."""
    v = visits_with_person(t.visits, t, how="left")
    return v.select(
        "vn",
        mask_if_equal("hn", "cid").alias("hn_masked"),
        masked_card("pttypeno", "cid").alias("card_masked"),
    )


def complaint_flatten(t: Sources) -> DataFrame:
    """Each recorded complaint on one line, cut to 255 characters (code points),
    with its flattened length and whether it was cut."""
    v = t.visits.where(F.col("cc").isNotNull()).select("vn", flat_complaint("cc").alias("_flat"))
    n = F.char_length("_flat")
    return v.select(
        "vn",
        F.substring("_flat", 1, COMPLAINT_MAX_CHARS).alias("chiefcomp"),
        n.cast("int").alias("flat_length"),
        (n > COMPLAINT_MAX_CHARS).cast("int").alias("was_cut"),
    )


def scheme_lookup(t: Sources) -> DataFrame:
    """Visits per raw insurance code, NULL its own group, with the exact-match
    scheme name and standard code. The visits are counted per code first, so
    the hot code ('10' covers over half the visits) is pre-aggregated map-side."""
    per_code = t.visits.groupBy("pttype").agg(F.count(F.lit(1)).alias("visits"))
    return per_code.join(scheme_catalogue(t), F.col("pttype") == F.col("scheme_pttype"), "left").select(
        "pttype", "scheme_name", "instype", "visits")


def provider_labels(t: Sources) -> DataFrame:
    """Per provider: the name and type labels every export list uses, the number
    of logins and whether the type is a physician type."""
    pr = t.providers
    return pr.select(
        "code",
        bracket_label("code", "fname").alias("name_label"),
        bracket_label("provider_type_code", "provider_type_name").alias("type_label"),
        F.coalesce(F.size("logins"), F.lit(0)).cast("int").alias("logins"),
        is_physician_type("provider_type_code").cast("int").alias("physician_type"),
    )


def visit_export_by_month(t: Sources, p: RunParams) -> DataFrame:
    """The export of every month that has visits, from one pass over the tables.

    Each month has its own window: a child row counts only if its date lies in
    its visit's month. The month is therefore made a part of the visit number
    in every table, and one export over all dates does the rest. The window of
    ``p`` is not used; its other parameters are.
    """
    def in_month(rows: DataFrame, day: str) -> DataFrame:
        return rows.withColumn("vn", F.concat(F.trunc(day, "month").cast("string"), F.lit(" "), F.col("vn")))

    monthly = t.replace(
        visits=in_month(t.visits, "vstdate"), diagnoses=in_month(t.diagnoses, "vstdate"),
        charges=in_month(t.charges, "vstdate"), dental_events=in_month(t.dental_events, "vstdate"),
        operations=in_month(t.operations, "begin_date_time"))
    rows = visit_export(monthly, p.with_window(dt.date(1000, 1, 1), dt.date(9998, 12, 31)))
    month = F.substring("hdc_date", 1, 10)
    return rows.withColumns({
        "start_date": month, "stop_date": F.last_day(month.cast("date")).cast("string"),
        "hdc_date": F.expr("substring(hdc_date, 12)"),
    })


def facility_code(t: Sources) -> str | None:
    """The clinic's own code: the lowest in its one-row configuration table, None if it is empty."""
    return t.facility.agg(F.min("hospitalcode")).first()[0]
