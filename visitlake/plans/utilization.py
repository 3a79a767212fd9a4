"""Service and utilization statistics over the whole data span.

Wherever child rows are related to visits, the child table is first reduced to
one row per visit (or per visit and code), so the join with visits carries
pre-aggregated rows rather than every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.codes import first_present, is_principal, is_yes, normalize_code
from visitlake.functions.dates import in_window, month_key
from visitlake.functions.money import AMOUNT, line_amount
from visitlake.operators.cooccurrence import pair_counts
from visitlake.operators.lookups import login_dimension, provider_dimension
from visitlake.plans.charges import drug_catalogue
from visitlake.plans.export import scheme_catalogue
from visitlake.plans.procedures import coded_dental, coded_general
from visitlake.sources.tables import Sources

def _zero() -> F.Column:
    return F.lit(0).cast(AMOUNT)


def _visit_keys(t: Sources, *cols: str) -> DataFrame:
    return t.visits.select(F.col("vn").alias("_vn"), *[F.col(c).alias(f"_v_{c}") for c in cols])


def drug_lines(t: Sources) -> DataFrame:
    """Charge lines whose icode is in the drug catalogue, with its fields."""
    return t.charges.join(drug_catalogue(t), F.col("icode") == F.col("drug_icode"), "inner")


def normalized_diagnoses(t: Sources) -> DataFrame:
    return t.diagnoses.select(
        "vn", "hn", "vstdate", "doctor",
        normalize_code("icd10").alias("code"),
        is_principal("diagtype").alias("principal"),
    )


def _top_ranked(df: DataFrame, part: str, order: list, n: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def daily_service_counts(t: Sources) -> DataFrame:
    """Per visit day: visits, patients, visits with a diagnosis (any date), and
    the charge lines and billed amount of the day's visits (any charge date)."""
    diag_vn = t.diagnoses.where(F.col("vn").isNotNull()).select(F.col("vn").alias("_d_vn")).distinct() \
        .withColumn("_has_diag", F.lit(1))
    charge_vn = t.charges.where(F.col("vn").isNotNull()).groupBy(F.col("vn").alias("_c_vn")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sum_price").alias("_billed"))
    v = (t.visits.select("vn", "hn", "vstdate")
         .join(diag_vn, F.col("vn") == F.col("_d_vn"), "left")
         .join(charge_vn, F.col("vn") == F.col("_c_vn"), "left"))
    return v.groupBy("vstdate").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("hn").cast("long").alias("patients"),
        F.count("_has_diag").cast("long").alias("with_diagnosis"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("charge_lines"),
        F.coalesce(F.sum("_billed"), _zero()).cast(AMOUNT).alias("billed"),
    )


def monthly_principal_diagnosis_top10(t: Sources) -> DataFrame:
    """Per month, the ten principal codes seen on the most visits."""
    d = normalized_diagnoses(t).where(F.col("principal") & F.col("vn").isNotNull() & F.col("code").isNotNull())
    per = d.groupBy(month_key("vstdate").alias("month"), "code").agg(F.count_distinct("vn").cast("long").alias("visits"))
    top = _top_ranked(per, "month", [F.col("visits").desc(), F.col("code").asc()], 10)
    return top.select("month", "rank", "code", "visits")


def diagnosis_code_frequency(t: Sources) -> DataFrame:
    """Per normalized code, all dates: rows, visits, patients and principal visits.
    Rows are reduced to one per (code, vn) before joining visits for the hn."""
    d = normalized_diagnoses(t).where(F.col("vn").isNotNull() & F.col("code").isNotNull())
    per_visit = d.groupBy("code", "vn").agg(F.count(F.lit(1)).alias("_rows"), F.max(F.col("principal").cast("int")).alias("_p"))
    j = per_visit.join(_visit_keys(t, "hn"), F.col("vn") == F.col("_vn"), "left")
    return j.groupBy("code").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("_v_hn").cast("long").alias("patients"),
        F.sum("_p").cast("long").alias("principal_visits"),
    )


def drug_utilization_monthly(t: Sources) -> DataFrame:
    """Per month and drug, all dates: lines, visits, quantity, catalogue value
    and billed amount; returns count as they are."""
    c = drug_lines(t)
    return c.groupBy(month_key("vstdate").alias("month"), "icode").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("vn").cast("long").alias("visits"),
        F.sum("qty").cast("long").alias("total_qty"),
        F.sum(line_amount("qty", "unitprice")).cast(AMOUNT).alias("catalog_value"),
        F.sum("sum_price").cast(AMOUNT).alias("billed"),
    )


def top_drugs_by_value(t: Sources) -> DataFrame:
    """Per month, the twenty drugs with the highest billed amount."""
    c = drug_lines(t)
    per = c.groupBy(month_key("vstdate").alias("month"), "icode").agg(
        F.sum("sum_price").cast(AMOUNT).alias("billed"), F.first("drug_name").alias("drug_name")
    ).where(F.col("billed").isNotNull())
    top = _top_ranked(per, "month", [F.col("billed").desc(), F.col("icode").asc()], 20)
    return top.select("month", "rank", "icode", "drug_name", "billed")


def provider_workload(t: Sources) -> DataFrame:
    """Per provider and month: distinct visits diagnosed, procedures performed
    and drug lines entered under one of their logins."""
    codes = provider_dimension(t).select(F.col("provider_code").alias("code"))
    diag = t.diagnoses.where(F.col("vn").isNotNull()).groupBy(
        F.col("doctor").alias("code"), month_key("vstdate").alias("month")
    ).agg(F.count_distinct("vn").alias("diagnosed_visits"))
    procs = t.dental_events.select("doctor", "vstdate").unionByName(
        t.operations.select("doctor", F.to_date("begin_date_time").alias("vstdate")))
    procs = procs.groupBy(F.col("doctor").alias("code"), month_key("vstdate").alias("month")).agg(
        F.count(F.lit(1)).alias("procedures"))
    drugs = drug_lines(t).join(login_dimension(t), F.lower("staff") == F.col("login_key"), "inner")
    drugs = drugs.groupBy(F.col("login_provider").alias("code"), month_key("vstdate").alias("month")).agg(
        F.count(F.lit(1)).alias("drug_lines"))
    z = F.lit(0).cast("long")
    parts = (
        diag.select("code", "month", F.col("diagnosed_visits").cast("long"), z.alias("procedures"), z.alias("drug_lines"))
        .unionByName(procs.select("code", "month", z.alias("diagnosed_visits"), F.col("procedures").cast("long"), z.alias("drug_lines")))
        .unionByName(drugs.select("code", "month", z.alias("diagnosed_visits"), z.alias("procedures"), F.col("drug_lines").cast("long")))
    )
    out = parts.join(codes, "code", "left_semi").groupBy("code", "month").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("diagnosed_visits", "procedures", "drug_lines")])
    return out.where((F.col("diagnosed_visits") > 0) | (F.col("procedures") > 0) | (F.col("drug_lines") > 0)) \
        .where(F.col("month").isNotNull())


def scheme_mix_monthly(t: Sources) -> DataFrame:
    """Per month and standard insurance code: visits, patients and the share of
    the month's visits."""
    v = t.visits.join(scheme_catalogue(t), F.col("pttype") == F.col("scheme_pttype"), "left")
    per = v.groupBy(month_key("vstdate").alias("month"), "instype").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.count_distinct("hn").cast("long").alias("patients"),
    )
    month_total = F.sum("visits").over(Window.partitionBy("month"))
    return per.withColumn("share", (F.col("visits") / month_total).cast("double"))


def revenue_by_scheme(t: Sources) -> DataFrame:
    """Per visit month and raw insurance code: visits, and the billed amount and
    cost of all their charge lines, any charge date."""
    per_vn = t.charges.where(F.col("vn").isNotNull()).groupBy(F.col("vn").alias("_c_vn")).agg(
        F.sum("sum_price").alias("_billed"), F.sum(line_amount("qty", "cost")).alias("_cost"))
    v = t.visits.select("vn", "vstdate", "pttype").join(per_vn, F.col("vn") == F.col("_c_vn"), "left")
    return v.groupBy(month_key("vstdate").alias("month"), "pttype").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.coalesce(F.sum("_billed"), _zero()).cast(AMOUNT).alias("billed"),
        F.coalesce(F.sum("_cost"), _zero()).cast(AMOUNT).alias("cost_total"),
    )


def dental_treatment_summary(t: Sources) -> DataFrame:
    """Per month and dental treatment code: events, visits and treatment events."""
    ev = coded_dental(t.dental_events, t)
    return ev.groupBy(month_key("vstdate").alias("month"), "tmcode").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("vn").cast("long").alias("visits"),
        F.count_if(is_yes("treatment")).cast("long").alias("treatment_events"),
    )


def procedure_code_source_mix(t: Sources) -> DataFrame:
    """Which catalogue field supplied each procedure row's code, per source."""
    dental = coded_dental(t.dental_events, t).select(
        F.lit("dental").alias("source"),
        F.when(F.col("dental_op_code").isNotNull(), "operation_code")
        .when(F.col("dental_icd9cm").isNotNull(), "icd9cm").otherwise("none").alias("origin"),
        normalize_code(F.coalesce("dental_op_code", "dental_icd9cm")).alias("code"),
    )
    general = coded_general(t.operations, t).select(
        F.lit("eroper").alias("source"),
        F.when(present("op_icd9cm"), "code_icd9cm").when(present("icd9"), "row_icd9")
        .when(present("op_icd10tm"), "code_icd10tm").when(present("area_code"), "area_code")
        .otherwise("none").alias("origin"),
        normalize_code(first_present("op_icd9cm", "icd9", "op_icd10tm", "area_code")).alias("code"),
    )
    return dental.unionByName(general).groupBy("source", "origin").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("code") == "").cast("long").alias("blank_codes"),
    )


def present(c: str) -> F.Column:
    """Neither NULL nor ''."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def polypharmacy_visits(t: Sources) -> DataFrame:
    """Visits with five or more distinct drugs charged, any date."""
    per = drug_lines(t).where(F.col("vn").isNotNull()).groupBy("vn").agg(
        F.count_distinct("icode").cast("long").alias("drugs"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    ).where(F.col("drugs") >= 5)
    return per.join(_visit_keys(t, "hn"), F.col("vn") == F.col("_vn"), "inner").select(
        "vn", F.col("_v_hn").alias("hn"), "drugs", "lines")


def drug_pair_cooccurrence(t: Sources) -> DataFrame:
    """The hundred drug pairs charged together on the most visits."""
    items = drug_lines(t).select(F.col("vn").alias("g"), F.col("icode").alias("item"))
    pairs = pair_counts(items).select(F.col("a").alias("icode_a"), F.col("b").alias("icode_b"),
                                      F.col("groups").alias("visits"))
    w = Window.orderBy(F.col("visits").desc(), "icode_a", "icode_b")
    top = pairs.orderBy(F.col("visits").desc(), "icode_a", "icode_b").limit(100)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "icode_a", "icode_b", "visits")


def diagnosis_drug_pairs(t: Sources) -> DataFrame:
    """Per principal diagnosis code and drug, the visits that have both."""
    codes = normalized_diagnoses(t).where(F.col("principal")).select(F.col("vn").alias("g"), F.col("code").alias("item"))
    drugs = drug_lines(t).select(F.col("vn").alias("g"), F.col("icode").alias("item"))
    return pair_counts(codes, drugs).select(F.col("a").alias("code"), F.col("b").alias("icode"),
                                            F.col("groups").alias("visits"))


def patient_cost_top100(t: Sources, start, end) -> DataFrame:
    """The hundred patients billed most for their visits in [start, end]."""
    v = t.visits.where(in_window("vstdate", start, end) & F.col("hn").isNotNull()).select("vn", "hn")
    per_vn = t.charges.where(F.col("vn").isNotNull()).groupBy(F.col("vn").alias("_c_vn")).agg(
        F.sum("sum_price").alias("_billed"))
    j = v.join(per_vn, F.col("vn") == F.col("_c_vn"), "left")
    per = j.groupBy("hn").agg(F.count(F.lit(1)).cast("long").alias("visits"),
                              F.sum("_billed").cast(AMOUNT).alias("billed")).where(F.col("billed").isNotNull())
    top = per.orderBy(F.col("billed").desc(), F.col("hn").asc()).limit(100)
    w = Window.orderBy(F.col("billed").desc(), F.col("hn").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "hn", "visits", "billed")


def icd10_chapter_monthly(t: Sources) -> DataFrame:
    """Per month and ICD-10 chapter letter: diagnosis rows and visits."""
    d = normalized_diagnoses(t).where(F.col("vn").isNotNull() & F.col("code").isNotNull() & (F.col("code") != ""))
    return d.groupBy(month_key("vstdate").alias("month"), F.substring("code", 1, 1).alias("chapter")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("vn").cast("long").alias("visits"),
    )
