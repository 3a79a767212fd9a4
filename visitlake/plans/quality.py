"""Data-quality checks on the raw source tables.

Each check is one pass over a table with rule flags as columns; failing rows are
written, tagged with the rule, to a quarantine folder, and counted there. Existence checks join against distinct keys, with
NULL keys split off first so they never pile up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.dates import in_window, month_key
from visitlake.functions.money import AMOUNT, line_amount
from visitlake.functions.text import strip_separators
from visitlake.operators.joins import known_keys, left_join_on_key
from visitlake.params import RunParams
from visitlake.plans.charges import drug_catalogue
from visitlake.plans.export import scheme_catalogue, visits_with_person
from visitlake.sources.tables import Sources


def _visit_keys(t: Sources) -> DataFrame:
    return t.visits.select(F.col("vn").alias("_visit_vn"), F.col("vstdate").alias("_visit_date"))


def _repeat_rank(df: DataFrame) -> F.Column:
    """1 for the first of a set of identical rows, 2.. for the copies."""
    w = Window.partitionBy(*df.columns).orderBy(F.lit(1))
    return F.row_number().over(w)


def validation_flags(t: Sources) -> dict[str, tuple[DataFrame, list[str]]]:
    """Per table, its rows with one boolean column per rule."""
    v = t.visits
    vn_count = F.count(F.lit(1)).over(Window.partitionBy("vn"))
    persons_hn = known_keys(t.persons, "patient_hn", "_person")
    schemes = scheme_catalogue(t).select("scheme_pttype").withColumn("_scheme", F.lit(True))
    vf = (
        v.join(schemes, F.col("pttype") == F.col("scheme_pttype"), "left")
        .join(persons_hn, F.col("hn") == F.col("_person_key"), "left")
        .select(
            *v.columns,
            (vn_count > 1).alias("vn_repeated"),
            F.col("seq_id").isNull().alias("seq_missing"),
            F.col("cc").isNull().alias("complaint_missing"),
            F.col("_scheme").isNull().alias("scheme_unknown"),
            F.col("_person").isNull().alias("patient_unknown"),
        )
    )
    visit_rules = ["vn_repeated", "seq_missing", "complaint_missing", "scheme_unknown", "patient_unknown"]

    visits = known_keys(t.visits, "vn", "_visit")
    providers = t.lookup("providers", t.providers.select(F.col("code").alias("_prov_key")).distinct()) \
        .withColumn("_prov", F.lit(True))
    d = t.diagnoses
    df = (
        left_join_on_key(d, visits, "vn", "_visit_key")
        .join(providers, F.col("doctor") == F.col("_prov_key"), "left")
        .select(
            *d.columns,
            F.col("_visit").isNull().alias("vn_unknown"),
            (~F.coalesce(F.trim("diagtype").rlike(r"^[0-9]+\z"), F.lit(False))).alias("type_invalid"),
            F.col("_prov").isNull().alias("provider_unknown"),
        )
        .withColumn("repeated_row", _repeat_rank(d) > 1)
    )
    diag_rules = ["vn_unknown", "type_invalid", "provider_unknown", "repeated_row"]

    c = t.charges
    cf = (
        left_join_on_key(c, _visit_keys(t), "vn", "_visit_vn")
        .select(
            *c.columns,
            F.col("_visit_date").isNull().alias("vn_unknown"),
            F.col("qty").isNull().alias("qty_missing"),
            (F.col("cost").isNull() | F.col("sum_price").isNull()).alias("amount_missing"),
            F.coalesce(F.col("vstdate") > F.col("_visit_date"), F.lit(False)).alias("posted_late"),
        )
        .withColumn("repeated_row", _repeat_rank(c) > 1)
    )
    charge_rules = ["vn_unknown", "repeated_row", "qty_missing", "amount_missing", "posted_late"]
    return {"visits": (vf, visit_rules), "diagnoses": (df, diag_rules), "charges": (cf, charge_rules)}


def quarantine_rows(flagged: DataFrame, rules: list[str]) -> DataFrame:
    """The failing rows of one table, one row per failed rule, tagged with it."""
    failed = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    return flagged.select(*[c for c in flagged.columns if c not in rules], F.explode(failed).alias("rule"))


def source_validation(t: Sources, path: str) -> DataFrame:
    """Write the failing rows under ``path``, by table and rule, and return one row
    per (table, rule), zero counts included. The failures are counted in what was
    written, so the rules are applied once."""
    parts = []
    for table, (flagged, rules) in validation_flags(t).items():
        failing = quarantine_rows(flagged, rules)
        failing.write.mode("overwrite").partitionBy("rule").parquet(f"{path}/{table}")
        written = t.spark.read.schema(failing.schema).parquet(f"{path}/{table}")
        bad = written.groupBy(F.col("rule").alias("_rule")).agg(F.count(F.lit(1)).alias("bad_rows"))
        total = t.table(table).agg(F.count(F.lit(1)).alias("total_rows"))
        every = total.select(F.explode(F.array(*map(F.lit, rules))).alias("rule"), "total_rows")
        parts.append(every.join(bad, F.col("rule") == F.col("_rule"), "left").select(
            F.lit(table).alias("table_name"), "rule", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"), "total_rows"))
    return reduce(DataFrame.unionByName, parts)


CHILD_TABLES = ("diagnoses", "charges", "dental_events", "operations")


def child_days(t: Sources) -> dict[str, DataFrame]:
    """Each child table as (vn, day) rows, with the row's own service day."""
    return {
        "diagnoses": t.diagnoses.select("vn", F.col("vstdate").alias("day")),
        "charges": t.charges.select("vn", F.col("vstdate").alias("day")),
        "dental_events": t.dental_events.select("vn", F.col("vstdate").alias("day")),
        "operations": t.operations.select("vn", F.to_date("begin_date_time").alias("day")),
    }


def orphan_rows(t: Sources, table: str) -> DataFrame:
    """Rows of a child table whose vn is NULL or belongs to no visit."""
    df = t.table(table)
    visits = t.visits.select(F.col("vn").alias("_visit_vn"))
    unknown = df.where(F.col("vn").isNotNull()).join(visits, F.col("vn") == F.col("_visit_vn"), "left_anti")
    return unknown.unionByName(df.where(F.col("vn").isNull()))


def orphan_child_rows(t: Sources, path: str) -> DataFrame:
    """Write the orphan rows of each child table under ``path``, and return one row
    per (child table, vn) that has some; NULL vn is one group."""
    parts = []
    for table in CHILD_TABLES:
        rows = orphan_rows(t, table)
        rows.write.mode("overwrite").parquet(f"{path}/{table}")
        written = t.spark.read.schema(rows.schema).parquet(f"{path}/{table}")
        day = F.to_date("begin_date_time") if table == "operations" else F.col("vstdate")
        parts.append(written.groupBy("vn").agg(F.count(F.lit(1)).alias("orphan_rows"), F.min(day).alias("first_day"))
                     .select(F.lit(table).alias("child_table"), "vn", "orphan_rows", "first_day"))
    return reduce(DataFrame.unionByName, parts)


def out_of_window_children(t: Sources, p: RunParams) -> DataFrame:
    """Per visit of the window, its child rows dated outside the window.

    Child rows are counted per vn before the join, so the join sees one row per
    (visit, child table) instead of every child row.
    """
    counts = None
    names = {"diagnoses": "diagnoses_out", "charges": "charges_out",
             "dental_events": "dental_out", "operations": "operations_out"}
    for table, rows in child_days(t).items():
        outside = rows.where(F.col("vn").isNotNull() & ~in_window("day", p.start, p.end))
        per_vn = outside.groupBy("vn").agg(F.count(F.lit(1)).alias("n"))
        tagged = per_vn.select("vn", *[
            (F.col("n") if n == names[table] else F.lit(0).cast("long")).alias(n) for n in names.values()])
        counts = tagged if counts is None else counts.unionByName(tagged)
    per_visit = counts.groupBy("vn").agg(*[F.sum(n).cast("long").alias(n) for n in names.values()])
    visits = t.visits.where(in_window("vstdate", p.start, p.end)).select(F.col("vn").alias("_vn"))
    return per_visit.join(visits, F.col("vn") == F.col("_vn"), "left_semi").select("vn", *names.values())


def card_number_quality(t: Sources) -> DataFrame:
    """Per raw insurance code, how visit card numbers look."""
    v = visits_with_person(t.visits.select("vn", "hn", "pttype", "pttypeno"), t, "left")
    card = strip_separators("pttypeno")
    is_null = F.col("pttypeno").isNull()
    is_blank = ~is_null & (card == "")
    is_cid = ~is_null & ~is_blank & F.coalesce(card == F.trim("cid"), F.lit(False))
    return v.groupBy("pttype").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_null).alias("card_null"),
        F.count_if(is_blank).alias("card_blank"),
        F.count_if(is_cid).alias("card_is_cid"),
        F.count_if(~is_null & ~is_blank & ~is_cid).alias("card_other"),
    ).select("pttype", *[F.col(c).cast("long") for c in
                         ("visits", "card_null", "card_blank", "card_is_cid", "card_other")])


def late_posted_charges(t: Sources) -> DataFrame:
    """Per visit month: charge lines posted on a later day than their visit, and
    lines updated a week or more after the start of their own service day."""
    c = t.charges.where(F.col("vn").isNotNull())
    v = _visit_keys(t)
    j = c.join(v, F.col("vn") == F.col("_visit_vn"), "inner")
    after = F.col("vstdate") > F.col("_visit_date")
    late_update = F.col("last_update") >= (F.col("vstdate").cast("timestamp_ntz") + F.expr("INTERVAL 7 DAYS"))
    return j.groupBy(month_key("_visit_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(after).cast("long").alias("posted_after_visit"),
        F.coalesce(F.sum(F.when(after, F.col("sum_price"))), F.lit(0)).cast(AMOUNT).alias("amount_after_visit"),
        F.count_if(F.coalesce(late_update, F.lit(False))).cast("long").alias("updated_late"),
    )


def duplicate_charge_lines(t: Sources) -> DataFrame:
    """Groups of charge lines identical in every column (NULL equal to NULL) with
    more than one copy, and the amount billed beyond the first copy."""
    c = t.charges
    g = c.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return g.select(*c.columns, F.col("copies").cast("long"),
                    ((F.col("copies") - 1) * F.col("sum_price")).cast(AMOUNT).alias("excess_amount"))


def charge_price_mismatch(t: Sources) -> DataFrame:
    """Drug lines, all dates, whose billed amount differs from quantity times the
    catalogue unit price."""
    c = t.charges.join(drug_catalogue(t), F.col("icode") == F.col("drug_icode"), "inner")
    expected = line_amount("qty", "unitprice")
    c = c.where(F.col("qty").isNotNull() & F.col("sum_price").isNotNull() & F.col("unitprice").isNotNull())
    c = c.withColumn("expected", expected).where(F.col("sum_price") != F.col("expected"))
    return c.select("vn", "vstdate", "icode", "qty", "sum_price", "expected",
                    (F.col("sum_price") - F.col("expected")).cast(AMOUNT).alias("difference"))


def negative_cost_visits(t: Sources) -> DataFrame:
    """Visits whose charge lines, any date, add up to a negative cost."""
    c = t.charges.where(F.col("vn").isNotNull())
    per_vn = c.groupBy("vn").agg(
        F.sum(line_amount("qty", "cost")).cast(AMOUNT).alias("cost_total"),
        F.count_if(F.col("qty") < 0).cast("long").alias("negative_lines"),
    ).where(F.col("cost_total") < 0)
    visits = t.visits.select(F.col("vn").alias("_vn"))
    return per_vn.join(visits, F.col("vn") == F.col("_vn"), "left_semi")

