"""Patients counted over any period, and national ids with a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.dates import month_key
from visitlake.plans.export import scheme_catalogue
from visitlake.sources.tables import Sources

#: A summary has 2**15 registers of a byte each, for an error of about 0.6 %.
SUMMARY_BITS = 15


def store_patient_summaries(t: Sources, path: str) -> None:
    """Write a sketch of the different patients per month and insurance code under ``path``, one folder per month.

    Only months that have visits in ``t`` are written, so a new month's visits can be added by themselves.
    """
    visits = t.visits.where("hn IS NOT NULL").groupBy(month_key("vstdate").alias("month"), "pttype").agg(
        F.hll_sketch_agg("hn", SUMMARY_BITS).alias("patients"))
    visits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def patients_any_period(t: Sources, path: str) -> DataFrame:
    """An estimate of the different patients per run of months and insurance group, from stored summaries alone.

    For each first month the later months' summaries are joined in turn, so a period costs one merge.
    """
    stored = t.spark.read.schema("pttype string, patients binary, month string").parquet(path)
    number = F.left("month", F.lit(4)).cast("int") * 12 + F.right("month", F.lit(2)).cast("int") - 1
    months = stored.join(scheme_catalogue(t), F.col("pttype") == F.col("scheme_pttype"), "left").groupBy(
        "instype", number.alias("last")).agg(F.hll_union_agg("patients").alias("patients"))
    span = stored.agg(F.min(number).alias("low"), F.max(number).alias("high"))
    low, high = span.select("low").scalar(), span.select("high").scalar()

    later = Window.partitionBy("instype", "first").orderBy("last")
    merged = months.withColumn("first", F.explode(F.sequence(low, F.col("last")))).select(
        "instype", "first", "last", F.hll_union_agg("patients").over(later).alias("patients"),
        F.coalesce(F.lead("last").over(later) - 1, high).alias("until"))
    # A month without visits of the group ends a period with the same patients as the month before it.
    periods = merged.select("instype", "first", F.explode(F.sequence("last", "until")).alias("last"), F.hll_sketch_estimate("patients").alias("n"))
    name = lambda month: F.concat_ws("-", F.floor(F.col(month) / 12).cast("string"), F.lpad((F.col(month) % 12 + 1).cast("string"), 2, "0"))
    return periods.select(name("first").alias("first_month"), name("last").alias("last_month"), "instype", F.col("n").cast("double").alias("patients_estimate"))


def mistyped_national_ids(persons: DataFrame) -> DataFrame:
    """Pairs of different national ids that are one typing error apart: a character added, missing or replaced, or two
    neighbours swapped.

    Two such ids always agree once at most one character is taken from each. Each id is therefore indexed under itself
    and its forms with one character less, and only ids that share a form are compared.
    """
    text = F.trim("cid")
    ids = persons.where(text != "").groupBy(text.alias("id")).agg(F.count(F.lit(1)).alias("rows"), F.collect_set("birthday").alias("birthdays"))
    without = lambda i: F.concat(F.substring(F.col("id"), F.lit(1), i - 1), F.substring(F.col("id"), i + 1, F.length("id")))
    forms = ids.select("id", F.explode(F.array_distinct(F.concat(F.array("id"), F.transform(F.sequence(F.lit(1), F.length("id")), without)))).alias("form"))
    pairs = forms.select("form", F.col("id").alias("cid_a")).join(forms.select("form", F.col("id").alias("cid_b")), "form").where("cid_a < cid_b")

    a, b = F.col("cid_a"), F.col("cid_b")
    part = lambda start, length: F.substring(a, start, length)
    swapped = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, F.length(a))) == b
    near = (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped))
    pairs = pairs.select("cid_a", "cid_b").distinct().where(near)
    for side in ("a", "b"):
        own = ids.select(F.col("id").alias(f"cid_{side}"), F.col("rows").alias(f"rows_{side}"), F.col("birthdays").alias(f"birthdays_{side}"))
        pairs = pairs.join(own, f"cid_{side}")
    return pairs.select("cid_a", "cid_b", "rows_a", "rows_b", F.arrays_overlap("birthdays_a", "birthdays_b").cast("int").alias("same_birthday"))
