"""What diseases cost, and in which order patients come down with them."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.codes import is_principal, normalize_code
from visitlake.functions.dates import month_key
from visitlake.functions.money import AMOUNT, line_amount
from visitlake.operators.joins import left_join_on_key
from visitlake.sources.state import checkpoint_root
from visitlake.sources.tables import Sources


def disease_category() -> Column:
    """The first three characters of the diagnosis code; NULL without a code."""
    return F.nullif(F.substring(normalize_code("icd10"), 1, 3), F.lit(""))


def patient_of_visit(t: Sources) -> DataFrame:
    return t.visits.select(F.col("vn").alias("_vn"), F.col("hn").alias("patient"), F.col("vstdate").alias("visit_day"))


def cost_of_illness(t: Sources) -> DataFrame:
    """Charge lines, patients, billed amount and cost per month and disease category.

    A line goes to the category of its patient's latest principal diagnosis on or
    before its day, the least one of that day. Lines without a patient or an earlier
    diagnosis have category NULL, so every line counts once.

    Charges and diagnoses are reduced to one row per patient and day, which bounds
    what a patient's timeline holds however many lines they have.
    """
    patients = patient_of_visit(t).drop("visit_day")
    lines = left_join_on_key(t.charges.select("vn", "vstdate", "qty", "cost", "sum_price"), patients, "vn", "_vn")
    spent = lines.groupBy("patient", "vstdate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sum_price").cast(AMOUNT).alias("billed"), F.sum(line_amount("qty", "cost")).cast(AMOUNT).alias("cost"))
    category = disease_category()
    found = t.diagnoses.where(F.col("vn").isNotNull() & is_principal("diagtype") & category.isNotNull()).select("vn", "vstdate", category.alias("category"))
    found = found.join(patients.where("patient IS NOT NULL"), F.col("vn") == F.col("_vn")).groupBy("patient", "vstdate").agg(F.min("category").alias("category"))

    timeline = spent.where("patient IS NOT NULL").unionByName(found, allowMissingColumns=True)
    until = Window.partitionBy("patient").orderBy("vstdate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = timeline.withColumn("category", F.last("category", ignorenulls=True).over(until)).where("lines IS NOT NULL")
    every = dated.unionByName(spent.where("patient IS NULL"), allowMissingColumns=True)
    return every.groupBy(month_key("vstdate").alias("month"), "category").agg(
        F.sum("lines").alias("lines"), F.count_distinct("patient").alias("patients"),
        F.sum("billed").cast(AMOUNT).alias("billed"), F.sum("cost").cast(AMOUNT).alias("cost"))


def disease_progressions(t: Sources, least_patients: int = 10, least_percent: int = 1) -> DataFrame:
    """Orders of two or more diseases that at least ``least_patients`` patients, and ``least_percent`` percent of all
    patients with a disease, came down with.

    A disease starts at the patient's first visit with its category. Each disease of a progression starts on a later day
    than the one before it; others may start in between.
    """
    spark = t.spark
    category = disease_category()
    codes = t.diagnoses.where(F.col("vn").isNotNull() & category.isNotNull()).select("vn", category.alias("category"))
    starts = (codes.join(patient_of_visit(t).where("patient IS NOT NULL"), F.col("vn") == F.col("_vn"))
              .groupBy("patient", "category").agg(F.min("visit_day").alias("day")))
    days = starts.groupBy("patient", "day").agg(F.sort_array(F.collect_list("category")).alias("new"))
    checkpoint_root(spark)
    sequences = days.groupBy("patient").agg(F.sort_array(F.collect_list(F.struct("day", "new")))["new"].alias("sequence")).select("sequence").checkpoint()
    patients = sequences.count()
    if not patients:
        return spark.createDataFrame([], "progression string, length int, patients long, share double")
    least = max(least_patients, -(-patients * least_percent // 100))
    # Half a patient less, so that rounding can't raise the limit.
    miner = PrefixSpan(minSupport=(least - 0.5) / patients, maxPatternLength=2**31 - 1, maxLocalProjDBSize=4_000_000)
    found = miner.findFrequentSequentialPatterns(sequences).where((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1))
    return found.select(F.array_join(F.flatten("sequence"), ">").alias("progression"), F.size("sequence").alias("length"),
                        F.col("freq").alias("patients"), (F.col("freq") / patients).alias("share"))
