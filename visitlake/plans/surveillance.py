"""Jobs that watch the clinic's data: disease outbreaks, and national ids left readable in the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.codes import normalize_code
from visitlake.functions.text import strip_separators
from visitlake.schemas import EXPORT_COLUMNS
from visitlake.sources.tables import Sources

#: Weeks that a week's patient numbers are compared with.
WEEKS_BEFORE = 8


def diagnosis_outbreak_alerts(t: Sources) -> DataFrame:
    """Patients per week (Monday to Sunday) and disease category, the first three
    characters of the code, against the eight weeks before.

    ``alert`` is 1 for three patients or more if they exceed the earlier weeks'
    mean by over three standard deviations. Weeks without patients count as 0,
    and the first eight weeks of the data have no row.
    """
    category = F.substring(normalize_code("icd10"), 1, 3)
    codes = t.diagnoses.where(F.col("vn").isNotNull() & (category != "")).select(F.col("vn").alias("_vn"), category.alias("category"))
    week = F.date_trunc("week", "vstdate").cast("date")
    visits = t.visits.select("vn", "hn", week.alias("week_start"))
    cases = codes.join(visits, F.col("vn") == F.col("_vn")).groupBy("week_start", "category").agg(F.count_distinct("hn").alias("cases"))
    number = F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7
    before = Window.partitionBy("category").orderBy(number.cast("long")).rangeBetween(-WEEKS_BEFORE, -1)
    total, squares = F.coalesce(F.sum("cases").over(before), F.lit(0)), F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0))
    compared = cases.withColumns({"expected": total / WEEKS_BEFORE, "spread": F.sqrt(WEEKS_BEFORE * squares - total * total) / WEEKS_BEFORE})
    first_day = t.visits.agg(F.min("vstdate")).scalar()
    limit = F.round(F.col("expected") + 3 * F.col("spread"), 4)
    return compared.where(F.col("week_start") >= F.date_add(first_day, 7 * WEEKS_BEFORE)).select(
        "week_start", "category", "cases", "expected", "spread",
        ((F.col("cases") >= 3) & (F.col("cases") > limit)).cast("int").alias("alert"))


def national_id_leaks(export: DataFrame, persons: DataFrame) -> DataFrame:
    """Cells of the export that still hold national ids: runs of exactly 13 digits
    once dashes and spaces are removed.

    One row per visit and column with the number of distinct ids and of those
    that belong to a registered person. The ids themselves are not returned.
    """
    cells = export.unpivot("hdc_date", list(EXPORT_COLUMNS), "column_name", "value")
    ids = F.regexp_extract_all(strip_separators("value"), F.lit("(?<![0-9])[0-9]{13}(?![0-9])"), F.lit(0))
    found = cells.select("hdc_date", "column_name", F.explode(F.array_distinct(ids)).alias("id"))
    known = persons.select(F.trim("cid").alias("_cid")).where("_cid IS NOT NULL").distinct()
    return found.join(known, F.col("id") == F.col("_cid"), "left").groupBy("hdc_date", "column_name").agg(
        F.count("id").alias("ids"), F.count("_cid").alias("registered_ids"))
