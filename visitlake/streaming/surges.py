"""Live alerts for drugs that suddenly go to far more visits than usual.

Charge lines arrive in the order they were entered. Two streams read them:

* Lines entered within two weeks of the start of their service week count. Each
  visit is passed on once per drug and week. Which ones have passed is kept as
  state, and a watermark drops it once a week can get no more lines in time.
* Later lines are set aside in a table of their own.

Every batch writes its own folder, and writes it again if it is repeated after a
stop, so that no line is lost or counted twice. With it go the alerts that the
batch raises or changes, while their week still runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.params import DATA_SPAN
from visitlake.plans.charges import drug_catalogue
from visitlake.sources.tables import Sources
from visitlake.streaming.common import keep_changes, read_changes, run_available, state_folder, stream_table

#: Weeks that a week's visits are compared with.
WEEKS_BEFORE = 4
#: Days after the start of a week from which on its lines are late.
LATE_AFTER = 14
LEAST_VISITS = 5
ROWS = "week_start date, icode string, vn string"


def monday(day: str) -> F.Column:
    return F.date_trunc("week", day).cast("date")


def first_compared(span_start: dt.date) -> dt.date:
    """The first week with enough whole weeks before it, in data that begin on ``span_start``."""
    return span_start + dt.timedelta(days=-span_start.weekday() % 7 + 7 * WEEKS_BEFORE)


def weekly_alerts(visits: DataFrame, late: DataFrame, compare_from: dt.date) -> DataFrame:
    """Per week and drug the visits in time, the late rows, the mean of the four weeks before (``expected``) and ``alert``:
    1 for five visits or more if they are more than twice as many as expected."""
    both = visits.withColumn("late", F.lit(0)).unionByName(late.withColumn("late", F.lit(1)))
    weeks = both.groupBy("week_start", "icode").agg(F.count_distinct(F.when(F.col("late") == 0, F.col("vn"))).alias("visits"), F.sum("late").alias("late_rows"))
    before = Window.partitionBy("icode").orderBy((F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("long")).rangeBetween(-WEEKS_BEFORE, -1)
    expected = F.when(F.col("week_start") >= F.lit(compare_from), F.coalesce(F.sum("visits").over(before), F.lit(0)) / WEEKS_BEFORE)
    alert = F.coalesce((F.col("visits") >= LEAST_VISITS) & (F.col("visits") > 2 * F.col("expected")), F.lit(False))
    return weeks.withColumn("expected", expected).withColumn("alert", alert.cast("int"))


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, folder, ROWS).select("week_start", "icode", "vn")


def drug_surge_alerts_live(spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None,
                           compare_from: dt.date = first_compared(DATA_SPAN[0])) -> DataFrame:
    """Process the charges that have arrived, and return all weeks as they now stand. The alerts raised on the way are under
    ``state_dir``/alerts, the late lines under ``state_dir``/late."""
    state = state_folder(spark, "drug_surges", state_dir)
    lines = stream_table(spark, root, "charges", max_files_per_trigger).join(drug_catalogue(Sources(spark, root)), F.col("icode") == F.col("drug_icode"), "left_semi")
    lines = lines.withColumn("week_start", monday("vstdate"))
    late = F.col("last_update") >= F.date_add("week_start", LATE_AFTER).cast("timestamp_ntz")
    run_available(lines.where(late).select("week_start", "icode", "vn"), f"{state}/late_lines", "append", keep_changes(f"{state}/late"))

    # A service day beyond the day of entry must not close the weeks before it.
    closes = F.date_add(F.least("week_start", monday("last_update")), 7).cast("timestamp")
    in_time = lines.where(~late).select("week_start", "icode", "vn", closes.alias("closes"))
    new = in_time.withWatermark("closes", "8 days").dropDuplicates(["week_start", "icode", "vn", "closes"])

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        keep_changes(f"{state}/visits")(batch.drop("closes"), batch_id)
        written = read_changes(spark, f"{state}/visits", ROWS, F.col("batch") == batch_id)
        first = written.agg(F.min("week_start")).first()[0]
        if first:
            recent = stored_rows(spark, f"{state}/visits").where(F.col("week_start") >= first - dt.timedelta(weeks=WEEKS_BEFORE))
            touched = written.select("week_start", "icode").distinct()
            alerts = weekly_alerts(recent, spark.createDataFrame([], ROWS), compare_from).where("alert = 1").drop("late_rows")
            keep_changes(f"{state}/alerts")(alerts.join(touched, ["week_start", "icode"], "left_semi"), batch_id)

    run_available(new, f"{state}/in_time", "append", raise_alerts)
    return weekly_alerts(stored_rows(spark, f"{state}/visits"), stored_rows(spark, f"{state}/late"), compare_from).select(
        "week_start", "icode", "visits", "late_rows", "expected", "alert")
