"""Running charge totals per service day, and the late-entry monitor.

Both are stateful streaming aggregates without a watermark: the state holds one
row per service day, which grows by one row a day, so no late line is ever
dropped. The state store is checkpointed, so a restart resumes from the last
committed batch and counts every line exactly once. Each batch writes only the
days that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions.money import AMOUNT
from visitlake.streaming.common import keep_changes, latest, read_changes, run_available, state_folder, stream_table


def daily_totals(charges: DataFrame) -> DataFrame:
    return charges.groupBy("vstdate").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("sum_price").cast(AMOUNT).alias("billed"),
    )


def charges_stream_daily_totals(spark: SparkSession, root: str, state_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    state = state_folder(spark, "charges_daily_totals", state_dir)
    stream = stream_table(spark, root, "charges", max_files_per_trigger)
    run_available(daily_totals(stream), state, "update", keep_changes(f"{state}/changes"))
    return latest(read_changes(spark, f"{state}/changes", "vstdate date, lines long, billed decimal(38,3)"), "vstdate")


def late_entry_counts(charges: DataFrame, late_days: int = 3) -> DataFrame:
    """Per service day: lines entered less than ``late_days`` days after the
    start of the day, and the later ones."""
    c = charges.where(F.col("vstdate").isNotNull())
    due = F.col("vstdate").cast("timestamp_ntz") + F.expr(f"INTERVAL {late_days} DAYS")
    return c.groupBy("vstdate").agg(
        F.count_if(F.col("last_update") < due).cast("long").alias("on_time"),
        F.count_if(F.col("last_update") >= due).cast("long").alias("late"),
    )


def late_charge_monitor_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    state = state_folder(spark, "late_charge_monitor", state_dir)
    stream = stream_table(spark, root, "charges", max_files_per_trigger)
    run_available(late_entry_counts(stream), state, "update", keep_changes(f"{state}/changes"))
    return latest(read_changes(spark, f"{state}/changes", "vstdate date, on_time long, late long"), "vstdate")
