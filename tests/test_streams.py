"""Streaming jobs over tables split into many files, late rows included, with a
restart on the same checkpoint."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitlake import jobs
from visitlake.plans import export
from visitlake.sources.tables import Sources, read_table
from visitlake.streaming import charges as stream_charges
from visitlake.streaming import common
from visitlake.streaming import diagnoses as stream_diagnoses
from visitlake.streaming import export as stream_export

GROWING = ("visits", "diagnoses", "charges", "dental_events", "operations")
CATALOGUES = ("persons", "providers", "drugs", "schemes", "dental_codes", "operation_codes", "operation_areas")


def _split_copy(spark, src, dst, parts, exclude=None):
    """Copy the tables to ``dst``, each growing table as a folder of ``parts``
    files written newest rows first, so older rows arrive late."""
    for name in GROWING:
        df = read_table(spark, src, name)
        if exclude and name in exclude:
            df = df.where(~exclude[name])
        order = F.col("last_update") if name == "charges" else F.xxhash64(*df.columns)
        df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order.desc()))) \
            .repartition(parts, "_b").drop("_b").write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))
    for name in CATALOGUES:
        read_table(spark, src, name).write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_totals_and_late_monitor_over_batches_and_restart(spark, tmp_path):
    src = data_dir("sf0.001")
    root = str(tmp_path / "data")
    late_rows = F.col("vstdate") < F.lit("2025-05-01").cast("date")
    _split_copy(spark, src, root, 4, exclude={"charges": late_rows})
    state = str(tmp_path / "state")
    first = stream_charges.charges_stream_daily_totals(spark, root, state, max_files_per_trigger=1)
    batch = stream_charges.daily_totals(read_table(spark, root, "charges"))
    assert _rows(first) == _rows(batch)
    # Rows dated before May arrive later, in a new file; the restarted stream
    # adds them once and keeps everything it counted before.
    read_table(spark, src, "charges").where(late_rows).write.mode("append").parquet(
        os.path.join(root, "charges.parquet"))
    after = stream_charges.charges_stream_daily_totals(spark, root, state, max_files_per_trigger=1)
    assert _rows(after) == _rows(stream_charges.daily_totals(read_table(spark, src, "charges")))
    late = stream_charges.late_charge_monitor_stream(spark, root, str(tmp_path / "late"), max_files_per_trigger=2)
    assert _rows(late) == _rows(stream_charges.late_entry_counts(read_table(spark, src, "charges")))


def _stop_and_resume(spark, root, run, names=GROWING):
    """Run a stream while a third of the rows of the named tables is missing, then again with them."""
    src, missing = data_dir("sf0.001"), F.coalesce(F.pmod(F.xxhash64("vn", "doctor"), F.lit(3)) == 0, F.lit(False))
    by_vn = F.coalesce(F.pmod(F.xxhash64("vn"), F.lit(3)) == 0, F.lit(False))
    late = {name: by_vn if name == "visits" else missing for name in names}
    _split_copy(spark, src, root, 2, exclude=late)
    first = run().count()
    for name, rows in late.items():
        read_table(spark, src, name).where(rows).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    again = run()
    assert 0 < first <= again.count()
    return again


def test_first_diabetes_is_corrected_by_late_rows_and_after_a_stop(spark, tmp_path):
    src, root = data_dir("sf0.001"), str(tmp_path / "data")
    run = lambda: stream_diagnoses.diagnosis_stream_first_dm(spark, root, str(tmp_path / "s"), max_files_per_trigger=1)
    got = _stop_and_resume(spark, root, run, ["diagnoses"])
    want = stream_diagnoses.first_diabetes(read_table(spark, src, "diagnoses"), read_table(spark, src, "visits"))
    assert _rows(got) == _rows(want)


def test_export_stream_equals_batch_export_after_a_stop(spark, tmp_path):
    root = str(tmp_path / "data")
    got = _stop_and_resume(spark, root, lambda: stream_export.visit_export_stream(
        spark, root, state_dir=str(tmp_path / "s"), max_files_per_trigger=1))
    want = export.visit_export(Sources(spark, data_dir("sf0.001")), jobs.MONITORING_RUN)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_changes_of_one_batch_are_read_by_many_tasks(spark, tmp_path):
    folder, limit = str(tmp_path / "changes"), "spark.sql.autoBroadcastJoinThreshold"
    for _ in range(2):  # the second time as if repeated after a stop
        common.keep_changes(folder)(spark.range(800).repartition(8), 0)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if there were too many rows to broadcast
    try:
        tasks = common.read_changes(spark, folder, "id long").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(limit, before)
    assert sum(r["count"] for r in tasks) == 800
    assert max(r["count"] for r in tasks) < 800


def test_export_stream_adapts_its_tasks_to_the_rows(spark, tmp_path):
    stream_export.visit_export_stream(spark, data_dir("sf0.001"), state_dir=str(tmp_path))
    # A small batch's rows come together in one task.
    assert len(list((tmp_path / "changes").rglob("*.parquet"))) == 1
    # Its five tables land in one write, so that the batch need not be kept.
    assert len(list((tmp_path / "landing").rglob("attempt=*"))) == 1
